"""Every version of each incident, with the period in which it held.

Exports list an incident again when it is corrected. A history table keeps one row
per incident and update time: `valid_from` is that time (NULL: from the beginning)
and `valid_to` the next version's, NULL while the version still holds. A later
export is applied to a stored table without reading the earlier ones again, and
`held_at` answers what was known on any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_wall_clock
from blotter.operators.records import incident_records
from blotter.operators.staging import staged
from blotter.plans.batch_reports_sql import _unquote, _wall_clock, parsed_lines_cte
from blotter.session import run_folder, table_path
from blotter.sources.exports import read_export_table

DETAILS = ["occurred_at", "block", "primary_type", "arrest", "domestic"]
HISTORY_COLUMNS = ["id", "valid_from", "valid_to", *DETAILS]


def incident_versions(lines: DataFrame) -> DataFrame:
    """(id, valid_from, *DETAILS): of an export's lines with one id and update time, the last."""
    records = incident_records(lines, exclude_prefix=None)
    last = F.max_by(F.struct(*DETAILS), "line_no").alias("v")
    versions = records.groupBy("id", parse_wall_clock(F.col("updated_text")).alias("valid_from")).agg(last)
    return versions.where(F.col("id").isNotNull()).select("id", "valid_from", "v.*")


def with_periods(versions: DataFrame) -> DataFrame:
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from")))
    return versions.withColumn("valid_to", following).select(*HISTORY_COLUMNS)


def load_history(lines: DataFrame, table: str) -> None:
    """Store the history that an export's lines tell as a new table."""
    with_periods(incident_versions(lines)).write.parquet(table)


def apply_export(lines: DataFrame, table: str, updated: str) -> None:
    """Store `table` with a later export's versions as the new table `updated`.

    Only incidents that the export lists get new periods. Where both have a version of
    the same update time, the export's stands."""
    stored = lines.sparkSession.read.parquet(table)
    later = staged(incident_versions(lines))
    touched = stored.join(later.select("id").distinct(), "id", "left_semi").alias("s")
    replaced = (F.col("s.id") == F.col("l.id")) & F.col("s.valid_from").eqNullSafe(F.col("l.valid_from"))
    kept = touched.join(later.alias("l"), replaced, "left_anti").drop("valid_to")
    untouched = stored.join(later.select("id").distinct(), "id", "left_anti")
    untouched.unionByName(with_periods(kept.unionByName(later))).write.parquet(updated)


def held_at(history: DataFrame, moment: str) -> DataFrame:
    """The versions that held at `moment` (such as `2018-03-01` or `2018-03-01 12:00:00`)."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def incident_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of `incident_lines`, apply `feed_lines` to it, and read the result."""
    folder = run_folder(spark, "incident-history")
    load_history(read_export_table(spark, table_path(tables_dir, "incident_lines")), f"{folder}/loaded")
    feed = read_export_table(spark, table_path(tables_dir, "feed_lines"))
    apply_export(feed, f"{folder}/loaded", f"{folder}/applied")
    return spark.read.parquet(f"{folder}/applied")


INCIDENT_HISTORY_SQL = f"""WITH {parsed_lines_cte(
    "(SELECT line_no, line FROM incident_lines UNION ALL SELECT line_no + 1000000000000, line FROM feed_lines)"
).strip()},
versions AS (
  SELECT t.id, {_wall_clock(_unquote('s.f[13]'))} AS valid_from,
         arg_max(struct_pack(o := occurred_at, b := block, p := primary_type, a := arrest, d := domestic), t.line_no) AS v
  FROM typed t JOIN split s USING (line_no) WHERE t.id <> 'ID' GROUP BY ALL
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to,
       v.o AS occurred_at, v.b AS block, v.p AS primary_type, v.a AS arrest, v.d AS domestic
FROM versions
"""
