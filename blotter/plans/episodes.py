"""When incidents pile up: days far above their own average, and runs within a block.

`unusual_days` compares each type's count of a day with the mean of its 28 calendar
days before. `incident_bursts` finds unbroken runs of incidents in a block, each
less than a day after the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.records import incident_records
from blotter.operators.staging import staged
from blotter.plans.batch_reports_sql import PARSED_LINES_CTE, RECORDS_CTE, _unquote, _wall_clock
from blotter.plans.versions import latest_by_id
from blotter.session import table_path
from blotter.sources.exports import read_export_table

DAYS_BEFORE = 28
RUN_GAP = "INTERVAL '1' DAY"


def unusual_days(records: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """(day, primary_type, n, expected, unusual) for each type and day with a record, once
    `days_before` days have passed since the first record of any type."""
    day = F.col("occurred_at").cast("date")
    counts = records.groupBy(day.alias("day"), "primary_type").agg(F.count("*").alias("n"))
    counts = staged(counts.where(F.col("day").isNotNull()))
    first = F.broadcast(counts.agg(F.min("day").alias("first")))  # one row
    # At most a row per day in each window, however many records a type has.
    before = Window.partitionBy("primary_type").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    expected = F.coalesce(F.sum("n").over(before), F.lit(0)) / days_before
    compared = counts.withColumn("expected", expected).join(first)
    return compared.where(F.datediff("day", "first") >= days_before).select(
        "day", "primary_type", "n", "expected", (F.col("n") - F.col("expected") > 3 * F.sqrt(F.col("expected") + 1)).alias("unusual")
    )


def unusual_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_days(incident_records(read_export_table(spark, table_path(tables_dir, "incident_lines"))))


def _joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Rows (block, first_at, last_at, n), joined where one starts less than a day after the
    one before it ends; only rows that agree in the columns `within` meet."""
    order = Window.partitionBy(*within).orderBy("first_at", "last_at")
    starts = F.coalesce(F.col("first_at") - F.lag("last_at").over(order) >= F.expr(RUN_GAP), F.lit(True))
    numbered = runs.withColumn("_starts", starts.cast("long")).withColumn("_run", F.sum("_starts").over(order))
    return numbered.groupBy(*within, "_run").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")
    )


def incident_bursts(incidents: DataFrame) -> DataFrame:
    """(block, first_at, last_at, n): runs of two or more incidents `(block, occurred_at)`.

    Runs are found within each month first and then joined over the months, so the
    incidents of a busy block are spread over many tasks."""
    at = F.col("occurred_at")
    single = incidents.where(F.col("block").isNotNull() & at.isNotNull()).select(
        "block", F.trunc(at.cast("date"), "month").alias("month"), at.alias("first_at"), at.alias("last_at"), F.lit(1).alias("n")
    )
    runs = _joined_runs(_joined_runs(single, ["block", "month"]), ["block"])
    return runs.where(F.col("n") > 1).select("block", "first_at", "last_at", "n")


def incident_bursts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = incident_records(read_export_table(spark, table_path(tables_dir, "incident_lines")))
    return incident_bursts(latest_by_id(records, ["block", "occurred_at"]))


UNUSUAL_DAYS_SQL = f"""{RECORDS_CTE.strip()},
days AS (
  SELECT occurred_at::DATE AS day, primary_type, count(*) AS n FROM records WHERE occurred_at IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT day, primary_type, n, (
    SELECT coalesce(sum(b.n), 0)::DOUBLE / 28 FROM days b
    WHERE b.primary_type IS NOT DISTINCT FROM a.primary_type AND b.day BETWEEN a.day - 28 AND a.day - 1
  ) AS expected
  FROM days a WHERE day >= (SELECT min(day) FROM days) + 28
)
SELECT *, n - expected > 3 * sqrt(expected + 1) AS unusual FROM compared
"""

INCIDENT_BURSTS_SQL = f"""WITH {PARSED_LINES_CTE.strip()},
latest AS (
  SELECT t.id, arg_max(struct_pack(b := t.block, o := t.occurred_at),
         (coalesce({_wall_clock(_unquote('s.f[13]'))}, TIMESTAMP '0001-01-01'), line_no)) AS v
  FROM typed t JOIN split s USING (line_no)
  WHERE t.id <> 'ID' AND NOT starts_with(t.id, 'BR') GROUP BY t.id
),
marked AS (
  SELECT v.b AS block, v.o AS seen,
         coalesce(v.o - lag(v.o) OVER (PARTITION BY v.b ORDER BY v.o) >= INTERVAL 24 HOURS, true) AS starts
  FROM latest WHERE v.b IS NOT NULL AND v.o IS NOT NULL
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY block ORDER BY seen ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT block, min(seen) AS first_at, max(seen) AS last_at, count(*) AS n FROM numbered GROUP BY block, run HAVING count(*) > 1
"""
