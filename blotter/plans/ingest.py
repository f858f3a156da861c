"""Ingesting an export into a typed incident table, and validating it.

`ingest_export` reads the export once and writes two tables: every record with
typed columns, and a quarantine of the records with bad values together with
their reasons and raw text. `line_defect_counts` reports how many lines show
each kind of defect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.records import (
    DEFAULT_EXCLUDE_PREFIX,
    has_prefix_line,
    is_header_line,
    parse_lines,
    with_typed_fields,
)
from blotter.session import run_folder, table_path
from blotter.sources.exports import read_export_table

MIN_FIELDS = 10
MAX_FIELDS = 15

# Fields that must be readable, with the column that holds what was read.
READ_FIELDS = {"arrest": "arrest", "date": "occurred_at", "domestic": "domestic"}

INCIDENT_COLUMNS = [
    "line_no",
    "id",
    "occurred_at",
    "block",
    "primary_type",
    "arrest",
    "domestic",
]

DEFECT_KINDS = [
    "blank_line",
    "header",
    "br_prefix",
    "short_row",
    "wide_row",
    "missing_date",
    "bad_date",
    "bad_arrest",
    "bad_domestic",
    "missing_type",
    "repeated_line",
    "repeated_id",
]


def typed_incidents(lines: DataFrame) -> DataFrame:
    """Every record of an export, typed: header and empty lines are not records;
    prefix lines, short lines and repeats are kept. Bad values become NULL."""
    records = lines.where(~is_header_line(F.col("line")))
    return with_typed_fields(parse_lines(records))


def quarantine_reasons(records: DataFrame) -> Column:
    """Why a typed record needs attention, in alphabetical order: too few fields, or a
    date or flag that is missing or cannot be read."""
    reasons = F.array(
        *(
            F.when(F.col(f"{name}_text").isNotNull() & F.col(value).isNull(), F.lit(f"bad_{name}"))
            for name, value in READ_FIELDS.items()
        ),
        *(F.when(F.col(f"{name}_text").isNull(), F.lit(f"missing_{name}")) for name in READ_FIELDS),
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short_row")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def ingest_export(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write `incidents` (every record, typed) and `quarantine` (records with
    bad values, their reasons and raw line) under `out_dir`.

    The export is read once: the incident table carries the reasons and, for
    quarantined records only, the raw line; the quarantine table is then cut
    from what was written. Returns the two table paths.
    """
    typed = typed_incidents(lines)
    reasons = quarantine_reasons(typed)
    staged = typed.select(
        *INCIDENT_COLUMNS,
        reasons.alias("reasons"),
        F.when(F.size(reasons) > 0, F.col("line")).alias("raw_line"),
    )
    incidents_path = f"{out_dir}/incidents"
    quarantine_path = f"{out_dir}/quarantine"
    staged.write.mode("errorifexists").parquet(incidents_path)
    spark = lines.sparkSession
    written = spark.read.parquet(incidents_path)
    quarantined = written.where(F.col("raw_line").isNotNull()).select(
        "line_no", "id", "reasons", F.col("raw_line").alias("line")
    )
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return incidents_path, quarantine_path


def read_incidents(spark: SparkSession, incidents_path: str) -> DataFrame:
    """The typed incident table written by `ingest_export`."""
    return spark.read.parquet(incidents_path).select(*INCIDENT_COLUMNS)


def line_defect_counts(lines: DataFrame, prefix: str = DEFAULT_EXCLUDE_PREFIX) -> DataFrame:
    """(kind, n): how many lines of an export show each kind of defect.

    Every kind is listed, with 0 when absent. Repeats are found in two keyed
    steps: lines are first counted per (field 0, digest of the text), then per
    field 0. Both steps aggregate before shuffling, and only a 32-byte digest
    of each line travels, not the line itself.
    """
    line = F.col("line")
    marked = lines.select(
        line,
        (line == "").alias("is_blank"),
        is_header_line(line).alias("is_header"),
        has_prefix_line(line, prefix).alias("is_prefixed"),
    )
    parsed = with_typed_fields(parse_lines(marked, skip_empty=False))
    record = ~F.col("is_header") & ~F.col("is_blank")

    def when_record(cond: Column) -> Column:
        return F.when(record & cond, 1).otherwise(0)

    indicators = parsed.select(
        "id",
        F.unhex(F.sha2(line, 256)).alias("digest"),
        F.col("is_blank").cast("int").alias("blank_line"),
        (F.col("is_header") & ~F.col("is_blank")).cast("int").alias("header"),
        record.cast("int").alias("is_record"),
        when_record(F.col("is_prefixed")).alias("br_prefix"),
        when_record(F.col("n_fields") < MIN_FIELDS).alias("short_row"),
        when_record(F.col("n_fields") > MAX_FIELDS).alias("wide_row"),
        when_record(F.col("date_text").isNull()).alias("missing_date"),
        when_record(F.col("date_text").isNotNull() & F.col("occurred_at").isNull()).alias(
            "bad_date"
        ),
        when_record(F.col("arrest_text").isNotNull() & F.col("arrest").isNull()).alias(
            "bad_arrest"
        ),
        when_record(F.col("domestic_text").isNotNull() & F.col("domestic").isNull()).alias(
            "bad_domestic"
        ),
        when_record(F.col("primary_type").isNull()).alias("missing_type"),
    )
    simple = [k for k in DEFECT_KINDS if k not in ("repeated_line", "repeated_id")]
    sums = [F.sum(k).alias(k) for k in simple + ["is_record"]]

    per_text = indicators.groupBy("id", "digest").agg(*sums)
    per_id = per_text.groupBy("id").agg(
        *[F.sum(k).alias(k) for k in simple],
        F.sum("is_record").alias("id_records"),
        F.sum(F.greatest(F.col("is_record") - 1, F.lit(0))).alias("repeated_line"),
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in simple],
        F.coalesce(F.sum("repeated_line"), F.lit(0)).alias("repeated_line"),
        F.coalesce(
            F.sum(F.when(F.col("id").isNotNull() & (F.col("id_records") >= 2), F.col("id_records"))),
            F.lit(0),
        ).alias("repeated_id"),
    )
    wide = totals.select(*[F.col(k).cast("long").alias(k) for k in DEFECT_KINDS])
    return wide.unpivot([], DEFECT_KINDS, "kind", "n")


def ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest `incident_lines` into a fresh run folder and return the typed records."""
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    incidents_path, _ = ingest_export(lines, run_folder(spark, "ingest"))
    return read_incidents(spark, incidents_path)


def quarantined_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest `incident_lines` into a fresh run folder and return what was set aside."""
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return spark.read.parquet(ingest_export(lines, run_folder(spark, "ingest"))[1])


def line_defect_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return line_defect_counts(lines)
