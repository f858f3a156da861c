"""Small monthly summaries that answer for any period without reading records again.

Each month keeps its number of records and two mergeable sketches: one of its distinct
blocks (HyperLogLog, standard error about 1 %) and one of the days from an incident
to its last update (KLL, ranks right to within about 0.5 %). A summary has a few
kilobytes, however many records the month has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_wall_clock, wall_clock_seconds
from blotter.operators.records import incident_records
from blotter.session import run_folder, table_path
from blotter.sources.exports import read_export_table

BLOCK_SKETCH_BITS = 14
DAYS_SKETCH_SIZE = 800


def monthly_summaries(records: DataFrame) -> DataFrame:
    """(year, month, n, blocks, days): one row per month with records."""
    updated, occurred = parse_wall_clock(F.col("updated_text")), F.col("occurred_at")
    days = (wall_clock_seconds(updated) - wall_clock_seconds(occurred)) / 86400
    months = records.select("year", F.month(occurred).alias("month"), "block", days.alias("days")).groupBy("year", "month")
    summaries = months.agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("block", BLOCK_SKETCH_BITS).alias("blocks"),
        F.when(F.count("days") > 0, F.kll_sketch_agg_double("days", DAYS_SKETCH_SIZE)).alias("days"),
    )
    return summaries.where(F.col("year").isNotNull())


def _answers(summaries: DataFrame, *by: Column) -> DataFrame:
    merged = summaries.groupBy(*by).agg(
        F.sum("n").alias("n"), F.hll_union_agg("blocks").alias("blocks"), F.kll_merge_agg_double("days").alias("days"), F.count("days").alias("dated")
    )
    median = F.when(F.col("dated") > 0, F.kll_sketch_get_quantile_double("days", F.lit(0.5)))
    names = [name for name in merged.columns if name in ("year", "month")]
    return merged.select(*names, "n", F.hll_sketch_estimate("blocks").alias("n_blocks"), median.alias("median_days"))


def period_summary(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """(n, n_blocks, median_days) from month `first` to month `last`, both as `2018-03`."""
    month = F.format_string("%04d-%02d", "year", "month")
    return _answers(summaries.where(month.between(first, last)))


def all_periods(summaries: DataFrame) -> DataFrame:
    """(year, month, n, n_blocks, median_days) of every month, every year (month NULL) and the
    whole span (both NULL)."""
    months = _answers(summaries, F.col("year"), F.col("month"))
    none = F.lit(None).cast("int")
    years = _answers(summaries, F.col("year")).withColumn("month", none)
    whole = _answers(summaries).where("n IS NOT NULL").withColumns({"year": none, "month": none})
    return months.unionByName(years).unionByName(whole)


def period_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly summaries of `incident_lines` and answer every period from them alone."""
    table = f"{run_folder(spark, 'period-summaries')}/months"
    monthly_summaries(incident_records(read_export_table(spark, table_path(tables_dir, "incident_lines")))).write.parquet(table)
    return all_periods(spark.read.parquet(table))
