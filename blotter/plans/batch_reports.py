"""Historical incident reports.

Each report is a pure function from incident records (see
`blotter.operators.records.incident_records`) to a result frame, plus a
`*_query(spark, tables_dir)` entry that reads the export table first.

Scale notes. Every report reads and parses the export once. Reports that
need a keyed count and a total take the total from the keyed aggregate (at
most one row per key), staged once in the shared checkpoint folder, instead
of scanning the input a second time. Keyed counts aggregate partially before
the shuffle, so a block holding a tenth of all lines adds one row per map
task, not one per line.

Groups without a key (no readable year, no valid flag) are dropped by
counting the key and keeping groups with a non-zero count. A filter on the
key itself would be pushed below the aggregation and the parsing, where it
would re-run the whole line split inside one oversized filter expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.shares import percent
from blotter.operators.aggregates import (
    count_all,
    count_by_key,
    flag_ratio,
    keyed_flag_share,
    share_of_total,
)
from blotter.operators.ordering import by_label, by_measure, ranked, top_k, top_k_per_group
from blotter.operators.records import incident_records
from blotter.operators.staging import staged
from blotter.session import table_path
from blotter.sources.exports import read_export_table


def year_label(year: Column) -> Column:
    """A year as four-digit text."""
    return F.lpad(year.cast("string"), 4, "0")


# --------------------------------------------------------------------------
# Single-dimension reports
# --------------------------------------------------------------------------


def domestic_counts(records: DataFrame) -> DataFrame:
    """(domestic, n): records per valid domestic flag; at most two rows."""
    counts = records.groupBy("domestic").agg(F.count("domestic").alias("n"))
    return counts.where(F.col("n") > 0)


def domestic_share(records: DataFrame) -> DataFrame:
    """(n_true, n_false, ratio, pct): share of validly flagged records that are domestic."""
    return flag_ratio(records, "domestic")


def type_counts(records: DataFrame) -> DataFrame:
    """(primary_type, n): records per type, most frequent first."""
    counts = count_by_key(records, "primary_type", "primary_type")
    return counts.orderBy(*by_measure("n", "primary_type"))


def incident_total(records: DataFrame) -> DataFrame:
    """(n): number of records."""
    return count_all(records)


def block_flagged_counts(records: DataFrame) -> DataFrame:
    """(block, n): per block, records whose field 8 is not exactly `false`."""
    counts = records.groupBy("block").agg(F.count_if(F.col("flagged")).alias("n"))
    return counts.where(F.col("n") > 0)


def _block_totals(records: DataFrame) -> DataFrame:
    """Per block: flagged records `n` and all records `all_n`."""
    return records.groupBy("block").agg(
        F.count_if(F.col("flagged")).alias("n"), F.count(F.lit(1)).alias("all_n")
    )


def block_share(records: DataFrame) -> DataFrame:
    """(block, n, pct): flagged records per block as a percentage of all records.

    The divisor is every record, so shares do not sum to 100. Blocks with no
    flagged record are absent. Highest first.
    """
    per_block = staged(_block_totals(records))
    total = per_block.agg(F.coalesce(F.sum("all_n"), F.lit(0)).alias("total"))
    flagged = per_block.where(F.col("n") > 0).select("block", "n")
    return share_of_total(flagged, total).orderBy(*by_measure("n", "block"))


def year_counts(records: DataFrame, exclude_years: Iterable[int] = ()) -> DataFrame:
    """(year, n): records per readable year, ascending; `exclude_years` are left out."""
    year = F.col("year")
    excluded = list(exclude_years)
    counted = F.when(~year.isin(excluded), year) if excluded else year
    counts = records.groupBy("year").agg(F.count(counted).alias("n"))
    return counts.where(F.col("n") > 0).orderBy("year")


# --------------------------------------------------------------------------
# Reports by year or type
# --------------------------------------------------------------------------


def top_types_per_year(records: DataFrame, k: int = 10) -> DataFrame:
    """(year, rank, primary_type, n): the k most frequent types of each year."""
    counts = (
        records.groupBy("year", "primary_type")
        .agg(F.count("year").alias("n"))
        .where(F.col("n") > 0)
    )
    top = top_k_per_group(counts, "year", by_measure("n", "primary_type"), k)
    return top.select("year", "rank", "primary_type", "n")


def block_share_per_year(records: DataFrame) -> DataFrame:
    """(year, block, n, pct): flagged records per year and block as a percentage
    of that year's records.

    The (year, block) aggregate is staged once and feeds both the per-year
    totals and the shares. The totals are one row per year; the join is left
    to adaptive execution, which broadcasts them once their measured size is
    known to be small and keeps a shuffle join otherwise.
    """
    dated = F.col("year").isNotNull()
    per_block = staged(
        records.groupBy("year", "block")
        .agg(
            F.count_if(F.col("flagged") & dated).alias("n"),
            F.count("year").alias("all_n"),
        )
        .where(F.col("all_n") > 0)
    )
    per_year = per_block.groupBy("year").agg(F.sum("all_n").alias("total"))
    joined = per_block.where(F.col("n") > 0).join(per_year, "year")
    return joined.select("year", "block", "n", percent(F.col("n"), F.col("total")).alias("pct"))


def domestic_share_per_year(records: DataFrame) -> DataFrame:
    """(year, n_true, n_false, pct) for each readable year."""
    return keyed_flag_share(records, "year", "domestic", require_key=True)


def domestic_share_per_type(records: DataFrame) -> DataFrame:
    """(primary_type, n_true, n_false, pct) for each type."""
    return keyed_flag_share(records, "primary_type", "domestic")


def flagged_share_per_type(records: DataFrame) -> DataFrame:
    """(primary_type, n, n_flagged, pct): share of each type's records that are flagged."""
    counts = records.groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("flagged")).alias("n_flagged")
    )
    return counts.select(
        "primary_type", "n", "n_flagged", percent(F.col("n_flagged"), F.col("n")).alias("pct")
    )


# --------------------------------------------------------------------------
# All counts from one read
# --------------------------------------------------------------------------


def _dimension(name: str, label: Column) -> Column:
    return F.struct(F.lit(name).alias("dimension"), label.cast("string").alias("label"))


def all_counts(records: DataFrame) -> DataFrame:
    """(dimension, label, n) for total, domestic, type, block and year at once.

    Each record is fanned out to the dimensions it belongs to and a single
    keyed count runs over the result, so the export is read and shuffled once.
    """
    dims = F.array(
        _dimension("total", F.lit(None)),
        F.when(F.col("domestic").isNotNull(), _dimension("domestic", F.col("domestic_text"))),
        _dimension("type", F.col("primary_type")),
        F.when(F.col("flagged"), _dimension("block", F.col("block"))),
        F.when(F.col("year").isNotNull(), _dimension("year", year_label(F.col("year")))),
    )
    fanned = records.select(F.inline(F.filter(dims, lambda d: d.isNotNull())))
    return fanned.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("n"))


def result_rows(counts: DataFrame) -> DataFrame:
    """(result, label, n, pct): the four saved results from `all_counts` rows.

    Block rows get pct = 100 * n / total; the total is the one `total` row.
    """
    total = counts.where(F.col("dimension") == "total").select(F.col("n").alias("total"))
    results = counts.where(F.col("dimension") != "total")
    joined = results.crossJoin(F.broadcast(total))
    pct = F.when(F.col("dimension") == "block", percent(F.col("n"), F.col("total")))
    return joined.select(
        F.col("dimension").alias("result"), "label", "n", pct.cast("double").alias("pct")
    )


def summary_report(records: DataFrame, k: int = 10, offset: int = 0) -> DataFrame:
    """(section, rank, label, n, pct): leading years, types and blocks, then the
    domestic share, as the printed report lists them.

    Each section skips `offset` rows and keeps the next `k`; a short section
    keeps what it has. All sections come from one keyed count.
    """
    return summary_from_results(result_rows(staged(all_counts(records))), k, offset)


def summary_from_results(rows: DataFrame, k: int = 10, offset: int = 0) -> DataFrame:
    """The summary report from `result_rows`; see `summary_report`."""

    def section(name: str, order: list[Column]) -> DataFrame:
        part = rows.where(F.col("result") == name).select(
            F.lit(name).alias("section"), "label", "n", "pct"
        )
        return ranked(top_k(part, order, k, offset), order)

    years = section("year", by_label("label"))
    types = section("type", by_measure("n", "label"))
    blocks = section("block", by_measure("n", "label"))
    flags = rows.where(F.col("result") == "domestic").agg(
        F.coalesce(F.sum(F.when(F.col("label") == "true", F.col("n"))), F.lit(0)).alias("n_true"),
        F.coalesce(F.sum(F.when(F.col("label") == "false", F.col("n"))), F.lit(0)).alias("n_false"),
    )
    share = flags.select(
        F.lit("domestic").alias("section"),
        F.lit(1).alias("rank"),
        F.lit("domestic").alias("label"),
        F.col("n_true").cast("long").alias("n"),
        percent(F.col("n_true"), F.col("n_true") + F.col("n_false")).alias("pct"),
    )
    columns = ["section", "rank", "label", "n", "pct"]
    return (
        years.select(*columns)
        .unionByName(types.select(*columns))
        .unionByName(blocks.select(*columns))
        .unionByName(share.select(*columns))
    )


# --------------------------------------------------------------------------
# Entries over a folder of tables
# --------------------------------------------------------------------------


def export_records(spark: SparkSession, tables_dir: str, table: str = "incident_lines") -> DataFrame:
    """Incident records of the export table `table` in `tables_dir`."""
    return incident_records(read_export_table(spark, table_path(tables_dir, table)))


def domestic_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_counts(export_records(spark, tables_dir))


def domestic_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_share(export_records(spark, tables_dir))


def type_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_counts(export_records(spark, tables_dir))


def block_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_share(export_records(spark, tables_dir))


def year_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_counts(export_records(spark, tables_dir))


def incident_total_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_total(export_records(spark, tables_dir))


def block_flagged_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_flagged_counts(export_records(spark, tables_dir))


def top_types_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_types_per_year(export_records(spark, tables_dir))


def block_share_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_share_per_year(export_records(spark, tables_dir))


def domestic_share_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_share_per_year(export_records(spark, tables_dir))


def domestic_share_per_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domestic_share_per_type(export_records(spark, tables_dir))


def flagged_share_per_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_share_per_type(export_records(spark, tables_dir))


def all_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_counts(export_records(spark, tables_dir))


def summary_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_report(export_records(spark, tables_dir))
