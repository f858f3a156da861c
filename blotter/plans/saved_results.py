"""The historical batch job and its saved result files.

The job reads the export once, keeps the counts of every dimension as a small
table in its output folder, writes the `domestic`, `type`, `block` and `year`
result folders (one text file of printed pairs each, never overwriting), and
prints a report of the leading rows and the domestic share.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.printed import pair_label, pair_value, printed_pair, unlabelled_value
from blotter.functions.shares import fraction
from blotter.operators.records import incident_records
from blotter.plans.batch_reports import all_counts, result_rows, summary_from_results
from blotter.session import run_folder, table_path
from blotter.sources.exports import read_export_table

RESULTS = ("domestic", "type", "block", "year")

SAVED_LINE_COLUMNS = ["result", "line_no", "line"]


def _line_order(result: Column) -> list[Column]:
    """Type and block files list the largest counts first; year and domestic
    files list labels ascending (`false` before `true`)."""
    by_count = result.isin("type", "block")
    return [
        F.when(by_count, -F.col("n")).otherwise(F.lit(0)),
        F.col("label").asc_nulls_last(),
    ]


def result_lines(rows: DataFrame) -> DataFrame:
    """(result, line_no, line): each result row printed as a pair, numbered in file order.

    Counts print as integers; block shares print as the shortest decimal that
    reads back to the same double, with at least one digit after the point.
    The numbering window holds one result at a time: at most a row per label.
    """
    number = F.when(F.col("result") == "block", F.col("pct").cast("string")).otherwise(
        F.col("n").cast("string")
    )
    window = Window.partitionBy("result").orderBy(*_line_order(F.col("result")))
    return rows.select(
        "result",
        F.row_number().over(window).cast("long").alias("line_no"),
        printed_pair(F.col("label"), number).alias("line"),
    )


def write_result_files(lines: DataFrame, out_dir: str) -> list[str]:
    """Write each result as one text file in `out_dir/<result>`; fails if a folder exists.

    The four writes are independent small jobs, so they are submitted side by
    side and Spark runs their tasks together.
    """

    def write(result: str) -> str:
        path = f"{out_dir}/{result}"
        (
            lines.where(F.col("result") == result)
            .repartition(1)
            .sortWithinPartitions("line_no")
            .select("line")
            .write.mode("errorifexists")
            .text(path)
        )
        return path

    with ThreadPoolExecutor(max_workers=len(RESULTS)) as pool:
        return list(pool.map(write, RESULTS))


def report_lines(summary: DataFrame) -> list[str]:
    """The printed report: 10 years, 10 types, 10 blocks and the domestic share.

    `summary` is a summary-report frame of at most 31 rows, so it is fetched.
    """
    titles = {
        "year": "NUMBER OF INCIDENTS BY YEAR",
        "type": "MOST FREQUENT INCIDENT TYPES",
        "block": "BLOCKS WITH MOST INCIDENTS NOT FLAGGED FALSE [% of all]",
    }
    rows = summary.orderBy("section", "rank").collect()
    out: list[str] = []
    for section, title in titles.items():
        out.append(title)
        for row in (r for r in rows if r["section"] == section):
            value = row["pct"] if section == "block" else row["n"]
            out.append(f"{row['rank']}    {row['label']!r}, {value}")
        out.append("")
    for row in (r for r in rows if r["section"] == "domestic"):
        out.append(f"DOMESTIC SHARE [%]: {row['pct']}")
    return out


def refuse_existing(spark: SparkSession, folders: list[str]) -> None:
    """Raise if any of `folders` exists, before anything is written."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [hadoop.Path(folder) for folder in folders]
    if found := [str(path) for path in paths if path.getFileSystem(conf).exists(path)]:
        raise FileExistsError(f"results are never overwritten; found {', '.join(found)}")


def batch_report_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    k: int = 10,
    offset: int = 0,
    exclude_years: tuple[str, ...] = (),
) -> DataFrame:
    """Run the historical batch job over export `lines`, writing into `out_dir`.

    The printed report leaves out `exclude_years`, skips `offset` rows of each
    section and lists the next `k`; the result files always hold everything.
    Returns (result, label, n, pct) read from the counts table it wrote.
    """
    refuse_existing(spark, [f"{out_dir}/{name}" for name in ("_counts", *RESULTS)])
    records_counts = all_counts(incident_records(lines))
    counts_path = f"{out_dir}/_counts"
    records_counts.write.mode("errorifexists").parquet(counts_path)
    rows = result_rows(spark.read.parquet(counts_path))
    write_result_files(result_lines(rows), out_dir)
    excluded = (F.col("result") == "year") & F.coalesce(F.col("label").isin(*exclude_years), F.lit(False))
    for text in report_lines(summary_from_results(rows.where(~excluded), k, offset)):
        print(text)
    return rows


def batch_report_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job on `incident_lines` into a fresh run folder."""
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return batch_report_job(spark, lines, run_folder(spark, "batch-report"))


def saved_result_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job and return the lines of the four files it wrote."""
    rows = batch_report_job_query(spark, tables_dir)
    return result_lines(rows).select(*SAVED_LINE_COLUMNS)


def read_result_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(result, label, value) from the result folders of a batch run."""
    # A label may hold a carriage return; only a line feed ends a line.
    text = spark.read.option("lineSep", "\n").text([f"{out_dir}/{r}" for r in RESULTS])
    result = F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1)
    line = F.col("value")
    return text.select(
        result.alias("result"),
        pair_label(line).alias("label"),
        F.coalesce(pair_value(line), unlabelled_value(line)).alias("value"),
    )


def result_files_read_back_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job on `incident_lines` and read the files it wrote back."""
    out_dir = run_folder(spark, "batch-report")
    batch_report_job(spark, read_export_table(spark, table_path(tables_dir, "incident_lines")), out_dir)
    return read_result_files(spark, out_dir)


def read_saved_results(saved: DataFrame) -> DataFrame:
    """(line_id, run_id, result, label, value) from saved result lines.

    A well-formed line is a printed pair; any other line gives NULL label and value.
    """
    line = F.col("line")
    return saved.select(
        "line_id", "run_id", "result", pair_label(line).alias("label"), pair_value(line).alias("value")
    )


def read_saved_results_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved = spark.read.parquet(table_path(tables_dir, "saved_tuples"))
    return read_saved_results(saved)


def saved_results_report(
    saved: DataFrame,
    k: int = 10,
    offsets: dict[str, int] | None = None,
    exclude_years: tuple[str, ...] = (),
) -> DataFrame:
    """(run_id, section, rank, label, value): the printed report from saved result lines.

    Each run's year, type and block lines are taken in file order, without the
    first `offsets[section]` (by default 1 for years and types, as the printed
    report skips their first line), and `k` are kept; nothing is counted anew.
    Section `domestic` is the fraction of `true` in each run's domestic counts.
    """
    offsets = {"year": 1, "type": 1, "block": 0} | (offsets or {})
    read = read_saved_results(saved).where(F.col("value").isNotNull())
    skipped = F.element_at(F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair)), F.col("result"))
    listed = read.where(F.col("result").isin(*offsets))
    if exclude_years:
        year = (F.col("result") == "year") & F.coalesce(F.col("label").isin(*exclude_years), F.lit(False))
        listed = listed.where(~year)
    position = F.row_number().over(Window.partitionBy("run_id", "result").orderBy("line_id"))
    sections = (
        listed.withColumn("rank", position - skipped)
        .where(F.col("rank").between(1, k))
        .select("run_id", F.col("result").alias("section"), "rank", "label", "value")
    )
    count = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("value"))), F.lit(0.0))
    total = F.col("t") + F.col("f")
    shares = (
        read.where(F.col("result") == "domestic")
        .groupBy("run_id")
        .agg(count("true").alias("t"), count("false").alias("f"))
        .select(
            "run_id",
            F.lit("domestic").alias("section"),
            F.lit(1).alias("rank"),
            F.lit("domestic").alias("label"),
            F.when(total == 0, 0.0).otherwise(F.round((F.col("t") / total).cast("decimal(20,12)"), 3)).cast("double").alias("value"),
        )
    )
    return sections.unionByName(shares)


def saved_results_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_results_report(spark.read.parquet(table_path(tables_dir, "saved_tuples")))


def compare_saved_results(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """(run_id, result, label, line_id, saved, fresh, change): every saved line of each run
    beside the value of `fresh (result, label, value)`, and what the run's files lack.

    An empty saved label stands for a missing one.
    """
    lines = (
        read_saved_results(saved)
        .where(F.col("value").isNotNull())
        .select("run_id", "result", F.nullif("label", F.lit("")).alias("label"), "line_id", F.col("value").alias("saved"))
    )
    runs = F.broadcast(lines.agg(F.collect_set("run_id").alias("runs")))  # one row: the run numbers
    expected = fresh.join(runs).select(
        F.explode("runs").alias("run_id"), "result", "label", F.col("value").alias("fresh")
    )
    s, f = lines.alias("s"), expected.alias("f")
    same = (
        (F.col("s.run_id") == F.col("f.run_id"))
        & (F.col("s.result") == F.col("f.result"))
        & F.col("s.label").eqNullSafe(F.col("f.label"))
    )
    return s.join(f, same, "full").select(
        F.coalesce("s.run_id", "f.run_id").alias("run_id"),
        F.coalesce("s.result", "f.result").alias("result"),
        F.coalesce("s.label", "f.label").alias("label"),
        "line_id",
        "saved",
        "fresh",
        (F.col("fresh") - F.col("saved")).alias("change"),
    )


def compare_saved_results_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare `saved_tuples` with a new run of the batch job on `incident_lines`."""
    value = F.when(F.col("result") == "block", F.col("pct")).otherwise(F.col("n")).cast("double")
    fresh = batch_report_job_query(spark, tables_dir).select("result", "label", value.alias("value"))
    return compare_saved_results(spark.read.parquet(table_path(tables_dir, "saved_tuples")), fresh)
