"""The old positional way of reading the export, kept for comparing with earlier outputs.

Earlier jobs cut each line at every comma, ignoring quotes, tested fields by
substring, and skipped only lines starting with `BR`. `positional_results`
computes their four results that way; `legacy_report_text` reproduces the
console report they printed from those results, including the rows it skipped
and the letters it deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.fields import comma_pieces
from blotter.functions.printed import printed_pair
from blotter.functions.shares import fraction, percent
from blotter.operators.staging import staged
from blotter.session import table_path
from blotter.sources.exports import read_export_table

# Console text of the old report, line for line: progress lines, section
# banners and the closing lines, as printed (each print also ended a line).
PROGRESS_LINES = [
    "FINISHING REPORT[1/4].......",
    "",
    "FINISHING REPORT[2/4].......",
    "",
    "FINISHING REPORT[3/4].......",
    "",
    "FINISHING REPORT[4/4].......",
    "",
    "",
]
SECTION_BANNERS = {
    "year": "------NUMBER OF CRIMES SORTED BY YEAR-----",
    "type": "-------MOST FREQUENT CRIMES REPORT--------",
    "block": "-------MOST DANGEROUS PLACES REPORT-------",
}
START_LINES = ["---------------  START  ------------------", ""]
END_LINES = ["------------  END OF REPORT  -------------", "", ""]
DOMESTIC_BANNER = ["-------PERCENTAGE OF DOMESTIC VIOLENCE-------", ""]
DOMESTIC_PREFIX = "DOMESTIC VIOLENCE [%]:  "
DOMESTIC_END = ["", "---------------END OF REPORT-----------------"]

# Rows the old report skipped at the top of each saved file, and how many it printed.
SKIPPED_ROWS = {"year": 1, "type": 1, "block": 0}
REPORT_ROWS = 10


def _entry(result: str, label: Column) -> Column:
    return F.struct(F.lit(result).alias("result"), label.alias("label"))


def positional_results(lines: DataFrame, prefix: str = "BR") -> DataFrame:
    """(result, label, n, pct): the four results computed positionally.

    Lines whose text starts with `prefix` are skipped; header and empty lines
    count. Field i is the i-th comma-separated piece, NULL when absent.
    `domestic` keeps field 9 texts containing `true` or `false`; `block`
    counts field 3 over lines whose field 8 lacks `false`, as a percentage of
    all counted lines; `year` takes characters 7 to 10 of field 2's first
    word, over lines whose field 2 is not a substring of `2018`.
    """
    line = F.col("line")
    kept = lines.where(~line.startswith(prefix)).select(comma_pieces(line).alias("_pieces"))
    f2, f3, f5, f8, f9 = (F.get(F.col("_pieces"), i) for i in (2, 3, 5, 8, 9))
    domestic_ok = f9.contains("true") | f9.contains("false")
    block_ok = ~F.coalesce(f8.contains("false"), F.lit(False))
    year_ok = f2.isNotNull() & ~F.lit("2018").contains(f2)
    year_text = F.substring(F.split_part(f2, F.lit(" "), F.lit(1)), 7, 4)
    entries = F.array(
        _entry("total", F.lit(None).cast("string")),
        F.when(domestic_ok, _entry("domestic", f9)),
        _entry("type", f5),
        F.when(block_ok, _entry("block", f3)),
        F.when(year_ok, _entry("year", year_text)),
    )
    fanned = kept.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
    counts = staged(fanned.groupBy("result", "label").agg(F.count(F.lit(1)).alias("n")))
    total = counts.where(F.col("result") == "total").select(F.col("n").alias("total"))
    rows = counts.where(F.col("result") != "total").crossJoin(F.broadcast(total))
    pct = F.when(F.col("result") == "block", percent(F.col("n"), F.col("total")))
    return rows.select("result", "label", "n", pct.cast("double").alias("pct"))


def _section_order() -> list[Column]:
    """Old file order of each section: years by label (blank first), types by
    count, blocks by rounded share then count; ties by label."""
    result = F.col("result")
    return [
        F.when(result == "block", -F.col("pct")),
        F.when(result != "year", -F.col("n")),
        F.when(result == "year", F.coalesce(F.col("label"), F.lit(""))),
        F.col("label").asc_nulls_last(),
    ]


def _section_rows(results: DataFrame) -> DataFrame:
    """(result, rank, text) of the printed rows: old file order, skipped rows,
    rank from 1, every lower-case `u` deleted. One windowed pass; each task
    keeps only the leading rows of each section before the shuffle."""
    sections = results.where(F.col("result").isin(*SECTION_BANNERS))
    window = Window.partitionBy("result").orderBy(*_section_order())
    position = F.row_number().over(window)
    skipped = F.when(F.col("result") == "block", SKIPPED_ROWS["block"]).otherwise(
        SKIPPED_ROWS["year"]
    )
    numbered = sections.withColumn("_pos", position).where(
        F.col("_pos") <= REPORT_ROWS + max(SKIPPED_ROWS.values())
    )
    kept = numbered.where(
        (F.col("_pos") > skipped) & (F.col("_pos") <= skipped + REPORT_ROWS)
    ).withColumn("rank", (F.col("_pos") - skipped).cast("int"))
    number = F.when(F.col("result") == "block", F.col("pct").cast("string")).otherwise(
        F.col("n").cast("string")
    )
    text = F.concat(
        F.col("rank").cast("string"),
        F.lit("    "),
        F.translate(printed_pair(F.col("label"), number), "u", ""),
    )
    return kept.select("result", "rank", text.alias("text"))


def legacy_report_text(spark: SparkSession, results: DataFrame) -> DataFrame:
    """(line_no, text): the console report printed from positional results.

    Years and types skip their first saved row, as the old job did; blocks
    start at the first. Every lower-case `u` is deleted from printed rows.
    The domestic share is true / (true + false) to 3 places with a `%` sign.
    Only the 10 rows of each section and the two flag counts are used.
    """
    # Fixed text, placed by (part, position): part 0 the progress lines, then
    # for section i: 3i+1 banner, 3i+2 its rows, 3i+3 closing lines.
    fixed = [(0, i, t) for i, t in enumerate(PROGRESS_LINES)]
    part_of = {}
    for i, result in enumerate(SECTION_BANNERS):
        part_of[result] = 3 * i + 2
        opening = [SECTION_BANNERS[result], *START_LINES]
        fixed += [(3 * i + 1, j, t) for j, t in enumerate(opening)]
        fixed += [(3 * i + 3, j, t) for j, t in enumerate(END_LINES)]
    share_part = 3 * len(SECTION_BANNERS) + 1
    fixed += [(share_part, j, t) for j, t in enumerate(DOMESTIC_BANNER)]
    fixed += [(share_part + 2, j, t) for j, t in enumerate(DOMESTIC_END)]
    literal = spark.createDataFrame(fixed, "part int, pos int, text string")

    rows = _section_rows(results)
    part = F.create_map(*[x for r, p in part_of.items() for x in (F.lit(r), F.lit(p))])
    # Each printed row ended in a newline of its own, so a blank line follows it.
    printed = rows.select(
        part[F.col("result")].alias("part"),
        F.inline(
            F.array(
                F.struct((F.col("rank") * 2 - 2).alias("pos"), F.col("text").alias("text")),
                F.struct((F.col("rank") * 2 - 1).alias("pos"), F.lit("").alias("text")),
            )
        ),
    )
    flags = results.where(F.col("result") == "domestic").agg(
        F.coalesce(F.sum(F.when(F.col("label") == "true", F.col("n"))), F.lit(0)).alias("t"),
        F.coalesce(F.sum(F.when(F.col("label") == "false", F.col("n"))), F.lit(0)).alias("f"),
    )
    share = flags.select(
        F.lit(share_part + 1).alias("part"),
        F.lit(0).alias("pos"),
        F.concat(
            F.lit(DOMESTIC_PREFIX),
            fraction(F.col("t"), F.col("t") + F.col("f")).cast("string"),
            F.lit("%"),
        ).alias("text"),
    )
    lines = literal.unionByName(printed).unionByName(share)
    numbered = lines.withColumn(
        "line_no", F.row_number().over(Window.orderBy("part", "pos")).cast("int")
    )
    return numbered.select("line_no", "text")


def positional_results_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return positional_results(lines)


def legacy_report_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return legacy_report_text(spark, positional_results(lines))
