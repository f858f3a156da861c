"""Quality rules and a hashed n-gram likelihood ratio, in DataFrame functions only.

Base rules count words, symbols, repeated lines and repeated five-word windows,
and set aside texts that are too short or repeat themselves. The others are kept
if their words look more like trusted text than the corpus does on average: each
word and each word pair is hashed to a bucket, and a text's score is the mean
over them of the logarithm of

    (trusted count + PRIOR) / (count expected from the whole corpus + PRIOR).

A bucket that is rare in either has little weight. Corpus counts cover every
document. Trusted counts are learned from up to `TRUSTED_ROWS` trusted documents,
drawn by a hash of `doc_id`, whose ids are few enough to go to every task, so no text
is shuffled. Null and empty texts have no words
and fail the base rules. Rows are judged one by one, so repeated rows get equal
verdicts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.staging import staged
from blotter.session import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 10
REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
BUCKETS = 1 << 15
PRIOR = 10.0
LEAST_SCORE = -0.1
TRUSTED_ROWS = 50_000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` loops over it."""
    return F.transform(F.array(value), use)[0]


def with_words(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` (null as empty) and its `words`."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn(
        "words", F.filter(F.split("text", WHITE_SPACE), lambda word: word != "")
    )


def _window_hashes(words: Column) -> Column:
    """A hash of every window of `REPEAT_WINDOW` words."""
    last = F.size(words) - REPEAT_WINDOW
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
        bound(
            F.transform(words, lambda word: F.xxhash64(word)),
            lambda h: F.transform(
                F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + n) for n in range(REPEAT_WINDOW)))
            ),
        )
    )


def _covered_words(hashes: Column) -> Column:
    """Number of words in windows whose hash stands in `hashes` twice or more."""

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    none_yet = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        bound(ordered, repeated),
        none_yet,
        lambda seen, at: F.struct(
            (at + REPEAT_WINDOW).alias("end"),
            (seen["n"] + F.least(F.lit(REPEAT_WINDOW), at + REPEAT_WINDOW - seen["end"])).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def rule_counts(worded: DataFrame) -> DataFrame:
    """The counts of the base rules, and `base_failed`."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    counted = worded.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(
            _window_hashes(F.col("words")),
            lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0)).otherwise(_covered_words(x)),
        )
        .cast("long")
        .alias("n_repeat_words"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | too_repetitive)


def _buckets(words: Column) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    return bound(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda h: F.concat(
            F.transform(h, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")),
            F.transform(
                F.slice(h, 2, F.greatest(F.size(h), F.lit(1))),
                lambda x, i: F.pmod(F.xxhash64(F.get(h, i), x), F.lit(BUCKETS)).cast("int"),
            ),
        ),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row: an array of `BUCKETS` log ratios between trusted text and the corpus.

    `trusted` holds the `doc_id` of trusted documents; `trusted_rows` of them are learned from."""
    drawn = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    chosen = staged(drawn.withColumn("chosen", F.lit(1)))
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    text = F.filter(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), lambda word: word != "")
    counts = (
        flagged.select("chosen", F.explode(_buckets(text)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("chosen").alias("n_trusted"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows = F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("n", F.lit(0)), F.coalesce("n_trusted", F.lit(0)))))
    found = every.join(counts, "bucket", "left").agg(
        rows.cast("array<struct<bucket: int, n: bigint, n_trusted: bigint>>").alias("rows"),
        F.coalesce(F.sum("n_trusted") / F.sum("n"), F.lit(0.0)).alias("share"),
    )
    ratio = lambda x: F.log((x["n_trusted"] + PRIOR) / (x["n"] * F.col("share") + PRIOR))
    return found.select(F.transform("rows", ratio).alias("ratios"))


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The base rules' counts, the mean log ratio `score`, and whether a document is `kept`."""
    # One number per bucket, so its size is fixed; as a constant it is not copied into rows.
    values = log_ratios(docs, trusted).select(F.array_join(F.col("ratios").cast("array<string>"), " ")).first()[0]
    ratios = F.split(F.lit(values), " ").cast("array<double>")
    counted = rule_counts(with_words(docs))
    total = F.aggregate(_buckets(F.col("words")), F.lit(0.0), lambda x, bucket: x + F.get(ratios, bucket))
    score = F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0)
    return (
        counted.withColumn("score", score)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
        .drop("words")
    )


def quality_rules_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and verdict of every document; documents labelled good are the trusted ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).filter("quality = 1")
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept score"
    return judge_quality(docs, trusted).select(*columns.split())
