"""Types and blocks that look like spellings of one another, and so split the counts.

Labels are compared by their words in lower case. Two are variants if their words are
equal, or equal but for one longer word without digits that differs by one character
inserted, deleted or replaced. Such words agree once a character is deleted from one
or both, so candidates are joined on what is left of each label after every
possible deletion, instead of comparing all labels with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.records import incident_records
from blotter.operators.staging import staged
from blotter.session import table_path
from blotter.sources.exports import read_export_table

LEAST_CHARS = 5


def label_counts(records: DataFrame) -> DataFrame:
    """(kind, label, n): records per type and per block, from one read."""
    labels = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("label")) for k, c in (("type", "primary_type"), ("block", "block"))))
    counts = records.select(F.inline(labels)).groupBy("kind", "label").agg(F.count("*").alias("n"))
    return counts.where(F.col("label").isNotNull())


def label_variants(counts: DataFrame) -> DataFrame:
    """(kind, label, variant, n, n_variant) for all pairs of variants; `label` is the more frequent."""
    words = F.filter(F.split(F.lower("label"), " "), lambda word: word != "")
    labels = staged(counts.withColumn("words", words))
    # For each word that may differ: its place, the other words, and what deletions leave of it.
    at = labels.select("*", F.posexplode("words").alias("at", "word"))
    at = at.where((F.length("word") >= LEAST_CHARS) & ~F.col("word").rlike(r"\p{Nd}"))
    others = F.transform("words", lambda word, i: F.when(i != F.col("at"), word).otherwise(""))
    left = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))),
    )
    keyed = at.select("kind", "label", "n", "word", "at", others.alias("others"), F.explode(F.array_distinct(F.concat(F.array("word"), left))).alias("rest"))
    keyed = keyed.select("kind", F.xxhash64("at", "others", "rest").alias("key"), "label", "n", "word", "at", "others")
    a, b = keyed.alias("a"), keyed.alias("b")
    first = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.label") < F.col("b.label")))
    same = (F.col("a.kind") == F.col("b.kind")) & first
    in_place = (F.col("a.at") == F.col("b.at")) & (F.col("a.others") == F.col("b.others"))
    near = a.join(b, same & (F.col("a.key") == F.col("b.key")) & in_place & (F.levenshtein("a.word", "b.word") == 1))
    x, y = labels.alias("a"), labels.alias("b")
    equal = x.join(y, same & (F.col("a.words") == F.col("b.words")))
    pair = ["a.kind", "a.label", F.col("b.label").alias("variant"), "a.n", F.col("b.n").alias("n_variant")]
    return near.select(*pair).union(equal.select(*pair)).distinct()


def label_variants_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_variants(label_counts(incident_records(read_export_table(spark, table_path(tables_dir, "incident_lines")))))
