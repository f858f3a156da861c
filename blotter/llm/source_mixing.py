"""Mixing sources to target weights, in DataFrame functions only.

Each source's share of all tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they are) and normalised. The exponent is the smallest at which
no source repeats more than `repetition` times within the budget and the mix is no
more even than `entropy` asks (in nats, if given; found by bisection, with one aggregate
over the sources for each step). The budget, if none is given, is the least at which
every source is read in full at least once.

Tokens are estimated as words, or as characters in scripts that leave no blanks between
words; `size` can name another measure.

A source's documents are dealt to `BLOCKS` blocks by a hash of `doc_id`. Every
pass over a source takes its blocks in another hashed order, and the last pass
stops where the budget is spent, to within half a block. `position` (0 to 1)
orders the whole mix: reading by it keeps the weights in every part of the run.

A null source is a source of its own. Documents without words weigh nothing and
go with their block; a source that has no words at all is read once. Rows with
the same `doc_id` are dealt alike. Columns `mix_pass` and `mix_position` of the input are
replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.operators.staging import staged
from blotter.session import table_path

BLOCKS = 64
REPETITION = 1.5
PRECISION = 1e-12
# Scripts written without blanks between words: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF"


def word_count(text: str) -> Column:
    """Words of a text column: runs of anything but spaces, and each character of the
    scripts in `UNSPACED`; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]++")), F.lit(0)).cast("long")


def _powers(totals: DataFrame, largest: float, exponent: float) -> tuple[float, float]:
    """The sum of the sources' words, as parts of the largest source, raised to `exponent`,
    and the entropy of the mix that these powers make."""
    part = F.col("words") / F.lit(largest)
    power = F.pow(part, F.lit(exponent))
    scale, logs = totals.agg(F.sum(power), F.sum(power * F.log(part))).first()
    return scale, math.log(scale) - exponent * logs / scale


def _exponent(
    totals: DataFrame, least: float, largest: float, entropy: float | None, repetition: float, budget: float | None
) -> float:
    """The smallest exponent within both limits; the smallest source repeats most."""

    def within(exponent: float) -> bool:
        scale, spread = _powers(totals, largest, exponent)
        passes = (least / largest) ** (exponent - 1) * (1 if budget is None else budget / (largest * scale))
        return passes <= repetition * (1 + PRECISION) and (entropy is None or spread <= entropy)

    low, high = 0.0, 1.0
    if budget is None and largest > least * repetition:  # then the limit on repetition gives the exponent itself
        low = 1 - math.log(repetition) / math.log(largest / least) if repetition > 1 else 1.0
    if low == 1 or within(low):
        return low
    while high - low > PRECISION:
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def source_weights(
    totals: DataFrame, entropy: float | None = None, repetition: float = REPETITION, budget_words: int | None = None
) -> DataFrame:
    """Per row of `totals (source, words)`: its `weight` in the mix and its `passes`.

    Raises ValueError if the budget can't be met without repeating more than allowed."""
    totals = staged(totals.select("source", "words"))
    worded = totals.filter("words > 0")
    sizes = [f("words").cast("double") for f in (F.min, F.max, F.sum)]
    least, largest, total = worded.agg(*sizes).first()
    if largest is None:
        return totals.withColumns({"weight": F.lit(0.0), "passes": F.lit(1.0)})
    if budget_words is not None and budget_words > repetition * total:
        raise ValueError(f"{budget_words} words repeat the {total:.0f} there are more than {repetition} times")
    exponent = _exponent(worded, least, largest, entropy, repetition, budget_words)
    scale, _ = _powers(worded, largest, exponent)
    power = F.pow(F.col("words") / F.lit(largest), F.lit(exponent))
    weight = F.when(F.col("words") > 0, power / scale).otherwise(0.0)
    budget = budget_words if budget_words is not None else largest * scale
    return totals.withColumn("weight", weight).withColumn(
        "passes", F.when(F.col("words") > 0, F.col("weight") * budget / F.col("words")).otherwise(1.0)
    )


def mix_sources(docs: DataFrame, size: Callable[[str], Column] = word_count, **limits) -> DataFrame:
    """`docs` with one row for each time a document is read, and columns `mix_pass` (from 1)
    and `mix_position`. `size` measures a text column; `limits` are those of `source_weights`."""
    docs = docs.drop("mix_pass", "mix_position")
    block = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(BLOCKS)).cast("int")
    blocks = staged(
        docs.select("source", block.alias("block"), size("text").alias("words"))
        .groupBy("source", "block")
        .agg(F.sum("words").alias("words"))
    )
    weights = source_weights(blocks.groupBy("source").agg(F.sum("words").alias("words")), **limits)
    weights = weights.select(F.col("source").alias("of"), F.col("words").alias("all_words"), "passes")
    order = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64("source", "mix_pass", "block"), "block")
    read = F.sum("words").over(order) - F.col("words")
    plan = (
        blocks.join(weights, F.col("source").eqNullSafe(F.col("of")))
        .filter("passes > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
        .withColumn("done", F.col("mix_pass") - 1 + F.when(F.col("all_words") > 0, read / F.col("all_words")).otherwise(0))
        .withColumn("half", F.when(F.col("all_words") > 0, F.col("words") / F.col("all_words") / 2).otherwise(0))
        .filter((F.col("mix_pass") <= F.floor(F.col("passes") + 1e-9)) | (F.col("done") + F.col("half") < F.col("passes")))
        .groupBy("source", "block")
        .agg(F.collect_list(F.struct("mix_pass", (F.col("done") / F.col("passes")).alias("mix_position"))).alias("reads"))
        .select(F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), "reads")
    )
    plan = stored(plan, "mix-plan")  # a row per source and block, of a size that Spark then knows
    own_block = F.pmod(F.xxhash64(docs["doc_id"]), F.lit(BLOCKS))
    here = docs["source"].eqNullSafe(plan["mix_source"]) & (own_block == plan["mix_block"])
    return docs.join(plan, here).select(*(docs[c] for c in docs.columns), F.inline(plan["reads"]))


def source_mixing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: each reading of a document, its pass and its position."""
    return mix_sources(spark.read.parquet(table_path(sf_dir, "documents"))).select(
        "doc_id", "source", "mix_pass", "mix_position"
    )
