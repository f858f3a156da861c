"""Exact top-k vector search with segment statistics.

Vectors are cut into equal segments. From the mean and deviation of each segment
follows the least distance two vectors can have, or here the greatest inner
product: per segment, length x (mean x mean + deviation x deviation). Each block
of queries meets each block of vectors once; bounds from few long segments, then
from more and shorter ones, discard pairs that cannot enter a query's best k, and
exact integer products decide among the survivors. Each pair of blocks returns
at most k vectors per query, and a last ranking merges them.

Components are scaled and rounded down to integers. A vector that is null, or
holds a null or a component that is not finite, takes no part; shorter vectors
count as padded with zeros. Ties go to the smaller id. Rows with the same id are
separate candidates, but a query never finds a row with its own id, and its
first row by vector stands for a repeated query id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.staging import staged
from blotter.session import table_path

SCALE = 64
BLOCK_ROWS = 1024
SEGMENTS = (4, 16)
MARGIN = 1e-6


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """`(vec_id, v)` with integer components, without vectors that take no part."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & usable).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for n, v in enumerate(vectors):
        rows[n, : len(v)] = v
    return rows


def segment_summary(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, weighted so that the product of two summaries
    is an upper bound of the vectors' inner product."""
    size = -(-rows.shape[1] // segments)
    padded = np.pad(rows.astype(np.float64), ((0, 0), (0, size * segments - rows.shape[1])))
    parts = padded.reshape(len(rows), segments, size)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * size**0.5


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one block for every query of another, as (query_id, vec_id, score)."""
    width = max(map(len, [*queries["v"], *vectors["v"]]), default=0)
    vectors = vectors.sort_values("vec_id")
    ids, q, x = vectors["vec_id"].to_numpy(), _matrix(queries["v"], width), _matrix(vectors["v"], width)
    levels = [(segment_summary(q, n), segment_summary(x, n)) for n in SEGMENTS]
    coarse = levels[0][0] @ levels[0][1].T
    own = np.searchsorted(ids, queries["vec_id"], "left"), np.searchsorted(ids, queries["vec_id"], "right")
    found = []
    for row, (bounds, start, end) in enumerate(zip(coarse, *own)):
        bounds[start:end] = to_beat = -np.inf  # a query doesn't find itself
        if len(ids) - (end - start) > k:  # exact scores of the most promising vectors set the score to beat
            to_beat = (x[np.argpartition(-bounds, k - 1)[:k]] @ q[row]).min()
        slack = MARGIN * (1 + abs(to_beat)) if np.isfinite(to_beat) else 0  # for rounding in the bounds
        left = np.flatnonzero((bounds > -np.inf) & (bounds >= to_beat - slack))
        for of_queries, of_vectors in levels[1:]:
            left = left[of_vectors[left] @ of_queries[row] >= to_beat - slack]
        scores = x[left] @ q[row]
        best = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(best), queries["vec_id"].iloc[row]), ids[left[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: for each query the k vectors of greatest inner product."""

    def dealt(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-rows.count() // BLOCK_ROWS))
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks

    queries, query_blocks = dealt(staged(queries.groupBy("vec_id").agg(F.min("v").alias("v"))), "q")
    vectors, vector_blocks = dealt(staged(vectors), "x")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = (
        queries.withColumn("x", every(vector_blocks))
        .groupBy("q", "x")
        .cogroup(vectors.withColumn("q", every(query_blocks)).groupBy("q", "x"))
        .applyInPandas(lambda a, b: best_in_block(a, b, k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all others."""
    vectors = quantised(spark.read.parquet(table_path(sf_dir, "embeddings")))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
