"""Hard negatives by a vertical scan of vector dimensions.

For an anchor, its positives are the most similar vectors of its own label, and
the hard negatives of a positive are the most similar vectors of other labels
whose score lies in a window below the positive's. Scores are inner products of
integer components.

Vectors are dealt to blocks and stored there by dimension. An anchor reads the
dimensions in descending order of its own magnitudes. The least and greatest value
of each dimension in the block bound what the unread ones can still add, so after
every few dimensions each candidate has a lower and an upper bound of its score. A
bitmap holds the candidates that can still enter a result: for positives, the best
k; for negatives, the best few of a window, for each window. It shrinks until the
last dimension has been read and the scores are exact. Each block returns its best,
and a last ranking merges the blocks.

Rows with a null id, label or vector, or a component that is null or not finite,
take no part; shorter vectors count as padded with zeros. Ties go to the smaller
id. Rows with the same id are separate candidates, but an anchor never finds a row
with its own id, and its least row by label and vector stands for a repeated id. A
positive without negatives in its window returns no row, nor does an anchor
without positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW_PERCENT = (50, 95)
BLOCK_VECTORS = 1 << 13
BLOCK_ANCHORS = 1 << 13
DIMENSIONS_AT_ONCE = 8


def labelled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """`(vec_id, label, v)` with integer components, without rows that take no part."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite
    return vectors.filter(usable).select("vec_id", "label", F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


class Block:
    """Vectors by dimension, ordered by id."""

    def __init__(self, vectors: pd.DataFrame):
        vectors = vectors.sort_values("vec_id", kind="stable")
        self.ids, self.labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        width = max(map(len, vectors["v"]), default=0)
        self.dimensions = np.zeros((width, len(vectors)), np.int64)
        for n, v in enumerate(vectors["v"]):
            self.dimensions[: len(v), n] = v
        self.least, self.greatest = (f(axis=1, initial=0) for f in (self.dimensions.min, self.dimensions.max))

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, possible) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of the `candidates` (one flag per row) that `possible(lower,
        upper)` never ruled out."""
        anchor = np.pad(anchor, (0, max(0, len(self.least) - len(anchor))))[: len(self.least)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        unread = np.cumsum(np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1], axis=1)[:, ::-1]
        unread = np.pad(unread, ((0, 0), (0, 1)))  # least and greatest sums of the dimensions from each on
        bitmap = candidates.copy()
        left = np.flatnonzero(bitmap)
        scores = np.zeros(len(left), np.int64)
        for start in range(0, len(order), DIMENSIONS_AT_ONCE):
            for n in order[start : start + DIMENSIONS_AT_ONCE]:
                scores += anchor[n] * self.dimensions[n, left]
            below, above = unread[:, min(start + DIMENSIONS_AT_ONCE, len(order))]
            kept = possible(scores + below, scores + above)
            bitmap[left[~kept]] = False
            left, scores = np.flatnonzero(bitmap), scores[kept]
        return left, scores


def _greatest(scores: np.ndarray, k: int) -> int | None:
    """The k-th greatest score, if there are as many."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else None


def _best(left: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, ties by row and so by id."""
    return np.lexsort((left, -scores))[:k]


def best_positives(block: Block, vec_id: int, label: int, anchor: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(id, score) of the k most similar vectors of the anchor's label."""

    def possible(lower, upper):
        to_beat = _greatest(lower, k)
        return np.ones(len(lower), bool) if to_beat is None else upper >= to_beat

    left, scores = block.scan(anchor, (block.labels == label) & (block.ids != vec_id), possible)
    best = _best(left, scores, k)
    return [*zip(block.ids[left[best]].tolist(), scores[best].tolist())]


def best_in_windows(
    block: Block, vec_id: int, label: int, anchor: np.ndarray, windows: list[tuple[int, int]], k: int
) -> list[tuple[int, int, int]]:
    """(window, id, score) of the k most similar vectors of other labels in each window
    (least, greatest score)."""

    def possible(lower, upper):
        kept = np.zeros(len(lower), bool)
        for least, greatest in windows:
            to_beat = _greatest(lower[(lower >= least) & (upper <= greatest)], k)
            kept |= (upper >= (least if to_beat is None else to_beat)) & (lower <= greatest)
        return kept

    left, scores = block.scan(anchor, (block.labels != label) & (block.ids != vec_id), possible)
    found = []
    for n, (least, greatest) in enumerate(windows):
        inside = np.flatnonzero((scores >= least) & (scores <= greatest))
        best = inside[_best(left[inside], scores[inside], k)]
        found += zip([n] * len(best), block.ids[left[best]].tolist(), scores[best].tolist())
    return found


def _per_block(anchors: DataFrame, vectors: DataFrame, by: list[str], find, schema: str) -> DataFrame:
    """`find(block, anchor)` for every anchor and every block of the vectors that agree with it
    in the columns `by`. Both sides are dealt to blocks of bounded size, also within one
    value of `by`, so a frequent label is spread over many tasks."""

    def dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, DataFrame]:
        count = F.greatest(F.ceil(F.count("*") / size), F.lit(1)).cast("int")
        sizes = stored(rows.groupBy(*by).agg(count.alias(f"{name}s")), "block-counts")
        rows = rows.join(sizes, by) if by else rows.crossJoin(sizes)  # `sizes` is a single row
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), f"{name}s").cast("int")).drop(f"{name}s"), sizes

    def everywhere(rows: DataFrame, name: str, sizes: DataFrame) -> DataFrame:
        rows = rows.join(sizes, by) if by else rows.crossJoin(sizes)
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))).drop(f"{name}s")

    dealt_anchors, anchor_blocks = dealt(anchors, "a", BLOCK_ANCHORS)
    dealt_vectors, vector_blocks = dealt(vectors, "x", BLOCK_VECTORS)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(of_anchors: pd.DataFrame, of_vectors: pd.DataFrame) -> pd.DataFrame:
        block = Block(of_vectors)
        rows = [row for anchor in of_anchors.itertuples() for row in find(block, anchor)] if len(block.ids) else []
        return pd.DataFrame(rows, columns=names)

    return (
        everywhere(dealt_anchors, "x", vector_blocks)
        .groupBy(*by, "a", "x")
        .cogroup(everywhere(dealt_vectors, "a", anchor_blocks).groupBy(*by, "a", "x"))
        .applyInPandas(run, schema)
    )


def _first(rows: DataFrame, groups: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """For each of the first `positives` of every anchor, the first `negatives` whose score is
    within `window_percent` of the positive's. Both tables as `labelled_vectors` returns them."""
    anchors = stored(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("x")).select("vec_id", "x.*"), "anchors")
    near = _per_block(
        anchors,
        vectors,
        ["label"],
        lambda block, a: [(a.vec_id, *p) for p in best_positives(block, a.vec_id, a.label, a.v, positives)],
        "anchor_id long, positive_id long, positive_score long",
    )
    near = stored(_first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    pairs = F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    low, high = window_percent

    def find(block: Block, a) -> list[tuple]:
        ends = [(p, -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in a.positives]
        ends = [(p, least, greatest) for p, least, greatest in ends if least <= greatest]
        rows = best_in_windows(block, a.vec_id, a.label, a.v, [window[1:] for window in ends], negatives)
        return [(a.vec_id, ends[n][0]["positive_id"], x, ends[n][0]["positive_score"], score) for n, x, score in rows]

    found = _per_block(
        anchors.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(pairs), "vec_id"),
        vectors,
        [],
        find,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
