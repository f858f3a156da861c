"""Ordering, top-k and ranking with a deterministic tie-break.

Every order used by the reports is total: measure first, then the label in
code-point order with NULL last, so limits never depend on partitioning.
Spark compares strings by their UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_measure(measure: str, label: str) -> list[Column]:
    """Measure descending, then label ascending with NULL last."""
    return [F.col(measure).desc(), F.col(label).asc_nulls_last()]


def by_label(label: str) -> list[Column]:
    """Label ascending with NULL last."""
    return [F.col(label).asc_nulls_last()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0) -> DataFrame:
    """Rows `offset + 1` to `offset + k` in `order`.

    Planned as a take-ordered: each task keeps its own best `offset + k` rows,
    so only those cross the network.
    """
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(k)


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1, 2, ... in `order`.

    Only for already-limited frames: a global window puts every row in one task.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """First `k` rows of each group in `order`, numbered from 1.

    Spark plans this as a window group limit: each task drops rows past the
    k-th of every group before the shuffle.
    """
    window = Window.partitionBy(group).orderBy(*order)
    numbered = df.withColumn(rank_col, F.row_number().over(window).cast("int"))
    return numbered.where(F.col(rank_col) <= k)
