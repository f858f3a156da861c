"""Counting operators shared by the batch reports and the streams.

All of them are plain `groupBy`/`agg` plans: Spark aggregates partially inside
each map task before the shuffle, so a key holding a large share of the rows
costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.shares import fraction, percent


def count_by_key(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    """One row per key value (NULL is a key of its own) with its row count `n`."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.groupBy(key_col.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def count_all(df: DataFrame) -> DataFrame:
    """One row: the number of rows, `n`."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def flag_ratio(df: DataFrame, flag: str = "domestic") -> DataFrame:
    """One row: n_true, n_false, ratio (3 places) and pct (2 places).

    Flags are identified by value, so all-true input gives ratio 1 and pct 100;
    with no valid flag both are 0.
    """
    counts = df.agg(
        F.count_if(F.col(flag)).alias("n_true"),
        F.count_if(~F.col(flag)).alias("n_false"),
    )
    valid = F.col("n_true") + F.col("n_false")
    return counts.select(
        "n_true",
        "n_false",
        fraction(F.col("n_true"), valid).alias("ratio"),
        percent(F.col("n_true"), valid).alias("pct"),
    )


def keyed_flag_share(
    df: DataFrame, key: str, flag: str = "domestic", require_key: bool = False
) -> DataFrame:
    """Per key: n_true, n_false and the true share in percent (0 if neither).

    With `require_key`, rows whose key is NULL form no group.
    """
    counts = df.groupBy(key).agg(
        F.count_if(F.col(flag)).alias("n_true"),
        F.count_if(~F.col(flag)).alias("n_false"),
        F.count(key).alias("_keyed"),
    )
    if require_key:
        counts = counts.where(F.col("_keyed") > 0)
    return counts.select(
        key,
        "n_true",
        "n_false",
        percent(F.col("n_true"), F.col("n_true") + F.col("n_false")).alias("pct"),
    )


def share_of_total(
    counts: DataFrame, total: DataFrame, n: str = "n", total_col: str = "total"
) -> DataFrame:
    """Attach `pct = 100 * n / total` to keyed counts, total being a one-row frame.

    The one-row side comes from a global aggregate, so its size is fixed at one
    row whatever the input; broadcasting it keeps the keyed side unshuffled.
    """
    joined = counts.crossJoin(F.broadcast(total.select(F.col(total_col).alias("_total"))))
    return joined.select(
        *[c for c in counts.columns],
        percent(F.col(n), F.col("_total")).alias("pct"),
    )
