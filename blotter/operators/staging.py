"""Reusing an intermediate result without reading the input again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import run_folder, shared_folder


def staged(df: DataFrame) -> DataFrame:
    """Compute `df` now, keep it in the shared checkpoint folder, and read it from there.

    Used where one aggregate (at most a row per key) feeds two branches of a
    plan. Spark plans each branch separately and, once column pruning has made
    the branches differ, would read and parse the whole input once per branch.
    The reliable checkpoint also cuts the lineage, so a lost executor does not
    send the job back to the input.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it from there.

    For intermediate tables that grow with the input and are read more than
    once: columnar and compressed, they take far less room than a checkpoint,
    and a lost executor does not send the job back to the input. The folder
    can go once the result that was made from it has been written.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
