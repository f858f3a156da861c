"""Writing snapshots of running totals after every micro-batch.

A streaming count in complete mode hands `foreachBatch` the whole state, one
row per (topic, label). The sink sorts and cuts it there, where batch
operators are allowed, and writes:

- one CSV per snapshot (two string columns with their header), overwritten,
  and nothing while the totals are empty;
- optionally the full state as Parquet, overwritten;
- optionally a history copy of every snapshot under `history/batch_id=N`,
  overwritten per batch so a replayed batch leaves one copy (off by default:
  a long-running stream would pile up one small file per micro-batch);
- optionally the running domestic percentage, printed after every batch and
  kept as the latest value (or per batch, with the history).

The state is at most one row per key, so the sink's work per batch does not
grow with the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blotter.functions.shares import percent

# CSV settings for snapshots: standard quoting, and blanks inside labels kept.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SNAPSHOT_ROW_SCHEMA = StructType(
    [StructField("label", StringType(), True), StructField("n", LongType(), True)]
)

TOP_ROWS = 15


@dataclass(frozen=True)
class Snapshot:
    """One snapshot file: which topic's totals, its CSV header, its order and cut."""

    name: str
    topic: str
    headers: tuple[str, str]
    by_count: bool = True
    k: int | None = TOP_ROWS

    def order(self) -> list[Column]:
        if self.by_count:
            return [F.col("n").desc(), F.col("label").asc_nulls_last()]
        return [F.col("label").asc_nulls_last()]

    def rows(self, state: DataFrame) -> DataFrame:
        """(label, n) of this snapshot, in order, cut to k."""
        mine = state.where(F.col("topic") == self.topic).select("label", "n").orderBy(*self.order())
        return mine.limit(self.k) if self.k else mine

    def cut(self, state: DataFrame) -> DataFrame:
        """The rows of `state` that this snapshot shows, in one partition."""
        mine = state.where(F.col("topic") == self.topic)
        return mine.orderBy(*self.order()).limit(self.k) if self.k else mine.repartition(1)


@dataclass
class SnapshotSink:
    """A `foreachBatch` function that writes snapshots of the running totals."""

    out_dir: str
    snapshots: list[Snapshot]
    keep_state: bool = False
    share_topic: str | None = None
    keep_history: bool = False

    def snapshot_path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _needed(self, state: DataFrame) -> DataFrame:
        """What the files are made from. A sink of one snapshot needs only the rows it shows, so
        that each of its writes takes one task and not one for each partition of the state."""
        if len(self.snapshots) != 1 or self.keep_state:
            return state
        only = self.snapshots[0]
        if self.share_topic and (only.k or only.topic != self.share_topic):
            return state
        return only.cut(state)

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        state = self._needed(state).persist()
        try:
            if not state.isEmpty():
                self._write(state, batch_id)
            if self.share_topic:
                self._report_share(state, batch_id)
        finally:
            state.unpersist()

    def _write(self, state: DataFrame, batch_id: int) -> None:
        for snap in self.snapshots:
            rows = snap.rows(state)
            h1, h2 = snap.headers
            (
                rows.select(F.col("label").alias(h1), F.col("n").cast("string").alias(h2))
                .coalesce(1)
                .write.mode("overwrite")
                .options(**CSV_OPTIONS)
                .csv(self.snapshot_path(snap.name))
            )
            if self.keep_history:
                ranked = rows.select(
                    F.row_number().over(_window(snap)).cast("int").alias("rank"), "label", "n"
                )
                ranked.coalesce(1).write.mode("overwrite").parquet(
                    f"{self.out_dir}/history/batch_id={batch_id}/snapshot={snap.name}"
                )
        if self.keep_state:
            state.write.mode("overwrite").parquet(f"{self.out_dir}/state")

    def _report_share(self, state: DataFrame, batch_id: int) -> None:
        flags = state.where(F.col("topic") == self.share_topic).agg(
            F.coalesce(F.sum(F.when(F.col("label") == "true", F.col("n"))), F.lit(0)).alias("n_true"),
            F.coalesce(F.sum(F.when(F.col("label") == "false", F.col("n"))), F.lit(0)).alias(
                "n_false"
            ),
        )
        share = flags.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("n_true").cast("long").alias("n_true"),
            F.col("n_false").cast("long").alias("n_false"),
            percent(F.col("n_true"), F.col("n_true") + F.col("n_false")).alias("pct"),
        )
        folder = f"{self.out_dir}/domestic_share"
        kept = share
        if self.keep_history:
            # The batch id moves into the folder name.
            folder = f"{folder}/batch_id={batch_id}"
            kept = share.drop("batch_id")
        kept.coalesce(1).write.mode("overwrite").parquet(folder)
        print(f"Percentage: {share.first()['pct']}%")


def _window(snap: Snapshot) -> Window:
    return Window.orderBy(*snap.order())


def read_if_present(spark: SparkSession, path: str, reader, schema: StructType) -> DataFrame:
    """`reader(path)`, or an empty frame of `schema` when nothing was written at `path`."""
    try:
        frame = reader(path)
        frame.schema  # resolving the relation checks that the path exists
        return frame
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """(label, n) of a snapshot as a reader of its CSV sees it; empty if none was written."""
    # Labels may hold line breaks; a snapshot has few rows, so it need not be split at them.
    csv = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(SNAPSHOT_ROW_SCHEMA).csv
    return read_if_present(spark, f"{out_dir}/{name}", csv, SNAPSHOT_ROW_SCHEMA)
