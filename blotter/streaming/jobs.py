"""The streaming jobs: running totals per topic, snapshotted after every micro-batch.

Each job starts one Structured Streaming query per topic. A query reads the
message stream, keeps each message once (by topic, partition and offset),
derives its label, and keeps a running count per label in complete mode; the
state and the source offsets live in the query's own checkpoint folder, so a
restart resumes the totals and a fresh folder starts from zero. After every
micro-batch a `SnapshotSink` writes the snapshot CSV.

Keeping each message once needs the ids of all messages seen, which grows
with the stream. A Kafka source reads every offset exactly once by itself, so
`dedupe=False` drops that state there; a captured log with copies needs it.
For large state, use the RocksDB state store (`blotter.session.STREAMING_STATE_CONF`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from blotter.operators.records import incident_records
from blotter.plans.ingest import INCIDENT_COLUMNS, typed_incidents
from blotter.plans.topics import fan_out, publish, quoted
from blotter.session import run_folder, table_path
from blotter.sources.exports import stream_export_table, stream_export_text
from blotter.sources.messages import (
    DATE_TOPIC,
    FLAG_TOPIC,
    ROW_TOPIC,
    TYPE_TOPIC,
    TopicNames,
    distinct_messages,
    exact_path,
    stream_message_log,
)
from blotter.streaming.labels import message_labels, record_labels
from blotter.streaming.snapshots import (
    Snapshot,
    SnapshotSink,
    read_if_present,
    read_snapshot,
)

# Message columns the totals read.
MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value"]

# Micro-batch intervals of the two jobs.
DOMESTIC_TYPE_TRIGGER = {"processingTime": "4 seconds"}
YEAR_BLOCK_TRIGGER = {"processingTime": "7 seconds"}
# Process everything available now, then stop: for checks and catch-up runs.
AVAILABLE_NOW = {"availableNow": True}
# Partitions of the state where every file is a micro-batch of its own.
SMALL_BATCH_PARTITIONS = 4


def snapshots_for(topics: TopicNames) -> dict[str, Snapshot]:
    """The four snapshot files the jobs keep, by name, with their CSV headers."""
    return {
        "domesticRT": Snapshot("domesticRT", topics.flag, ("TYPE", "TOTAL NUM"), by_count=False, k=None),
        "typeRT": Snapshot("typeRT", topics.type, ("TYPE", "TOTAL NUM")),
        "yearRT": Snapshot("yearRT", topics.date, ("YEAR", "TOTAL NUM"), by_count=False),
        "blockRT": Snapshot("blockRT", topics.row, ("BLOCK NAME", "TOTAL NUM")),
    }


def running_totals(
    messages: DataFrame, topic_list: list[str], topics: TopicNames = TopicNames(), dedupe: bool = True
) -> DataFrame:
    """(topic, label, n): running counts of the counted messages of `topic_list`."""
    picked = messages.where(F.col("topic").isin(topic_list)).select(*MESSAGE_COLUMNS)
    if dedupe:  # after decoding, so that no payload is shuffled
        labels = distinct_messages(message_labels(picked, topics, carry=("partition", "offset")))
    else:
        labels = message_labels(picked, topics)
    totals = labels.groupBy("topic", "label").agg(F.count_if(F.col("counted")).alias("n"))
    return totals.where(F.col("n") > 0)


def start_totals_query(
    totals: DataFrame,
    sink: SnapshotSink,
    name: str,
    trigger: dict | None,
) -> StreamingQuery:
    """Start a complete-mode query of `totals` into `sink`, checkpointed under the sink's folder."""
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{sink.out_dir}/_checkpoints/{name}")
        .queryName(f"{name}-{sink.out_dir.rsplit('/', 1)[-1]}")
    )
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_topic(
    messages: DataFrame,
    out_dir: str,
    snapshot: str,
    topics: TopicNames = TopicNames(),
    trigger: dict | None = None,
    dedupe: bool = True,
    report_share: bool = False,
    keep_history: bool = False,
) -> StreamingQuery:
    """One topic's query: its running totals and one snapshot file."""
    snap = snapshots_for(topics)[snapshot]
    totals = running_totals(messages, [snap.topic], topics, dedupe)
    share_topic = snap.topic if report_share else None
    sink = SnapshotSink(out_dir, [snap], share_topic=share_topic, keep_history=keep_history)
    return start_totals_query(totals, sink, snapshot, trigger)


def domestic_type_job(
    messages: DataFrame,
    out_dir: str,
    flag_topic: str = FLAG_TOPIC,
    type_topic: str = TYPE_TOPIC,
    trigger: dict | None = DOMESTIC_TYPE_TRIGGER,
    dedupe: bool = True,
    keep_history: bool = False,
) -> list[StreamingQuery]:
    """The first job: domestic-flag totals (with the running percentage) and the
    15 most frequent types, one query per topic."""
    topics = TopicNames(flag=flag_topic, type=type_topic)
    common = {"topics": topics, "trigger": trigger, "dedupe": dedupe, "keep_history": keep_history}
    return [
        start_topic(messages, out_dir, "domesticRT", report_share=True, **common),
        start_topic(messages, out_dir, "typeRT", **common),
    ]


def year_block_job(
    messages: DataFrame,
    out_dir: str,
    date_topic: str = DATE_TOPIC,
    row_topic: str = ROW_TOPIC,
    trigger: dict | None = YEAR_BLOCK_TRIGGER,
    dedupe: bool = True,
    keep_history: bool = False,
) -> list[StreamingQuery]:
    """The second job: totals for the 15 earliest years and the 15 blocks with
    most incidents not flagged false, one query per topic."""
    topics = TopicNames(date=date_topic, row=row_topic)
    common = {"topics": topics, "trigger": trigger, "dedupe": dedupe, "keep_history": keep_history}
    return [
        start_topic(messages, out_dir, "yearRT", **common),
        start_topic(messages, out_dir, "blockRT", **common),
    ]


def state_counts_job(
    messages: DataFrame,
    out_dir: str,
    topics: TopicNames = TopicNames(),
    trigger: dict | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """All running totals of all four topics in one query, kept whole as `state`."""
    names = [topics.flag, topics.type, topics.date, topics.row]
    totals = running_totals(messages, names, topics, dedupe)
    sink = SnapshotSink(out_dir, [], keep_state=True)
    return start_totals_query(totals, sink, "state", trigger)


def feed_snapshots_job(
    lines: DataFrame, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """The four snapshots straight from a stream of export lines, without topics.

    Header lines are dropped; lines starting with `BR` are kept, as on the topics.
    """
    records = incident_records(lines, exclude_prefix=None)
    topics = TopicNames()
    totals = record_labels(records, topics).groupBy("topic", "label").agg(F.count(F.lit(1)).alias("n"))
    sink = SnapshotSink(out_dir, list(snapshots_for(topics).values()))
    return start_totals_query(totals, sink, "feed", trigger)


def text_ingest_job(
    spark: SparkSession, folder: str, out_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Watch `folder` for CSV export files: one query appends their records to the typed table
    `incidents`, another keeps the four snapshots current.

    The table is written by Spark's file sink, whose log of finished files makes
    every record appear exactly once, also after a restart.
    """
    lines = stream_export_text(spark, folder)
    table = (
        typed_incidents(lines)
        .select(*INCIDENT_COLUMNS[1:])
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/incidents")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/incidents")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [table, feed_snapshots_job(lines, out_dir, trigger)]


def append_and_count(lines: DataFrame, log_dir: str, out_dir: str) -> None:
    """Bring the totals in `out_dir` up to date with a file log, publish an export to that log,
    and count on from the checkpoint: only the new messages are read then."""

    def count() -> None:
        await_all([state_counts_job(stream_message_log(lines.sparkSession, log_dir), out_dir)])

    count()
    publish(quoted(fan_out(lines)), log_dir=log_dir)
    count()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; raises if one failed."""
    for query in queries:
        query.awaitTermination()


# --------------------------------------------------------------------------
# Reading what the jobs leave behind
# --------------------------------------------------------------------------

STATE_SCHEMA = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("label", StringType(), True),
        StructField("n", LongType(), True),
    ]
)

SHARE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), True),
        StructField("n_true", LongType(), True),
        StructField("n_false", LongType(), True),
        StructField("pct", DoubleType(), True),
    ]
)


def snapshots_table(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """(snapshot, label, n) of the named snapshot files."""
    frames = [
        read_snapshot(spark, out_dir, name).select(F.lit(name).alias("snapshot"), "label", "n")
        for name in names
    ]
    table = frames[0]
    for frame in frames[1:]:
        table = table.unionByName(frame)
    return table


def latest_share(spark: SparkSession, out_dir: str) -> DataFrame:
    """(n_true, n_false, pct) reported after the last micro-batch; zeros before any."""
    shares = read_if_present(
        spark, f"{out_dir}/domestic_share", spark.read.schema(SHARE_SCHEMA).parquet, SHARE_SCHEMA
    )
    last = shares.agg(F.max_by(F.struct("n_true", "n_false", "pct"), "batch_id").alias("s"))
    return last.select(
        F.coalesce(F.col("s.n_true"), F.lit(0)).cast("long").alias("n_true"),
        F.coalesce(F.col("s.n_false"), F.lit(0)).cast("long").alias("n_false"),
        F.coalesce(F.col("s.pct"), F.lit(0.0)).cast("double").alias("pct"),
    )


HISTORY_SCHEMA = StructType(
    [
        StructField("rank", IntegerType(), True),
        StructField("label", StringType(), True),
        StructField("n", LongType(), True),
        StructField("batch_id", LongType(), True),
        StructField("snapshot", StringType(), True),
    ]
)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """(snapshot, batch_id, rank, label, n): every snapshot as written after each micro-batch."""
    history = read_if_present(
        spark, f"{out_dir}/history", spark.read.schema(HISTORY_SCHEMA).parquet, HISTORY_SCHEMA
    )
    return history.select("snapshot", "batch_id", "rank", "label", "n")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in few partitions. Every micro-batch runs a task
    and writes a file for each of them, however little it reads."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), SMALL_BATCH_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def snapshot_sequence(
    spark: SparkSession, log_dir: str, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Run both topic jobs over a message log folder, `files_per_batch` new files
    per micro-batch, and return the snapshot each micro-batch left behind."""
    messages = stream_message_log(spark, log_dir, max_files_per_trigger=files_per_batch)
    with small_batches(spark):
        queries = domestic_type_job(messages, out_dir, trigger=AVAILABLE_NOW, keep_history=True)
        queries += year_block_job(messages, out_dir, trigger=AVAILABLE_NOW, keep_history=True)
    await_all(queries)
    return read_history(spark, out_dir)


def share_sequence(spark: SparkSession, log_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """(batch_id, n_true, n_false, pct): count the flag topic of a message log folder,
    `files_per_batch` new files per micro-batch, and return what each micro-batch reported."""
    messages = stream_message_log(spark, log_dir, max_files_per_trigger=files_per_batch)
    with small_batches(spark):
        query = start_topic(messages, out_dir, "domesticRT", report_share=True, keep_history=True)
    await_all([query])
    read = spark.read.schema(SHARE_SCHEMA).parquet
    shares = read_if_present(spark, f"{out_dir}/domestic_share", read, SHARE_SCHEMA)
    return shares.select(*SHARE_SCHEMA.names)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table of `text_ingest_job`."""
    return spark.read.parquet(f"{out_dir}/incidents").select(*INCIDENT_COLUMNS[1:])


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """(topic, label, n): every running total kept by `state_counts_job`."""
    return read_if_present(
        spark, f"{out_dir}/state", spark.read.schema(STATE_SCHEMA).parquet, STATE_SCHEMA
    )


# --------------------------------------------------------------------------
# Entries over a folder of tables: run on everything there, then read back
# --------------------------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_message_log(spark, table_path(tables_dir, "topic_messages"))


def stream_domestic_type_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-domestic-type")
    await_all(domestic_type_job(_log(spark, tables_dir), out, trigger=AVAILABLE_NOW))
    return snapshots_table(spark, out, ["domesticRT", "typeRT"])


def stream_year_block_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-year-block")
    await_all(year_block_job(_log(spark, tables_dir), out, trigger=AVAILABLE_NOW))
    return snapshots_table(spark, out, ["yearRT", "blockRT"])


def _one_topic(spark: SparkSession, tables_dir: str, snapshot: str, **kw) -> str:
    out = run_folder(spark, f"stream-{snapshot}")
    await_all([start_topic(_log(spark, tables_dir), out, snapshot, trigger=AVAILABLE_NOW, **kw)])
    return out


def stream_domestic_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _one_topic(spark, tables_dir, "domesticRT")
    snap = read_snapshot(spark, out, "domesticRT")
    return snap.select(F.col("label").cast(BooleanType()).alias("domestic"), "n")


def stream_domestic_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _one_topic(spark, tables_dir, "domesticRT", report_share=True)
    return latest_share(spark, out)


def stream_top_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _one_topic(spark, tables_dir, "typeRT")
    return read_snapshot(spark, out, "typeRT").select(F.col("label").alias("primary_type"), "n")


def stream_year_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _one_topic(spark, tables_dir, "yearRT")
    return read_snapshot(spark, out, "yearRT").select(F.col("label").cast("int").alias("year"), "n")


def stream_top_blocks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _one_topic(spark, tables_dir, "blockRT")
    return read_snapshot(spark, out, "blockRT").select(F.col("label").alias("block"), "n")


def stream_snapshot_per_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot of both jobs over the captured log; each file of the log is a micro-batch."""
    out = run_folder(spark, "stream-snapshots")
    return snapshot_sequence(spark, table_path(tables_dir, "topic_messages"), out)


def stream_share_per_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domestic percentage after each micro-batch; each file of the log is a micro-batch."""
    out = run_folder(spark, "stream-share")
    return share_sequence(spark, table_path(tables_dir, "topic_messages"), out)


def stream_state_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-state")
    await_all([state_counts_job(_log(spark, tables_dir), out, trigger=AVAILABLE_NOW)])
    return read_state(spark, out)


def stream_feed_snapshots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stream-feed")
    lines = stream_export_table(spark, exact_path(table_path(tables_dir, "feed_lines")))
    await_all([feed_snapshots_job(lines, out, trigger=AVAILABLE_NOW)])
    return snapshots_table(spark, out, ["domesticRT", "typeRT", "yearRT", "blockRT"])
