"""Keyed message logs: the four incident topics, over Kafka or over files.

A message frame has the Kafka connector's columns (`key`, `value` as bytes,
`topic`, `partition`, `offset`, `timestamp`, `timestampType`). The file
transport keeps such frames as Parquet files, so the same jobs run on a
captured log, a folder fed by a publisher, or a live Kafka cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG_TOPIC = "crime2k18"
TYPE_TOPIC = "type2k18"
DATE_TOPIC = "year2k18"
ROW_TOPIC = "block2k18P"
TOPICS = (FLAG_TOPIC, TYPE_TOPIC, DATE_TOPIC, ROW_TOPIC)


@dataclass(frozen=True)
class TopicNames:
    """Which topic carries which field: the domestic flag, the primary type,
    the date text, and the whole record."""

    flag: str = FLAG_TOPIC
    type: str = TYPE_TOPIC
    date: str = DATE_TOPIC
    row: str = ROW_TOPIC

MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampNTZType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]


def exact_path(path: str) -> str:
    """A glob that matches exactly `path`, file or folder.

    The streaming file source needs a folder or a pattern; a pattern lets it
    read a log kept as one Parquet file as well as a folder of files.
    """
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """A captured message log (Parquet, message columns) as a batch frame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_message_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A message log folder (or single file) as a stream; new files are new messages."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_path(path))


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics; needs the Spark Kafka connector on the classpath.

    Each topic partition is read by its own task, and offsets are tracked in
    the query checkpoint, so each message is read exactly once per query.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    frame = reader.load()
    return frame.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "timestampType",
    )


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), keeping `columns` (default: all).

    A captured log can hold a message twice; both copies are equal in every
    column, so keeping either is exact. On a table this is a hash `distinct`
    over the kept columns, aggregated partially before the shuffle. On a
    stream it is `dropDuplicates` on the three id columns, whose state holds
    only those ids.
    """
    kept = messages.select(*(columns or messages.columns))
    if messages.isStreaming:
        return kept.dropDuplicates(MESSAGE_ID)
    return kept.distinct()
