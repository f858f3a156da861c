"""Publishing incident records as keyed messages, and decoding messages back.

The producer job reads the one-year export once and turns every record into
four messages with the record id as key: the domestic flag, the primary type,
the date text, and the whole record as a JSON object. The decoders read both
that form and the printed-Python form of older logs (values such as ` 'false'`
and whole records printed as a list of quoted strings).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_wall_clock
from blotter.functions.fields import (
    clean_payload,
    csv_record,
    exact_flag,
    message_id,
    record_field,
    utf8_text,
)
from blotter.functions.printed import printed_list
from blotter.operators.records import RECORD_WIDTH, is_header_line
from blotter.session import run_folder, table_path
from blotter.sources.exports import read_export_table
from blotter.sources.messages import (
    DATE_TOPIC,
    FLAG_TOPIC,
    ROW_TOPIC,
    TOPICS,
    TYPE_TOPIC,
    distinct_messages,
    read_message_log,
)

# Fields of a whole-record message, by position in the export.
ROW_FIELDS = {"id": 0, "occurred_at": 2, "block": 3, "primary_type": 5, "arrest": 8, "domestic": 9}

PUBLISHED_COLUMNS = ["line_no", "topic", "key", "value"]
# `record_id` is the task in the upper bits and the record's number within it in these.
RECORD_BITS = 33


def _message(topic: str, value: Column) -> Column:
    return F.struct(F.lit(topic).alias("topic"), value.alias("value"))


def fan_out(lines: DataFrame) -> DataFrame:
    """(line_no, topic, key, value, record_id) text messages, four per record of the export.

    Header lines are skipped; prefix lines, short lines and repeats are kept.
    Scalar values are the bare field text (empty when absent); the whole
    record is a JSON object of fields 0, 2, 3, 5, 8 and 9, NULL when empty.
    One pass over the lines and no shuffle.
    """
    records = lines.where((F.col("line") != "") & ~is_header_line(F.col("line")))
    split = records.select(
        "line_no",
        csv_record(F.col("line"), RECORD_WIDTH).alias("_record"),
        F.monotonically_increasing_id().alias("record_id"),
    )
    record = F.col("_record")

    def text(index: int) -> Column:
        return F.coalesce(record_field(record, index), F.lit(""))

    row = F.to_json(
        F.struct(*[record_field(record, i).alias(name) for name, i in ROW_FIELDS.items()]),
        {"ignoreNullFields": "false"},
    )
    messages = F.array(
        _message(FLAG_TOPIC, text(9)),
        _message(TYPE_TOPIC, text(5)),
        _message(DATE_TOPIC, text(2)),
        _message(ROW_TOPIC, row),
    )
    return split.select("line_no", text(0).alias("key"), "record_id", F.inline(messages)).select(
        *PUBLISHED_COLUMNS, "record_id"
    )


def quoted(messages: DataFrame) -> DataFrame:
    """Text messages with keys and single fields in quotes. Readers trim and unquote what
    they get, so blanks around a field survive only inside quotes."""
    enclosed = lambda text: F.concat(F.lit("'"), text, F.lit("'"))
    value = F.when(F.col("topic") == ROW_TOPIC, F.col("value")).otherwise(enclosed(F.col("value")))
    return messages.withColumns({"key": enclosed(F.col("key")), "value": value})


def as_wire(messages: DataFrame) -> DataFrame:
    """Text messages as the wire form: UTF-8 key and value, the line number as a header."""
    return messages.select(
        "topic",
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.array(
            F.struct(
                F.lit("line_no").alias("key"),
                F.encode(F.col("line_no").cast("string"), "UTF-8").alias("value"),
            )
        ).alias("headers"),
    )


def _next_offsets(spark: SparkSession, log_dir: str) -> DataFrame:
    """(topic, partition, next): the first free offset of every partition of the file log."""
    try:
        log = read_message_log(spark, log_dir)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], "topic string, partition int, next long")
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))


def publish(messages: DataFrame, brokers: str | None = None, log_dir: str | None = None) -> None:
    """Publish text messages to Kafka (`brokers`) or to a file log (`log_dir`).

    Kafka needs the Spark Kafka connector. The file log is a Parquet folder
    with the message columns plus `line_no`; readers of one topic filter on
    `topic`, which the Parquet scan pushes down. As a broker would, it gives
    every message a partition (the task that read its record) and the next
    offset of its topic there, without gaps; no shuffle is needed for that. A log
    that exists is continued, each partition after its highest offset;
    two publishers must not write to one log at the same time.
    """
    if brokers:
        as_wire(messages).write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
        return
    if not log_dir:
        raise ValueError("give either brokers or log_dir")
    place = F.col("record_id").bitwiseAND(F.lit((1 << RECORD_BITS) - 1))
    placed = messages.withColumn("partition", F.shiftright("record_id", RECORD_BITS).cast("int"))
    # A row for each topic and writing task, so small at any size of the log.
    placed = placed.join(F.broadcast(_next_offsets(messages.sparkSession, log_dir)), ["topic", "partition"], "left")
    log = placed.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "topic",
        "partition",
        (place + F.coalesce("next", F.lit(0))).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "line_no",
    )
    # Sorting each task's output by topic clusters row groups per topic, so a
    # reader of one topic skips the others' row groups (no shuffle involved).
    log.sortWithinPartitions("topic", "offset").write.mode("append").parquet(log_dir)


def read_published(spark: SparkSession, log_dir: str) -> DataFrame:
    """(line_no, topic, key, value) text messages from a file log written by `publish`."""
    log = spark.read.parquet(log_dir)
    return log.select(
        "line_no",
        "topic",
        F.decode(F.col("key"), "UTF-8").alias("key"),
        F.decode(F.col("value"), "UTF-8").alias("value"),
    )


def feed_publish_job(
    spark: SparkSession, input_path: str, brokers: str | None = None, log_dir: str | None = None
) -> None:
    """The producer: read the export at `input_path` once and publish every record."""
    publish(fan_out(read_export_table(spark, input_path)), brokers=brokers, log_dir=log_dir)


def feed_publish_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish `feed_lines` to a file log in a fresh run folder and read it back."""
    log_dir = f"{run_folder(spark, 'feed-publish')}/log"
    feed_publish_job(spark, table_path(tables_dir, "feed_lines"), log_dir=log_dir)
    return read_published(spark, log_dir)


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------


def decode_scalar(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset, id, value) for the single-field topics.

    One row per message id; the key loses a leading `[`, outer blanks and one
    pair of enclosing quotes; the value loses outer blanks and one pair of
    enclosing quotes and is NULL when nothing is left. Nothing is filtered.
    """
    scalar = messages.where(F.col("topic").isin(FLAG_TOPIC, TYPE_TOPIC, DATE_TOPIC))
    kept = ["topic", "partition", "offset", "key", "value"]
    return distinct_messages(scalar, kept).select(
        "topic",
        "partition",
        "offset",
        message_id(F.col("key")).alias("id"),
        clean_payload(F.col("value")).alias("value"),
    )


def with_row_fields(
    df: DataFrame, value: str = "value", out: str = "_fields", only: Column | None = None
) -> DataFrame:
    """Add `out`: the fields of a whole-record payload in column `value`.

    The payload is a printed list of strings, or a JSON object as the producer
    writes it (fields it does not carry become NULL); unreadable gives NULL.
    Each form is parsed once per row, in its own projection, and only where
    `only` holds.
    """
    text = utf8_text(F.col(value))
    is_object = F.ltrim(text).startswith("{")
    wanted = only if only is not None else F.lit(True)
    object_schema = "struct<" + ",".join(f"{k}:string" for k in ROW_FIELDS) + ">"
    parsed = df.select(
        "*",
        F.when(wanted & is_object, F.from_json(text, object_schema)).alias("_object"),
        F.when(wanted & ~is_object, printed_list(text)).alias("_list"),
    )
    names_by_position = {i: name for name, i in ROW_FIELDS.items()}
    from_object = F.array(
        *[
            F.col("_object")[names_by_position[pos]] if pos in names_by_position else F.lit(None)
            for pos in range(max(names_by_position) + 1)
        ]
    ).cast("array<string>")
    fields = F.when(F.col("_object").isNotNull(), from_object).otherwise(F.col("_list"))
    return parsed.select(*df.columns, fields.alias(out))


def decode_rows(messages: DataFrame) -> DataFrame:
    """(partition, offset, n_fields, id, occurred_at, block, primary_type, arrest, domestic)
    from whole-record messages, one row per message id; header and re-sent
    messages are kept."""
    rows = distinct_messages(
        messages.where(F.col("topic") == ROW_TOPIC), ["topic", "partition", "offset", "value"]
    )
    parsed = with_row_fields(rows.select("partition", "offset", "value"), out="_f")
    f = F.col("_f")

    def field(i: int) -> Column:
        return F.nullif(F.get(f, i), F.lit(""))

    return parsed.select(
        "partition",
        "offset",
        F.when(f.isNotNull(), F.size(f)).cast("int").alias("n_fields"),
        field(0).alias("id"),
        parse_wall_clock(field(2)).alias("occurred_at"),
        field(3).alias("block"),
        field(5).alias("primary_type"),
        exact_flag(field(8)).alias("arrest"),
        exact_flag(field(9)).alias("domestic"),
    )


def decode_scalar_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_scalar(read_message_log(spark, table_path(tables_dir, "topic_messages")))


def decode_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_rows(read_message_log(spark, table_path(tables_dir, "topic_messages")))


# --------------------------------------------------------------------------
# Auditing a log
# --------------------------------------------------------------------------


def message_log_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, messages, offsets lost between the first and the last,
    messages without a key, re-sent ones, and keys that did not reach all four topics.

    A message is re-sent if its key stands at a lower offset of the same topic
    and partition. Keys are compared by their bytes. Everything is a keyed
    aggregate: first per message, then per key, then per partition.
    """
    place = ["topic", "partition"]
    messages = log.groupBy(*place, "offset").agg(F.count("*").alias("copies"), F.first("key").alias("key"))
    keys = messages.groupBy(*place, "key").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    reached = (
        log.where(F.col("key").isNotNull() & F.col("topic").isin(*TOPICS))
        .groupBy("key")
        .agg(F.count_distinct("topic").alias("n_topics"))
    )
    n, keyed = F.col("n_messages"), F.col("key").isNotNull()
    lacking = keyed & (F.coalesce("n_topics", F.lit(0)) < len(TOPICS))
    return (
        keys.join(reached, "key", "left")
        .groupBy(*place)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(n).alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.when(keyed, 0).otherwise(n)).alias("n_no_key"),
            F.sum(F.when(keyed, n - 1).otherwise(0)).alias("n_resent"),
            F.count_if(lacking).alias("n_incomplete"),
        )
        .withColumn("n_missing", F.col("last_offset") - F.col("first_offset") + 1 - n)
        .select(*place, "n_rows", "n_messages", "first_offset", "last_offset", "n_missing", "n_no_key", "n_resent", "n_incomplete")
    )


def message_log_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_log_audit(read_message_log(spark, table_path(tables_dir, "topic_messages")))
