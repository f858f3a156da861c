"""Live records put together again from their four topics.

A producer sends every record as four messages with one key, and may send it again.
Messages of one id, each sent at most an hour after the one before, form a delivery.
`start_deliveries` writes a row for each as soon as no message can still join it: which
topics it lacks, and on which ones a single field contradicts the whole record. Its state
holds open deliveries only; copies of a message change nothing, and neither does the
order in which messages arrive, if none comes more than `LATEST` behind the newest.

A live log always goes on, so its last deliveries stay open until newer messages come. For a
log that has ended, `finish_deliveries` writes them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.fields import clean_payload, message_id
from blotter.operators.records import HEADER_ID
from blotter.plans.topics import with_row_fields
from blotter.session import run_folder, table_path
from blotter.sources.messages import DATE_TOPIC, FLAG_TOPIC, MESSAGE_SCHEMA, ROW_TOPIC, TOPICS, TYPE_TOPIC, stream_message_log
from blotter.streaming.jobs import AVAILABLE_NOW, await_all

GAP = "1 hour"
LATEST = "1 day"
# Position of each single-field topic's value in the whole record.
FIELDS = {FLAG_TOPIC: 9, TYPE_TOPIC: 5, DATE_TOPIC: 2}
END = "end of the log"  # topic of a message that only moves the time on


def _as_instant(at: Column) -> Column:
    """A `timestamp_ntz` as the same clock time in UTC, whatever the session's time zone:
    event time must be an instant."""
    return F.to_timestamp_ltz(F.concat(at.cast("string"), F.lit("Z")))


def _as_wall_clock(at: Column) -> Column:
    seconds = (F.unix_micros(at) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def deliveries(messages: DataFrame) -> DataFrame:
    """(id, first_sent, missing, differing) per delivery, from a table or a stream of messages.

    NULL equals an empty value; a message without a payload has arrived, but isn't compared."""
    known = F.col("key").isNotNull() & F.col("topic").isin(*TOPICS, END)
    keyed = messages.where(known).select(
        message_id(F.col("key")).alias("id"), "topic", "value", _as_instant(F.col("timestamp")).alias("sent")
    )
    rows = with_row_fields(keyed, only=F.col("topic") == ROW_TOPIC).where(~F.col("id").eqNullSafe(F.lit(HEADER_ID)))
    there, text = F.col("value").isNotNull(), lambda value: F.coalesce(value, F.lit(""))
    single = {t: F.when(there & (F.col("topic") == t), text(clean_payload(F.col("value")))) for t in FIELDS}
    whole = {t: F.when(there & (F.col("topic") == ROW_TOPIC), text(F.get("_fields", F.lit(n)))) for t, n in FIELDS.items()}
    grouped = rows.withWatermark("sent", LATEST).groupBy("id", F.session_window("sent", GAP).alias("session"))
    found = grouped.agg(
        F.collect_set("topic").alias("arrived"),
        *(F.collect_set(value).alias(f"single_{t}") for t, value in single.items()),
        *(F.collect_set(value).alias(f"whole_{t}") for t, value in whole.items()),
    )
    both = lambda t: (F.size(f"single_{t}") > 0) & (F.size(f"whole_{t}") > 0)
    differs = lambda t: both(t) & (F.size(F.array_union(f"single_{t}", f"whole_{t}")) > 1)
    expected = F.array(*map(F.lit, sorted(TOPICS)))
    # A test of what was gathered, so Spark can't move it before the watermark, as it would one of the id.
    return found.where(F.arrays_overlap("arrived", expected)).select(
        "id",
        _as_wall_clock(F.col("session.start")).alias("first_sent"),
        F.array_except(expected, "arrived").alias("missing"),
        F.array_compact(F.array(*(F.when(differs(t), F.lit(t)) for t in sorted(FIELDS)))).alias("differing"),
    )


def start_deliveries(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each finished delivery of a message stream once to `out_dir/deliveries`, also
    across restarts."""
    spark, ends = messages.sparkSession, f"{out_dir}/ends"
    spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(ends)
    both = messages.select(*MESSAGE_SCHEMA.names).union(stream_message_log(spark, ends).select(*MESSAGE_SCHEMA.names))
    writer = deliveries(both).writeStream.outputMode("append").option("checkpointLocation", f"{out_dir}/_checkpoints/deliveries")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start(f"{out_dir}/deliveries", format="parquet")


def finish_deliveries(messages: DataFrame, out_dir: str) -> None:
    """Write the deliveries that are still open; `messages` is the stream that has ended."""
    last = F.lit("9000-01-01").cast("timestamp_ntz")
    values = {"key": F.encode(F.lit(END), "UTF-8"), "topic": F.lit(END), "timestamp": last}
    end = messages.sparkSession.range(1).select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields)
    )
    end.write.mode("append").parquet(f"{out_dir}/ends")
    await_all([start_deliveries(messages, out_dir)])


def records_from_topics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of the captured log, read as a stream to its end."""
    out = run_folder(spark, "deliveries")
    log = stream_message_log(spark, table_path(tables_dir, "topic_messages"))
    await_all([start_deliveries(log, out)])
    finish_deliveries(log, out)
    return spark.read.parquet(f"{out}/deliveries")
