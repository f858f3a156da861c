"""Deliveries put together from the topics, as a stream and as a table."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from blotter.sources.messages import MESSAGE_SCHEMA, read_message_log, stream_message_log
from blotter.streaming import deliveries
from blotter.streaming.jobs import await_all

SENT = datetime(2018, 3, 25, 1, 59, 59, 999999)
ROW = "['7', 'C', '01/01/2018 01:00:00 AM', 'B', '0', 'THEFT', 'D', 'P', 'true', 'false']"
ALL = ["block2k18P", "crime2k18", "type2k18", "year2k18"]


def message(n, key, topic, value, after=timedelta(0)):
    encode = lambda text: None if text is None else bytearray(text.encode())
    return (encode(key), encode(value), topic, 0, n, SENT + after, 0)


def made_up_messages():
    """Whole and broken deliveries, invented for the test."""
    hour, tick = timedelta(hours=1), timedelta(microseconds=1)
    rows = [("['1'", t, v) for t, v in zip(ALL, [ROW, " 'false'", " 'THEFT'", " '01/01/2018 01:00:00 AM'"])]
    rows += [("['2'", "block2k18P", ROW), ("['2'", "type2k18", " 'BATTERY'"), ("['2'", "crime2k18", None)]
    rows += [("['3'", "block2k18P", ROW, hour), ("['3'", "type2k18", " 'THEFT'"), ("['3'", "year2k18", "", 2 * hour), ("['3'", "crime2k18", "", 3 * hour + tick)]
    rows += [("['ID'", "type2k18", "x"), (None, "type2k18", "x")]
    return [message(n, *row) for n, row in enumerate(rows)]


EXPECTED = {
    ("1", SENT, (), ()),
    ("2", SENT, ("year2k18",), ("type2k18",)),
    ("3", SENT, ("crime2k18",), ("year2k18",)),
    ("3", SENT + timedelta(hours=3, microseconds=1), ("block2k18P", "type2k18", "year2k18"), ()),
}


def found(df):
    return sorted((r.id, r.first_sent, tuple(r.missing), tuple(r.differing)) for r in df.collect())


def test_deliveries_of_a_table(spark):
    rows = made_up_messages()
    assert found(deliveries.deliveries(spark.createDataFrame(rows + rows[:5], MESSAGE_SCHEMA))) == sorted(EXPECTED)


def test_stream_writes_each_delivery_once_across_restarts(spark, scratch):
    rows, log, out = made_up_messages(), f"{scratch}/log", f"{scratch}/out"
    for part in (rows[1::2], rows[::2], rows[:4]):  # out of order, and with copies
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        await_all([deliveries.start_deliveries(stream_message_log(spark, log), out)])
    assert found(spark.read.parquet(f"{out}/deliveries")) == []
    spark.createDataFrame([message(99, "['9'", t, "", timedelta(days=2)) for t in ALL], MESSAGE_SCHEMA).write.mode("append").parquet(log)
    await_all([deliveries.start_deliveries(stream_message_log(spark, log), out)])
    assert found(spark.read.parquet(f"{out}/deliveries")) == sorted(EXPECTED)
    deliveries.finish_deliveries(stream_message_log(spark, log), out)
    last = ("9", SENT + timedelta(days=2), (), ())
    assert found(spark.read.parquet(f"{out}/deliveries")) == sorted(EXPECTED | {last})


def test_captured_log_as_stream_equals_the_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    log = read_message_log(spark, os.path.join(tables, "topic_messages.parquet"))
    expected = found(deliveries.deliveries(log).where("id IS NOT NULL"))
    assert found(deliveries.records_from_topics_query(spark, tables).where("id IS NOT NULL")) == expected and len(expected) > 100
