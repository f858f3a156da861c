"""Building message-log files for stream tests from export lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.plans.topics import fan_out
from blotter.sources.messages import MESSAGE_SCHEMA


def write_log_file(lines_df, folder: str, copies_of_first: int = 0, resend: bool = False):
    """Append `lines_df` as messages to the log `folder`, as one new file.

    Offsets follow line numbers. `copies_of_first` adds exact copies of the
    first message of every topic; `resend` adds every message again under new
    offsets, as a producer restart would.
    """
    messages = fan_out(lines_df)
    wire = messages.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"),
        F.lit(dt.datetime(2019, 3, 4, 9, 0)).cast("timestamp_ntz").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if copies_of_first:
        first = wire.orderBy("offset").groupBy("topic").agg(F.min("offset").alias("offset"))
        copies = wire.join(first, ["topic", "offset"])
        for _ in range(copies_of_first):
            wire = wire.unionByName(copies)
    if resend:
        wire = wire.unionByName(wire.withColumn("offset", F.col("offset") + 1_000_000))
    ordered = wire.select(*[f.name for f in MESSAGE_SCHEMA.fields])
    ordered.coalesce(1).write.mode("append").parquet(folder)
