"""What each topic's running totals count.

Shared by the streaming jobs and their batch checks: a message frame (stream
or table) becomes `(topic, label)` rows, one per counted message.

- flag topic: the payload text, only when exactly `true` or `false`;
- type topic: the payload text (NULL when empty);
- date topic: the four-digit year of the payload date, skipped if unreadable;
- row topic: field 3 of the record, over records whose field 8 is not
  exactly `false`.

Header messages (record id `ID`) are skipped everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import wall_clock_year
from blotter.functions.fields import clean_payload, message_id, not_false
from blotter.plans.topics import with_row_fields
from blotter.sources.messages import TopicNames

HEADER_ID = "ID"


def year_text(year: Column) -> Column:
    """A year as four-digit text."""
    return F.lpad(year.cast("string"), 4, "0")


def message_labels(
    messages: DataFrame, topics: TopicNames = TopicNames(), carry: tuple[str, ...] = ()
) -> DataFrame:
    """(topic, *carry, label, counted) for the messages of the four topics.

    `counted` says whether the message counts towards its label. Callers count
    conditionally and drop labels with no counted message after aggregating;
    a row filter here would be pushed below the decoding and decode twice.
    The payload is decoded once per message in its own projection (the list
    of fields only for whole-record messages).
    """
    topic = F.col("topic")
    known = messages.where(topic.isin(topics.flag, topics.type, topics.date, topics.row))
    cleaned = known.select(
        "topic",
        *carry,
        "value",
        message_id(F.col("key")).alias("_id"),
        clean_payload(F.col("value")).alias("_payload"),
    )
    decoded = with_row_fields(cleaned, only=topic == topics.row)
    payload, fields = F.col("_payload"), F.col("_fields")
    row_id = F.nullif(F.get(fields, 0), F.lit(""))
    arrest_text = F.nullif(F.get(fields, 8), F.lit(""))
    year = wall_clock_year(payload)

    label = (
        F.when(topic == topics.row, F.nullif(F.get(fields, 3), F.lit("")))
        .when(topic == topics.date, year_text(year))
        .otherwise(payload)
    )
    keep = (
        F.when(
            topic == topics.row,
            ~F.coalesce(row_id == HEADER_ID, F.lit(False)) & not_false(arrest_text),
        )
        .when(topic == topics.date, year.isNotNull())
        .when(topic == topics.flag, payload.isin("true", "false"))
        .otherwise(F.lit(True))
    )
    not_header = ~F.coalesce(F.col("_id") == HEADER_ID, F.lit(False))
    return decoded.select("topic", *carry, label.alias("label"), (not_header & keep).alias("counted"))


def record_labels(records: DataFrame, topics: TopicNames = TopicNames()) -> DataFrame:
    """(topic, label) rows from parsed export records, as the topics would carry them.

    `records` has the typed record columns; each record gives up to four rows.
    """
    entries = F.array(
        F.when(
            F.col("domestic").isNotNull(),
            F.struct(F.lit(topics.flag).alias("topic"), F.col("domestic_text").alias("label")),
        ),
        F.struct(F.lit(topics.type).alias("topic"), F.col("primary_type").alias("label")),
        F.when(
            F.col("year").isNotNull(),
            F.struct(F.lit(topics.date).alias("topic"), year_text(F.col("year")).alias("label")),
        ),
        F.when(
            F.col("flagged"),
            F.struct(F.lit(topics.row).alias("topic"), F.col("block").alias("label")),
        ),
    )
    return records.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
