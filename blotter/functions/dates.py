"""Reading the export's wall-clock date text.

Dates look like `01/15/2018 09:00:00 AM` and carry no time zone. They are read
into `timestamp_ntz` from their parts, so the session time zone never shifts
them (02:30 on a daylight-saving night stays 02:30) and a bad date gives NULL
instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MM/dd/yyyy hh:mm:ss followed by AM or PM (either case), nothing around it.
WALL_CLOCK_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


# The same date as a datetime pattern, for Spark's CSV reader.
WALL_CLOCK_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_wall_clock(text: Column) -> Column:
    """`MM/dd/yyyy hh:mm:ss AM|PM` text as timestamp_ntz; NULL if unreadable or impossible.

    The CSV reader parses `timestamp_ntz` without a time zone and gives NULL
    for impossible dates such as 02/30; the shape test keeps it from reading
    only the first token of a text holding a comma or quote.
    """
    parsed = F.from_csv(text, "t timestamp_ntz", {"timestampNTZFormat": WALL_CLOCK_FORMAT})
    return F.when(text.rlike(WALL_CLOCK_PATTERN), parsed.getField("t"))


def wall_clock_year(text: Column) -> Column:
    """Year (int) of a wall-clock date text; NULL when the date is unreadable."""
    return F.year(parse_wall_clock(text))


def wall_clock_seconds(at: Column) -> Column:
    """Seconds from 1970 to a `timestamp_ntz`, every day having 24 hours."""
    return F.unix_date(at.cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at).cast("long")
