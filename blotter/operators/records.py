"""From export lines to incident records.

An export is a table of `(line_no, line)` rows, one per physical CSV line. The
functions here parse each line once into named columns; every report then works
on those columns, so Catalyst prunes what a report does not use.

Which lines are records is decided on the raw line text. Reports never filter
rows on a parsed field: Spark would push such a filter below the parsing
projection and evaluate the line split once more for the filter. They count
conditionally and drop unwanted groups after the aggregation instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_wall_clock
from blotter.functions.fields import (
    csv_record,
    exact_flag,
    field_count,
    not_false,
    record_field,
)

HEADER_ID = "ID"
DEFAULT_EXCLUDE_PREFIX = "BR"
# Fields 0 to 12 cover everything a record needs (12 is the updated-on date).
RECORD_WIDTH = 13


def parse_lines(lines: DataFrame, skip_empty: bool = True, more: dict[str, int] | None = None) -> DataFrame:
    """Lines split into the fields the reports read; empty lines are skipped
    unless `skip_empty` is False.

    Columns: the input's columns, n_fields, id, date_text, block,
    primary_type, arrest_text, domestic_text, updated_text. Field texts are unquoted; empty
    or absent fields are NULL. `n_fields` costs a second split of the line
    and is only computed when a caller uses it. `more` names further fields by position.
    """
    more = more or {}
    width = max(RECORD_WIDTH, *(position + 1 for position in more.values())) if more else RECORD_WIDTH
    kept = lines.where(F.col("line") != "") if skip_empty else lines
    split = kept.select("*", csv_record(F.col("line"), width).alias("_record"))
    record = F.col("_record")
    return split.select(
        *lines.columns,
        field_count(F.col("line")).alias("n_fields"),
        record_field(record, 0).alias("id"),
        record_field(record, 2).alias("date_text"),
        record_field(record, 3).alias("block"),
        record_field(record, 5).alias("primary_type"),
        record_field(record, 8).alias("arrest_text"),
        record_field(record, 9).alias("domestic_text"),
        record_field(record, 12).alias("updated_text"),
        *(record_field(record, position).alias(name) for name, position in more.items()),
    )


# Field 0 as Spark's CSV reader returns it, decided on the raw line. A quoted
# field ends at a quote followed by a comma or the end of the line; with no
# closing quote it runs to the end of the line; a quote followed by anything
# else makes the field raw text, quotes included.
QUOTED_REST = r'(?:[^"]++|"")*+(?:"(?:,|$)|$)'
# Field 0 is `ID`.
HEADER_PATTERN = r'ID(?:,|$)|"ID(?:"(?:,|$)|$)'


def _prefix_pattern(prefix: str) -> str:
    """Field 0 starts with `prefix`: unquoted, or quoted and well closed or never closed."""
    quoted = re.escape(prefix)
    return rf'{quoted}|"{quoted}{QUOTED_REST}'


def is_header_line(line: Column) -> Column:
    """True for a header line: field 0 is `ID`, quoted or not.

    Decided on the raw line, so the test is cheap and Spark can run it right
    after the scan without parsing the line.
    """
    return line.rlike(rf"^(?:{HEADER_PATTERN})")


def has_prefix_line(line: Column, prefix: str | None) -> Column:
    """True when field 0 starts with `prefix` (case matters); never for no prefix.

    A quoted field 0 counts when its text starts with the prefix. The prefix
    must not contain a double quote.
    """
    if not prefix:
        return F.lit(False)
    return line.rlike(rf"^(?:{_prefix_pattern(prefix)})")


def is_skipped_line(line: Column, prefix: str | None) -> Column:
    """Header or prefix line, tested with one anchored pattern."""
    if not prefix:
        return is_header_line(line)
    return line.rlike(rf"^(?:{HEADER_PATTERN}|{_prefix_pattern(prefix)})")


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Add occurred_at (timestamp_ntz), year, arrest, domestic and flagged."""
    occurred_at = parse_wall_clock(F.col("date_text"))
    return records.select(
        "*",
        occurred_at.alias("occurred_at"),
        F.year(occurred_at).alias("year"),
        exact_flag(F.col("arrest_text")).alias("arrest"),
        exact_flag(F.col("domestic_text")).alias("domestic"),
        not_false(F.col("arrest_text")).alias("flagged"),
    )


def incident_records(
    lines: DataFrame, exclude_prefix: str | None = DEFAULT_EXCLUDE_PREFIX, more: dict[str, int] | None = None
) -> DataFrame:
    """The records the historical reports count.

    Empty lines and header lines are not records; lines whose field 0 starts
    with `exclude_prefix` are dropped. Everything else counts, short lines,
    wide lines and repeats included. `more` names further fields by position.
    """
    line = F.col("line")
    kept = lines.where(~is_skipped_line(line, exclude_prefix))
    return with_typed_fields(parse_lines(kept, more=more))
