"""Column expressions that turn raw export text into fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma, as Spark's CSV reader splits it: a
# double-quoted text (a doubled quote is one quote) closed by a quote before a
# comma or the line end; a quoted text never closed, which runs to the line
# end; or a run of non-comma characters. Matching `,field` pieces on the line
# with a comma put in front yields every field, empty ones included.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|"(?:[^"]++|"")*+$|[^,]*+)'


# Standard CSV reading of one line: double quotes, a doubled quote inside
# quotes is one quote, blanks kept, empty fields NULL.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def csv_record(line: Column, width: int) -> Column:
    """The first `width` fields of a CSV line as a struct `f0` .. `f<width-1>`.

    Uses Spark's CSV reader on the column, which is the fastest built-in way
    to split a line; absent fields are NULL and extra fields are ignored.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(line, schema, CSV_LINE_OPTIONS)


def record_field(record: Column, index: int) -> Column:
    """Field `index` of a `csv_record` struct; empty or absent gives NULL."""
    return F.nullif(record.getField(f"f{index}"), F.lit(""))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its raw field texts (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def field_count(line: Column) -> Column:
    """The number of fields on a CSV line, which the CSV reader does not report."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN))


def unquote_csv(raw: Column) -> Column:
    """Remove CSV quoting from one raw field; empty or absent gives NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.nullif(F.when(quoted, inner).otherwise(raw), F.lit(""))


def csv_field(fields: Column, index: int) -> Column:
    """Field `index` (0-based) of a `csv_fields` array, unquoted; NULL if absent."""
    return unquote_csv(F.get(fields, index))


def comma_pieces(line: Column) -> Column:
    """The line cut at every comma, quotes ignored.

    This is the old positional reading of an export line, kept to compare
    with results produced that way.
    """
    return F.split(line, ",", -1)



def exact_flag(text: Column) -> Column:
    """True only for the exact text `true`, false only for `false`, else NULL."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def not_false(text: Column) -> Column:
    """A record is flagged unless the text is exactly `false`; NULL passes."""
    return ~F.coalesce(text == "false", F.lit(False))


def strip_enclosing_quotes(text: Column) -> Column:
    """Remove one pair of matching enclosing quotes (' or ") if present."""
    first = text.substr(1, 1)
    enclosed = (F.length(text) >= 2) & first.isin("'", '"') & (first == F.substring(text, -1, 1))
    return F.when(enclosed, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)


def utf8_text(raw: Column) -> Column:
    """Bytes as text; bytes that are not UTF-8 become U+FFFD, so one bad message stops nothing."""
    return F.make_valid_utf8(raw.cast("string"))


def clean_payload(raw: Column) -> Column:
    """A single-field message payload as text: outer blanks and one pair of quotes
    removed; NULL when nothing is left."""
    return F.nullif(strip_enclosing_quotes(F.trim(utf8_text(raw))), F.lit(""))


def message_id(key: Column) -> Column:
    """Record id carried in a message key: drops a leading `[`, outer blanks and
    one pair of enclosing quotes."""
    text = F.regexp_replace(utf8_text(key), r"^\[", "")
    return strip_enclosing_quotes(F.trim(text))


def decimal_number(text: Column) -> Column:
    """A field holding a plain decimal number, exactly as written; NULL for any other text."""
    plain = text.rlike(r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(plain, text.try_cast("decimal(38,15)"))
