"""Printed Python literals: the text form earlier jobs used for results and messages.

Saved result files hold one printed pair per line, such as `('THEFT', 4)` or
`(u'001XX A ST', 30.0)`, and whole-record messages hold a printed list of
strings. These helpers write and read those forms with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `(`, an optional u, a quoted label, a comma, optional blanks, a number, `)`. The
# label may hold any character, line breaks of every kind included.
PRINTED_PAIR_PATTERN = (
    r"(?ds)^\(u?(?:'(.*)'|\"(.*)\"), *([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$"
)


def printed_label(label: Column) -> Column:
    """A label as printed: in single quotes, or in double quotes when it holds a
    single quote; a NULL label prints as None."""
    return (
        F.when(label.isNull(), F.lit("None"))
        .when(label.contains("'"), F.concat(F.lit('"'), label, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), label, F.lit("'")))
    )


def printed_pair(label: Column, number: Column) -> Column:
    """`(label, number)` as printed; `number` must already be text."""
    return F.concat(F.lit("("), printed_label(label), F.lit(", "), number, F.lit(")"))


def pair_label(line: Column) -> Column:
    """Label of a printed pair line; NULL when the line is not a well-formed pair."""
    ok = line.rlike(PRINTED_PAIR_PATTERN)
    single = F.regexp_extract(line, PRINTED_PAIR_PATTERN, 1)
    double = F.regexp_extract(line, PRINTED_PAIR_PATTERN, 2)
    quote = F.regexp_extract(line, r"(?s)^\(u?(.)", 1)
    return F.when(ok & (quote == "'"), single).when(ok & (quote == '"'), double)


def pair_value(line: Column) -> Column:
    """Number of a printed pair line as a double; NULL when not well formed."""
    ok = line.rlike(PRINTED_PAIR_PATTERN)
    return F.when(ok, F.regexp_extract(line, PRINTED_PAIR_PATTERN, 3).cast("double"))


def unlabelled_value(line: Column) -> Column:
    """Number of a pair printed for a missing label, such as `(None, 4)`; else NULL."""
    number = F.regexp_extract(line, r"^\(None, ([-+.0-9eE]+)\)$", 1)
    return F.when(number != "", number.cast("double"))


# Options that let the JSON reader take a printed list of Python strings:
# single-quoted elements and backslash escapes such as \' .
PRINTED_LIST_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


# An even number of backslashes: the next one then starts an escape.
NOT_ESCAPED = r"(?<!\\)((?:\\\\)*)"


def json_escapes(text: Column) -> Column:
    """Python's escapes that JSON lacks, as JSON has them: `\\xNN` becomes `\\u00NN`, and
    `\\UNNNNNNNN` the character itself."""
    short = F.regexp_replace(text, NOT_ESCAPED + r"\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    codes = F.array_distinct(F.regexp_extract_all(short, F.lit(NOT_ESCAPED + r"\\U([0-9a-fA-F]{8})"), 2))
    return F.aggregate(
        codes,
        short,
        lambda done, code: F.regexp_replace(
            done,
            F.concat(F.lit(NOT_ESCAPED + r"\\U"), code),
            F.concat(F.lit("$1"), F.decode(F.unhex(code), "UTF-32")),
        ),
    )


def printed_list(text: Column) -> Column:
    """Elements of a printed list of strings, e.g. `['1', "O'HARE", 'x']`; NULL if unreadable."""
    readable = F.when(text.rlike(r"\\[xU]"), json_escapes(text)).otherwise(text)
    return F.from_json(readable, "array<string>", PRINTED_LIST_OPTIONS)
