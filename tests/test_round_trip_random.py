"""Randomised round trips: CSV lines and printed lists read back to what was written."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from blotter.functions.fields import csv_record, field_count, record_field
from blotter.functions.printed import printed_list

# Characters that stress quoting: separators, both quotes, blanks, backslashes
# and letters beyond ASCII.
ALPHABET = list("abcXYZ019 ,,\"\"''\\-/:ÄöñØ北") + ["  "]


def random_text(rng: random.Random, longest: int = 12) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, longest)))


def test_csv_lines_parse_back_to_their_fields(spark):
    rng = random.Random(7)
    rows = []
    for line_no in range(400):
        fields = [random_text(rng) for _ in range(rng.randint(1, 16))]
        if rng.random() < 0.05:
            fields[0] = "x" * 30000  # a very long field
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        rows.append((line_no, buffer.getvalue(), fields))
    df = spark.createDataFrame([(n, line) for n, line, _ in rows], "line_no long, line string")
    record = csv_record(F.col("line"), 16)
    got = df.select(
        "line_no",
        field_count(F.col("line")).alias("n"),
        *[record_field(record, i).alias(f"f{i}") for i in range(16)],
    ).collect()
    by_line = {r["line_no"]: r for r in got}
    for line_no, _line, fields in rows:
        row = by_line[line_no]
        assert row["n"] == len(fields)
        expected = [f if f != "" else None for f in fields] + [None] * (16 - len(fields))
        assert [row[f"f{i}"] for i in range(16)] == expected


def test_printed_lists_decode_back_to_their_strings(spark):
    rng = random.Random(11)
    lists = [[random_text(rng) + rng.choice(["", "\n", "\t"]) for _ in range(rng.randint(1, 15))]
             for _ in range(300)]
    df = spark.createDataFrame([(i, str(items)) for i, items in enumerate(lists)], "i int, text string")
    got = {r["i"]: r["items"] for r in df.select("i", printed_list(F.col("text")).alias("items")).collect()}
    for i, items in enumerate(lists):
        assert got[i] == items
