"""Field parsing, flags, dates, rounding and printed forms on odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.dates import parse_wall_clock
from blotter.functions.fields import (
    clean_payload,
    csv_field,
    csv_fields,
    exact_flag,
    field_count,
    message_id,
    not_false,
)
from blotter.functions.printed import pair_label, pair_value, printed_list, printed_pair
from blotter.functions.shares import fraction, percent


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_csv_fields_keep_empty_and_quoted_fields(spark):
    line = 'a,"b, c",,"say ""hi""",'
    fields = one(spark, csv_fields(F.col("v")), line)
    assert fields == ["a", '"b, c"', "", '"say ""hi"""', ""]
    unquoted = spark.createDataFrame([(line,)], "v string").select(
        *[csv_field(csv_fields(F.col("v")), i).alias(f"f{i}") for i in range(6)]
    ).first()
    assert tuple(unquoted) == ("a", "b, c", None, 'say "hi"', None, None)


def test_csv_fields_of_leading_comma_and_long_quoted_field(spark):
    assert one(spark, csv_fields(F.col("v")), ",x") == ["", "x"]
    long_text = "w" * 60000
    assert one(spark, field_count(F.col("v")), f'1,"{long_text}",2') == 3


def test_exact_flags_and_not_false(spark):
    values = ["true", "false", "TRUE", "False", "Y", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(exact_flag(F.col("v")), not_false(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [
        (True, True),
        (False, False),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
        (None, True),
    ]


def test_wall_clock_dates(spark):
    cases = {
        "01/15/2018 09:00:00 AM": dt.datetime(2018, 1, 15, 9, 0),
        "01/15/2018 12:00:00 AM": dt.datetime(2018, 1, 15, 0, 0),
        "01/15/2018 12:30:00 PM": dt.datetime(2018, 1, 15, 12, 30),
        "02/29/2016 11:30:00 PM": dt.datetime(2016, 2, 29, 23, 30),
        "01/15/2018 09:00:00 am": dt.datetime(2018, 1, 15, 9, 0),
        "02/30/2018 01:00:00 AM": None,
        "2001-08-26T12:08:36": None,
        "1/5/2018 9:00:00 AM": None,
        "01/15/2018 13:00:00 PM": None,
        "01/15/2018 00:10:00 AM": None,
        "01/15/2018 09:60:00 AM": None,
        " 01/15/2018 09:00:00 AM": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["t"] for r in df.select("v", parse_wall_clock(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_wall_clock_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        # 02:30 does not exist on this night in Chicago; the wall time is kept.
        got = one(spark, parse_wall_clock(F.col("v")), "03/11/2018 02:30:00 AM")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2018, 3, 11, 2, 30)


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame(
        [(1, 800), (1, 8), (5, 1000), (1, 3), (2, 3), (0, 0), (7, 7)], "n long, t long"
    )
    got = [tuple(r) for r in df.select(percent(F.col("n"), F.col("t")), fraction(F.col("n"), F.col("t"))).collect()]
    assert got == [
        (0.13, 0.001),
        (12.5, 0.125),
        (0.5, 0.005),
        (33.33, 0.333),
        (66.67, 0.667),
        (0.0, 0.0),
        (100.0, 1.0),
    ]


def test_payload_and_key_cleaning(spark):
    df = spark.createDataFrame(
        [(b"['123'", b" 'false'"), (b"['ID'", b" 'Domestic'"), (b'["O\'1"', b' "O\'HARE"'), (b"k", b" '' ")],
        "key binary, value binary",
    )
    got = [tuple(r) for r in df.select(message_id(F.col("key")), clean_payload(F.col("value"))).collect()]
    assert got == [("123", "false"), ("ID", "Domestic"), ("O'1", "O'HARE"), ("k", None)]


def test_printed_pairs_round_trip(spark):
    df = spark.createDataFrame(
        [("THEFT", "4"), ("O'HARE", "30.0"), (None, "1"), ("", "2")], "label string, number string"
    )
    lines = df.select(printed_pair(F.col("label"), F.col("number")).alias("line"))
    assert [r.line for r in lines.collect()] == [
        "('THEFT', 4)",
        "(\"O'HARE\", 30.0)",
        "(None, 1)",
        "('', 2)",
    ]
    back = lines.select(pair_label(F.col("line")), pair_value(F.col("line"))).collect()
    assert [tuple(r) for r in back] == [("THEFT", 4.0), ("O'HARE", 30.0), (None, None), ("", 2.0)]


def test_pair_reader_accepts_old_forms_and_rejects_others(spark):
    lines = ["(u'THEFT', 4)", "(u'', 1)", "('x', 1.5e3)", "('x',7)", "", "('x', 4) ", "junk"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [tuple(r) for r in df.select(pair_label(F.col("v")), pair_value(F.col("v"))).collect()]
    assert got == [
        ("THEFT", 4.0),
        ("", 1.0),
        ("x", 1500.0),
        ("x", 7.0),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_printed_list_reads_both_quote_styles(spark):
    text = "['1', \"O'HARE\", 'a, b', 'it\\'s \"x\"', '']"
    assert one(spark, printed_list(F.col("v")), text) == ["1", "O'HARE", "a, b", "it's \"x\"", ""]


def test_shares_equal_decimal_half_up_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(5)
    pairs = [(rng.randint(0, t), t) for t in (rng.randint(1, 10**9) for _ in range(3000))]
    # Exact ties at the last kept digit.
    pairs += [(1, 800), (1, 8), (3, 8), (5, 1000), (1, 2000), (7, 16), (123456789, 10**9 * 8)]
    df = spark.createDataFrame(pairs, "n long, t long")
    got = df.select("n", "t", percent(F.col("n"), F.col("t")).alias("p"), fraction(F.col("n"), F.col("t")).alias("f"))
    for row in got.collect():
        exact_pct = (Decimal(100 * row.n) / Decimal(row.t)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        exact_frac = (Decimal(row.n) / Decimal(row.t)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert row.p == float(exact_pct)
        assert row.f == float(exact_frac)


def test_header_and_prefix_tests_agree_with_the_csv_reader(spark):
    from blotter.functions.fields import csv_record, record_field
    from blotter.operators.records import has_prefix_line, is_header_line, is_skipped_line

    # Invented field-0 forms, well and badly quoted.
    firsts = ['ID', '"ID"', 'IDX', ' ID', 'ID ', '"ID', 'ID"', '"I""D"', '"ID"x', 'BR1', '"BR1"',
              '"BR1', 'BR', '"B""R1"', 'xBR', ' BR1', '"BR1"x', '""', '"', 'B"R', 'BR"1',
              '"BR' + "w" * 60000]
    lines = [f + tail for f in firsts for tail in (",C,01/01/2018 01:00:00 AM,B,0,T,D,P,x,y", "")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, line string")
    line = F.col("line")
    checked = df.select(
        record_field(csv_record(line, 10), 0).alias("f0"),
        is_header_line(line).alias("header"),
        has_prefix_line(line, "BR").alias("prefixed"),
        is_skipped_line(line, "BR").alias("skipped"),
        field_count(line).alias("n"),
        record_field(csv_record(line, 12), 11).alias("f11"),
        record_field(csv_record(line, 12), 9).alias("f9"),
    ).collect()
    for row in checked:
        is_header = row.f0 == "ID"
        is_prefixed = (row.f0 or "").startswith("BR")
        assert (row.header, row.prefixed, row.skipped) == (is_header, is_prefixed, is_header or is_prefixed)
        # The field count agrees with what the reader sees: field 9 present, field 11 absent.
        if row.n >= 10:
            assert row.n == 10 and row.f11 is None
        else:
            assert row.f9 is None
