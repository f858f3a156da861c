"""Every report on the small invented export, in the quoted and the positional reading."""

from __future__ import annotations

import pytest
from golden import A, B, C, GOLDEN_LINES, golden_frame

from blotter.operators.records import incident_records
from blotter.plans import batch_reports as br
from blotter.plans.legacy import positional_results


@pytest.fixture(scope="module")
def records(spark):
    return incident_records(golden_frame(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_total_skips_header_and_br(records):
    assert rows(br.incident_total(records)) == [(9,)]


def test_domestic_counts(records):
    assert sorted(rows(br.domestic_counts(records))) == [(False, 5), (True, 3)]


def test_domestic_share(records):
    assert rows(br.domestic_share(records)) == [(3, 5, 0.375, 37.5)]


def test_type_counts_in_order(records):
    assert rows(br.type_counts(records)) == [
        ("THEFT", 4),
        ("ASSAULT", 2),
        ("BATTERY", 2),
        ("BURGLARY", 1),
    ]


def test_block_share_divides_by_all_records(records):
    # Row 9 has a blank field 8, which is not `false`, so it counts for A.
    assert rows(br.block_share(records)) == [(A, 3, 33.33), (B, 1, 11.11)]


def test_block_flagged_counts_equal_block_share_without_pct(records):
    shares = {(b, n) for b, n, _ in rows(br.block_share(records))}
    assert set(rows(br.block_flagged_counts(records))) == shares


def test_year_counts_keep_2018_and_drop_blank_dates(records):
    assert rows(br.year_counts(records)) == [(2016, 2), (2017, 2), (2018, 4)]


def test_year_counts_exclude_years(records):
    assert rows(br.year_counts(records, exclude_years=[2018])) == [(2016, 2), (2017, 2)]


def test_summary_report(records):
    got = rows(br.summary_report(records, k=2))
    assert got == [
        ("year", 1, "2016", 2, None),
        ("year", 2, "2017", 2, None),
        ("type", 1, "THEFT", 4, None),
        ("type", 2, "ASSAULT", 2, None),
        ("block", 1, A, 3, 33.33),
        ("block", 2, B, 1, 11.11),
        ("domestic", 1, "domestic", 3, 37.5),
    ]


def test_summary_report_offset_skips_leading_rows(records):
    got = rows(br.summary_report(records, k=10, offset=1))
    years = [r[2] for r in got if r[0] == "year"]
    assert years == ["2017", "2018"]


def test_all_counts_equal_single_reports(records):
    counts = {(d, lab): n for d, lab, n in rows(br.all_counts(records))}
    assert counts[("total", None)] == 9
    assert counts[("domestic", "true")] == 3
    assert counts[("type", "THEFT")] == 4
    assert counts[("block", A)] == 3
    assert counts[("year", "2018")] == 4
    assert ("block", C) not in counts


def test_per_year_and_per_type_shares(records):
    per_year = {r[0]: r[1:] for r in rows(br.domestic_share_per_year(records))}
    assert per_year[2016] == (1, 1, 50.0)
    assert per_year[2018] == (2, 2, 50.0)
    per_type = {r[0]: r[1:] for r in rows(br.flagged_share_per_type(records))}
    assert per_type["THEFT"] == (4, 2, 50.0)
    assert per_type["BURGLARY"] == (1, 1, 100.0)
    block_year = {(r[0], r[1]): r[2:] for r in rows(br.block_share_per_year(records))}
    assert block_year[(2016, A)] == (2, 100.0)
    assert block_year[(2017, B)] == (1, 50.0)


def test_top_types_per_year(records):
    got = rows(br.top_types_per_year(records, k=1))
    assert got == [(2016, 1, "BATTERY", 1), (2017, 1, "THEFT", 2), (2018, 1, "ASSAULT", 2)]


def test_positional_mode(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(positional_results(golden_frame(spark)))}
    # Quoted commas shift rows 7 and 8, and the header is counted.
    assert got[("domestic", "false")] == (5, None)
    assert got[("domestic", "true")] == (2, None)
    assert got[("type", "Type")] == (1, None)
    assert got[("type", "THEFT")] == (4, None)
    assert got[("block", A)] == (3, 30.0)
    assert got[("block", B)] == (2, 20.0)
    assert got[("block", C)] == (1, 10.0)
    assert got[("block", "Block")] == (1, 10.0)
    assert got[("year", "")] == (1, None)
    assert got[("year", "2018")] == (4, None)


def test_golden_has_eleven_lines():
    assert len(GOLDEN_LINES) == 11
