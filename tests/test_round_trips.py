"""Sinks and sources round trips: saved result files, published messages, ingestion."""

from __future__ import annotations

import glob
import json
import os

import pytest
from golden import GOLDEN_LINES, golden_frame
from pyspark.sql import functions as F

from blotter.functions.printed import printed_list
from blotter.functions.shares import percent
from blotter.operators.records import incident_records
from blotter.plans import batch_reports as br
from blotter.plans.ingest import ingest_export, line_defect_counts, read_incidents
from blotter.plans.saved_results import (
    batch_report_job,
    compare_saved_results,
    read_result_files,
    result_lines,
    result_rows,
    saved_results_report,
    write_result_files,
)
from blotter.plans.topics import decode_rows, fan_out, message_log_audit, publish, read_published
from blotter.sources.messages import TOPICS, read_message_log
from blotter.streaming.jobs import running_totals


def test_batch_job_files_read_back_to_its_results(spark, scratch):
    out = os.path.join(scratch, "run")
    rows = batch_report_job(spark, golden_frame(spark), out)
    written = {(r.result, r.label, r.value) for r in read_result_files(spark, out).collect()}
    expected = {
        (r.result, r.label, float(r.pct if r.result == "block" else r.n)) for r in rows.collect()
    }
    assert written == expected
    for result in ("domestic", "type", "block", "year"):
        assert len(glob.glob(os.path.join(out, result, "part-*"))) == 1


def test_result_files_are_ordered_lines(spark, scratch):
    out = os.path.join(scratch, "run")
    batch_report_job(spark, golden_frame(spark), out)
    with open(glob.glob(os.path.join(out, "type", "part-*"))[0], encoding="utf-8") as handle:
        assert handle.read().splitlines() == [
            "('THEFT', 4)",
            "('ASSAULT', 2)",
            "('BATTERY', 2)",
            "('BURGLARY', 1)",
        ]
    with open(glob.glob(os.path.join(out, "domestic", "part-*"))[0], encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["('false', 5)", "('true', 3)"]
    with open(glob.glob(os.path.join(out, "block", "part-*"))[0], encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["('001XX A ST', 33.33)", "('002XX B AVE', 11.11)"]


@pytest.mark.parametrize("present", ["_counts", "domestic", "type", "block", "year"])
def test_batch_job_writes_nothing_if_a_result_exists(spark, scratch, present):
    os.makedirs(os.path.join(scratch, "run", present))
    with pytest.raises(FileExistsError, match=present):
        batch_report_job(spark, golden_frame(spark), os.path.join(scratch, "run"))
    assert os.listdir(os.path.join(scratch, "run")) == [present]


def test_batch_job_prints_report(spark, scratch, capsys):
    batch_report_job(spark, golden_frame(spark), os.path.join(scratch, "run"))
    printed = capsys.readouterr().out
    assert "1    '2016', 2" in printed
    assert "DOMESTIC SHARE [%]: 37.5" in printed


def test_saved_lines_label_quoting(spark):
    rows = result_rows(br.all_counts(incident_records(golden_frame(spark, GOLDEN_LINES + [
        # Invented record whose type holds an apostrophe.
        "10,C10,01/01/2016 01:00:00 AM,001XX A ST,0,O'HARE THEFT,D,P,false,false",
    ]))))
    lines = {r.line for r in result_lines(rows).collect()}
    assert "(\"O'HARE THEFT\", 1)" in lines


def test_fan_out_gives_four_messages_per_record(spark):
    messages = fan_out(golden_frame(spark))
    per_line = messages.groupBy("line_no").count().collect()
    assert len(per_line) == 10 and {r["count"] for r in per_line} == {4}


def test_published_log_decodes_to_the_exported_fields(spark, scratch):
    log = os.path.join(scratch, "log")
    publish(fan_out(golden_frame(spark)), log_dir=log)
    published = read_published(spark, log)
    row = published.where((F.col("topic") == "block2k18P") & (F.col("key") == "7")).first()
    assert json.loads(row.value) == {
        "id": "7",
        "occurred_at": "05/20/2018 06:45:00 PM",
        "block": "003XX C RD",
        "primary_type": "THEFT",
        "arrest": "false",
        "domestic": "true",
    }
    wire = spark.read.parquet(log).select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.col("line_no").alias("offset")
    )
    decoded = {r.id: r for r in decode_rows(wire).collect()}
    typed = {r.id: r for r in incident_records(golden_frame(spark), exclude_prefix=None).collect()}
    assert set(decoded) == set(typed)
    for key, record in typed.items():
        got = decoded[key]
        assert (got.occurred_at, got.block, got.primary_type, got.arrest, got.domestic) == (
            record.occurred_at,
            record.block,
            record.primary_type,
            record.arrest,
            record.domestic,
        )


def test_ingest_writes_typed_table_and_quarantine(spark, scratch):
    lines = golden_frame(spark, GOLDEN_LINES + ["11,C11,05/05/2017 01:00:00 AM", ""])
    incidents_path, quarantine_path = ingest_export(lines, os.path.join(scratch, "ingest"))
    incidents = read_incidents(spark, incidents_path)
    assert incidents.count() == 11
    reasons = {r.id: set(r.reasons) for r in spark.read.parquet(quarantine_path).collect()}
    assert reasons["9"] == {"missing_date", "missing_arrest", "missing_domestic"}
    assert reasons["11"] == {"short_row", "missing_arrest", "missing_domestic"}
    assert "1" not in reasons


def test_line_defect_counts_on_golden(spark):
    lines = golden_frame(spark, GOLDEN_LINES + [GOLDEN_LINES[1], "", "1,X,bad,B,0,T,D,P,TRUE,N"])
    counts = dict(line_defect_counts(lines).collect())
    assert counts == {
        "blank_line": 1,
        "header": 1,
        "br_prefix": 1,
        "short_row": 0,
        "wide_row": 0,
        "missing_date": 1,
        "bad_date": 1,
        "bad_arrest": 1,
        "bad_domestic": 1,
        "missing_type": 0,
        "repeated_line": 1,
        "repeated_id": 3,
    }


def test_python_escapes_read_back(spark):
    # Made-up texts with characters that Python prints as escapes.
    texts = ["001XX\xa0A ST", "a\x07b\xad\xad", "tag\U000e0001!", r"C:\x41 \\U0000000a", "it's \"so\"", "\u200b\n\t"]
    frame = spark.createDataFrame([(str(texts),)], "text string")
    assert frame.select(printed_list(F.col("text"))).first()[0] == texts


def test_a_log_can_be_continued(spark, scratch):
    log = os.path.join(scratch, "log")
    for _ in range(2):
        publish(fan_out(golden_frame(spark)), log_dir=log)
    messages = read_message_log(spark, log)
    assert messages.select("topic", "partition", "offset").distinct().count() == messages.count()
    once = publish_counts(spark, os.path.join(scratch, "once"))
    totals = running_totals(messages, list(TOPICS))
    assert {(r.topic, r.label): r.n for r in totals.collect()} == {k: 2 * n for k, n in once.items()}


def publish_counts(spark, log):
    publish(fan_out(golden_frame(spark)), log_dir=log)
    totals = running_totals(read_message_log(spark, log), list(TOPICS))
    return {(r.topic, r.label): r.n for r in totals.collect()}


def test_bytes_that_are_not_text_stop_nothing(spark):
    # Made-up messages; the first payload is deliberately not UTF-8.
    rows = [(b"['1'", value, "type2k18", 0, n) for n, value in enumerate([b" '\xff\xfe'", b" 'THEFT'", b" 'THEFT'"])]
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert {r.label: r.n for r in running_totals(frame, ["type2k18"]).collect()} == {"\ufffd\ufffd": 1, "THEFT": 2}


def test_files_of_a_run_read_back_with_missing_labels(spark, scratch):
    lines = golden_frame(spark, GOLDEN_LINES + ["77,C,01/01/2016 01:00:00 AM,,0,,D,P,true,false"])
    rows = batch_report_job(spark, lines, os.path.join(scratch, "run"))
    expected = {(r.result, r.label, float(r.pct if r.result == "block" else r.n)) for r in rows.collect()}
    found = read_result_files(spark, os.path.join(scratch, "run")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_large_shares_are_exact(spark):
    row = spark.range(1).select(percent(F.lit(2_946_300_000_001), F.lit(3_000_000_000_000)).alias("p")).first()
    assert row.p == 98.21


def test_audit_of_a_small_log(spark):
    # Made-up log: a copy, a gap, a re-sent key, a null key, and a key on one topic only.
    rows = [("type2k18", 0, o, k) for o, k in [(3, b"a"), (3, b"a"), (4, b"a"), (6, b"b"), (7, None)]]
    rows += [(t, 1, 0, b"a") for t in TOPICS if t != "type2k18"]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary")
    found = {(r.topic, r.partition): tuple(r)[2:] for r in message_log_audit(log).collect()}
    assert found["type2k18", 0] == (5, 4, 3, 7, 1, 1, 1, 1)
    assert found["crime2k18", 1] == (1, 1, 0, 0, 0, 0, 0, 0)


def test_saved_files_reported_and_compared(spark):
    # Made-up lines of one earlier run.
    lines = [("year", "('2001', 5)"), ("year", "('2002', 7)"), ("year", "('2003', 1)"), ("block", "('', 2.5)")]
    lines += [("domestic", "('false', 2)"), ("domestic", "('true', 1)"), ("type", "broken")]
    saved = spark.createDataFrame(
        [(n, 1, result, "part-0", line) for n, (result, line) in enumerate(lines)],
        "line_id long, run_id int, result string, part_file string, line string",
    )
    report = {tuple(r) for r in saved_results_report(saved, k=1, exclude_years=("2001",)).collect()}
    assert report == {(1, "year", 1, "2003", 1.0), (1, "block", 1, "", 2.5), (1, "domestic", 1, "domestic", 0.333)}
    fresh = spark.createDataFrame([("year", "2002", 9.0), ("block", None, 2.5), ("type", "T", 1.0)], "result string, label string, value double")
    changes = {(r.result, r.label, r.line_id, r.change) for r in compare_saved_results(saved, fresh).collect()}
    assert {("year", "2002", 1, 2.0), ("block", None, 3, 0.0), ("type", "T", None, None), ("year", "2001", 0, None)} <= changes
    assert len(changes) == 7


def test_a_log_published_twice_has_no_gaps(spark, scratch):
    log = os.path.join(scratch, "log")
    for slices in (3, 5):
        publish(fan_out(golden_frame(spark).repartition(slices)), log_dir=log)
    audit = message_log_audit(read_message_log(spark, log)).collect()
    assert {r.topic for r in audit} == set(TOPICS)
    assert {(r.n_missing, r.first_offset, r.n_rows - r.n_messages) for r in audit} == {(0, 0, 0)}


# Line breaks of several kinds, made up to stand inside labels.
BREAKS = ["A\u0085B", "A\u2028B", "A\rB", "A'\u2029B", "A\x0bB"]


def test_result_files_keep_labels_with_line_breaks(spark, scratch):
    rows = [("type", n + 1, '("%s", 4)' % label if "'" in label else "('%s', 4)" % label) for n, label in enumerate(BREAKS)]
    write_result_files(spark.createDataFrame(rows, "result string, line_no long, line string"), scratch)
    read = read_result_files(spark, scratch).collect()
    assert {(r.label, r.value) for r in read} == {(label, 4.0) for label in BREAKS}


def test_reports_divide_fractional_counts(spark):
    rows = [(1, 1, "domestic", "('true', 0.5)"), (2, 1, "domestic", "('false', 0.5)"), (3, 2, "domestic", "('true', 1)"), (4, 2, "domestic", "('false', 1999)"), (5, 3, "domestic", "('other', 3)")]
    saved = spark.createDataFrame(rows, "line_id long, run_id int, result string, line string")
    assert {r.run_id: r.value for r in saved_results_report(saved).collect()} == {1: 0.5, 2: 0.001, 3: 0.0}
