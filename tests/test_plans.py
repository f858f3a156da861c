"""Physical plans: JVM-only evaluation, pruned scans, one scan per report, top-k."""

from __future__ import annotations

import os

import pytest

from blotter.operators.records import incident_records
from blotter.operators.staging import staged
from blotter.plans import batch_reports as br
from blotter.plans import ingest, legacy, topics
from blotter.sources.exports import read_export_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    br.domestic_counts_query,
    br.domestic_share_query,
    br.type_counts_query,
    br.block_share_query,
    br.year_counts_query,
    br.incident_total_query,
    br.block_flagged_counts_query,
    br.top_types_per_year_query,
    br.block_share_per_year_query,
    br.domestic_share_per_year_query,
    br.domestic_share_per_type_query,
    br.flagged_share_per_type_query,
    br.all_counts_query,
    br.summary_report_query,
    ingest.line_defect_counts_query,
    legacy.positional_results_query,
    topics.decode_scalar_query,
    topics.decode_rows_query,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


REPORTS = [
    br.domestic_counts,
    br.domestic_share,
    br.type_counts,
    br.block_share,
    br.year_counts,
    br.incident_total,
    br.block_flagged_counts,
    br.top_types_per_year,
    br.block_share_per_year,
    br.domestic_share_per_year,
    br.domestic_share_per_type,
    br.flagged_share_per_type,
    br.all_counts,
    br.summary_report,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reports_scan_the_export_once_and_read_only_the_line(spark, data_root, report, monkeypatch):
    path = os.path.join(data_root, "sf0.001", "incident_lines.parquet")
    plans = []  # of the frames that a report stages on its way, then of its result

    def noted(df):
        plans.append(plan_text(df))
        return staged(df)

    monkeypatch.setattr(br, "staged", noted)
    plans.append(plan_text(report(incident_records(read_export_table(spark, path)))))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "ReadSchema: struct<line:string>" in scans[0]


def test_summary_sections_use_take_ordered(spark, data_root):
    df = br.summary_report_query(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text


def test_block_total_is_broadcast(spark, data_root):
    df = br.block_share_query(spark, os.path.join(data_root, "sf0.001"))
    assert "BroadcastNestedLoopJoin" in plan_text(df) or "BroadcastExchange" in plan_text(df)


def test_header_and_prefix_tests_run_on_the_raw_line(spark, data_root):
    df = br.type_counts_query(spark, os.path.join(data_root, "sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and all("regexp_extract_all" not in line for line in filters)


def test_stream_totals_decode_above_the_scan_filter(spark, data_root):
    from blotter.sources.messages import read_message_log
    from blotter.streaming.jobs import running_totals

    log = read_message_log(spark, os.path.join(data_root, "sf0.001", "topic_messages.parquet"))
    totals = running_totals(log, ["block2k18P", "year2k18"])
    optimized = totals._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and all("from_json" not in line for line in filters)
    assert sum(line.count("from_json") for line in optimized.splitlines()) == 2
