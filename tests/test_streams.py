"""Streaming jobs: totals across micro-batches and restarts, snapshots as files."""

from __future__ import annotations

import glob
import os

import pytest
from golden import A, B, GOLDEN_LINES, Z, golden_frame
from messages import write_log_file

from blotter.cli import main
from blotter.plans.topics import fan_out, publish
from blotter.sources.messages import read_message_log, stream_message_log
from blotter.streaming import jobs
from blotter.streaming.snapshots import Snapshot, SnapshotSink, read_snapshot


def snapshot(spark, out, name):
    return [tuple(r) for r in read_snapshot(spark, out, name).collect()]


def run(job, spark, log_dir, out):
    jobs.await_all(job(stream_message_log(spark, log_dir), out, trigger=jobs.AVAILABLE_NOW))


@pytest.fixture()
def log_dir(scratch):
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    return folder


def test_domestic_type_job_across_batches_and_restart(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    body = GOLDEN_LINES[1:]
    write_log_file(golden_frame(spark, body[:4], 1), log_dir)
    run(jobs.domestic_type_job, spark, log_dir, out)
    assert snapshot(spark, out, "domesticRT") == [("false", 3), ("true", 1)]
    assert snapshot(spark, out, "typeRT") == [("THEFT", 3), ("BATTERY", 1)]
    assert [tuple(r) for r in jobs.latest_share(spark, out).collect()] == [(1, 3, 25.0)]

    # A restart on the same folders resumes the totals; streams keep BR rows.
    write_log_file(golden_frame(spark, body[4:], 5), log_dir)
    run(jobs.domestic_type_job, spark, log_dir, out)
    assert snapshot(spark, out, "domesticRT") == [("false", 5), ("true", 4)]
    assert snapshot(spark, out, "typeRT") == [
        ("THEFT", 5),
        ("ASSAULT", 2),
        ("BATTERY", 2),
        ("BURGLARY", 1),
    ]
    assert [tuple(r) for r in jobs.latest_share(spark, out).collect()] == [(4, 5, 44.44)]


def test_year_block_job_across_batches_and_restart(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    body = GOLDEN_LINES[1:]
    write_log_file(golden_frame(spark, body[:4], 1), log_dir)
    run(jobs.year_block_job, spark, log_dir, out)
    assert snapshot(spark, out, "yearRT") == [("2016", 2), ("2017", 2)]
    assert snapshot(spark, out, "blockRT") == [(A, 2), (B, 1)]
    write_log_file(golden_frame(spark, body[4:], 5), log_dir)
    run(jobs.year_block_job, spark, log_dir, out)
    assert snapshot(spark, out, "yearRT") == [("2015", 1), ("2016", 2), ("2017", 2), ("2018", 4)]
    assert snapshot(spark, out, "blockRT") == [(A, 3), (B, 1), (Z, 1)]


def test_snapshot_files_are_single_csvs_with_headers(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    write_log_file(golden_frame(spark, GOLDEN_LINES[1:], 1), log_dir)
    run(jobs.year_block_job, spark, log_dir, out)
    for name, header in [("yearRT", "YEAR,TOTAL NUM"), ("blockRT", "BLOCK NAME,TOTAL NUM")]:
        files = glob.glob(os.path.join(out, name, "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as handle:
            assert handle.readline().strip() == header


def test_copies_count_once_and_resent_records_count_again(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    write_log_file(golden_frame(spark, GOLDEN_LINES[1:5], 1), log_dir, copies_of_first=2)
    run(jobs.domestic_type_job, spark, log_dir, out)
    assert snapshot(spark, out, "domesticRT") == [("false", 3), ("true", 1)]
    write_log_file(golden_frame(spark, GOLDEN_LINES[1:5], 1), log_dir, resend=True)
    run(jobs.domestic_type_job, spark, log_dir, out)
    # The second file repeats offsets already seen and adds re-sent offsets.
    assert snapshot(spark, out, "domesticRT") == [("false", 6), ("true", 2)]


def test_empty_stream_writes_no_snapshot(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    write_log_file(golden_frame(spark, GOLDEN_LINES[:1], 1), log_dir)
    run(jobs.domestic_type_job, spark, log_dir, out)
    assert not os.path.exists(os.path.join(out, "domesticRT"))
    assert snapshot(spark, out, "domesticRT") == []
    assert [tuple(r) for r in jobs.latest_share(spark, out).collect()] == [(0, 0, 0.0)]


def test_only_true_flags_give_100(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    write_log_file(golden_frame(spark, [GOLDEN_LINES[2]], 1), log_dir)
    run(jobs.domestic_type_job, spark, log_dir, out)
    assert [tuple(r) for r in jobs.latest_share(spark, out).collect()] == [(1, 0, 100.0)]


def test_year_snapshot_keeps_the_15_earliest_and_types_break_ties_by_label(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    # Sixteen invented records, one per year 2001-2016, types tied at one each.
    lines = [
        f"{i},C,01/01/{2000 + i} 10:00:00 AM,BLK {i:02d},0,TYPE {16 - i:02d},D,P,true,false"
        for i in range(1, 17)
    ]
    write_log_file(golden_frame(spark, lines, 1), log_dir)
    run(jobs.year_block_job, spark, log_dir, out)
    years = snapshot(spark, out, "yearRT")
    assert [y for y, _ in years] == [str(y) for y in range(2001, 2016)]
    run(jobs.domestic_type_job, spark, log_dir, os.path.join(scratch, "out2"))
    types = snapshot(spark, os.path.join(scratch, "out2"), "typeRT")
    assert [t for t, _ in types] == [f"TYPE {i:02d}" for i in range(0, 15)]


def test_state_counts_keep_every_key(spark, scratch, log_dir):
    out = os.path.join(scratch, "out")
    write_log_file(golden_frame(spark, GOLDEN_LINES[1:], 1), log_dir)
    jobs.await_all([jobs.state_counts_job(stream_message_log(spark, log_dir), out)])
    state = {(t, lab): n for t, lab, n in jobs.read_state(spark, out).collect()}
    assert state[("crime2k18", "true")] == 4
    assert state[("type2k18", "BURGLARY")] == 1
    assert state[("year2k18", "2015")] == 1
    assert state[("block2k18P", Z)] == 1


def test_odd_records_on_the_topics(spark, scratch, log_dir):
    # Invented records: a short row, a blank id, an impossible date, a type with a `u`.
    lines = [
        "41,C,03/01/2018 01:00:00 AM,010XX U ST,0,Burglary,D,P,false,true",
        ",C,03/02/2018 01:00:00 AM,010XX U ST,0,THEFT,D,P,true,false",
        "43,C,02/30/2018 01:00:00 AM,010XX U ST,0,THEFT,D,P,true,false",
        "44,C,03/04/2018 01:00:00 AM",
    ]
    write_log_file(golden_frame(spark, lines, 1), log_dir)
    out = os.path.join(scratch, "out")
    run(jobs.domestic_type_job, spark, log_dir, out)
    run(jobs.year_block_job, spark, log_dir, out)
    assert snapshot(spark, out, "domesticRT") == [("false", 2), ("true", 1)]
    assert snapshot(spark, out, "typeRT") == [("THEFT", 2), ("Burglary", 1), (None, 1)]
    assert snapshot(spark, out, "yearRT") == [("2018", 3)]
    # The short row has no field 8, which is not `false`, so it counts with no block.
    assert snapshot(spark, out, "blockRT") == [("010XX U ST", 2), (None, 1)]


@pytest.mark.parametrize("seed", [3, 17])
def test_totals_do_not_depend_on_batch_boundaries(spark, data_root, scratch, log_dir, seed):
    from oracle import as_bag, duckdb_rows
    from pyspark.sql import functions as F

    from blotter.sources.messages import read_message_log
    from blotter.streaming.streams_sql import STREAM_STATE_COUNTS_SQL

    tables = os.path.join(data_root, "sf0.001")
    log = read_message_log(spark, os.path.join(tables, "topic_messages.parquet"))
    # Random arrival order: each row lands in one of four files, so copies of
    # a message can arrive in different micro-batches.
    sliced = log.withColumn("_slice", F.floor(F.rand(seed) * 4))
    for part in range(4):
        sliced.where(F.col("_slice") == part).drop("_slice").coalesce(1).write.mode("append").parquet(log_dir)
    out = os.path.join(scratch, "out")
    messages = stream_message_log(spark, log_dir, max_files_per_trigger=1)
    query = jobs.state_counts_job(messages, out)
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    got = [tuple(r) for r in jobs.read_state(spark, out).collect()]
    assert as_bag(got) == as_bag(duckdb_rows(STREAM_STATE_COUNTS_SQL, tables))


def test_without_deduplication_every_row_counts(spark, scratch, log_dir):
    # For sources that deliver each offset once (Kafka), the id state is skipped.
    write_log_file(golden_frame(spark, GOLDEN_LINES[1:5], 1), log_dir, copies_of_first=1)
    out = os.path.join(scratch, "out")
    query = jobs.start_topic(
        stream_message_log(spark, log_dir), out, "domesticRT", trigger=jobs.AVAILABLE_NOW, dedupe=False
    )
    query.awaitTermination()
    assert snapshot(spark, out, "domesticRT") == [("false", 4), ("true", 1)]


def test_share_of_every_micro_batch_is_kept(spark, scratch, log_dir):
    body = GOLDEN_LINES[1:]
    write_log_file(golden_frame(spark, body[:4], 1), log_dir)
    write_log_file(golden_frame(spark, body[4:], 5), log_dir)
    shares = jobs.share_sequence(spark, log_dir, os.path.join(scratch, "out")).orderBy("batch_id")
    counted = [(r.batch_id, r.n_true + r.n_false) for r in shares.collect()]
    assert [batch for batch, _ in counted] == [0, 1] and counted[1][1] == 9
    assert shares.collect()[1].pct == 44.44
    # However many partitions the session uses, a batch of one file has few tasks and state files.
    assert len(glob.glob(os.path.join(scratch, "out/_checkpoints/domesticRT/state/0/[0-9]*"))) == jobs.SMALL_BATCH_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_totals_go_on_over_an_appended_export(spark, scratch, log_dir):
    # Invented records; the type ends in a blank and the flag of the second starts with one.
    lines = [
        "51,C,03/01/2018 01:00:00 AM,B1,0,BATTERY ,D,P,true,true",
        "52,C,03/01/2018 01:00:00 AM,B1,0,BATTERY,D,P,true, true",
    ]
    publish(fan_out(golden_frame(spark, lines[1:], 2)).where("topic = 'type2k18'"), log_dir=log_dir)  # offset 0
    out = os.path.join(scratch, "out")
    jobs.append_and_count(golden_frame(spark, lines, 1), log_dir, out)
    log = read_message_log(spark, log_dir)
    assert log.count() == log.select("topic", "partition", "offset").distinct().count() == 9
    state = {(r.topic, r.label): r.n for r in jobs.read_state(spark, out).collect()}
    assert state == {
        ("type2k18", "BATTERY"): 2,
        ("type2k18", "BATTERY "): 1,
        ("crime2k18", "true"): 1,
        ("year2k18", "2018"): 2,
        ("block2k18P", "B1"): 2,
    }


def test_text_files_are_ingested_once_each(spark, scratch):
    folder, out = os.path.join(scratch, "arrivals"), os.path.join(scratch, "out")
    os.makedirs(folder)
    for n, lines in enumerate((GOLDEN_LINES[:5], GOLDEN_LINES[5:]), 1):
        with open(os.path.join(folder, f"{n}.csv"), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
        assert main(["stream-ingest", folder, out, "--once"]) == 0  # the second run resumes
        seen = [line for line in GOLDEN_LINES[1 : 5 if n == 1 else None] if line]
        assert jobs.read_ingested(spark, out).count() == len(seen)
        assert sum(n for _, n in snapshot(spark, out, "typeRT")) == len(seen)
    assert main(["stream-feed", folder, os.path.join(scratch, "feed"), "--text", "--once"]) == 0
    assert snapshot(spark, os.path.join(scratch, "feed"), "typeRT") == snapshot(spark, out, "typeRT")


def test_snapshots_keep_labels_with_line_breaks(spark, scratch):
    labels = ["A\nB", "A\rB", "A\r\n\"B\"", "A\u0085B", "A\u2028B", " A, "]  # made up to hold every kind of break
    state = spark.createDataFrame([("t", label, n + 1) for n, label in enumerate(labels)], "topic string, label string, n long")
    SnapshotSink(scratch, [Snapshot("typeRT", "t", ("TYPE", "TOTAL NUM"))])(state, 0)
    assert sorted(snapshot(spark, scratch, "typeRT"), key=lambda r: r[1]) == [(label, n + 1) for n, label in enumerate(labels)]


@pytest.mark.parametrize("name", ["domesticRT", "typeRT"])
def test_a_single_snapshot_is_written_from_one_partition(spark, scratch, name):
    snap = jobs.snapshots_for(jobs.TopicNames())[name]
    labels = [("true", 3), ("false", 5)]
    state = spark.createDataFrame([(snap.topic, label, n) for label, n in labels], "topic string, label string, n long").repartition(8)
    read = []
    write = SnapshotSink._write
    sink = SnapshotSink(scratch, [snap], share_topic=snap.topic if name == "domesticRT" else None)
    sink._write = lambda rows, batch_id: (read.append(rows.rdd.getNumPartitions()), write(sink, rows, batch_id))
    sink(state, 0)
    assert read == [1]
    assert sorted(snapshot(spark, scratch, name)) == sorted(labels)
