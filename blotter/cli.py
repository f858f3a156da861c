"""Command-line entry points for the jobs (`python -m blotter <command>` or spark-submit).

    batch-report  EXPORT OUT           the historical batch job
    ingest        EXPORT OUT           typed incident table and quarantine
    validate      EXPORT               line defect counts
    publish       EXPORT BROKERS|-     publish a one-year export as keyed messages
    stream-domestic-type TOPIC TOPIC   domestic and type totals every 4 seconds
    stream-year-block    TOPIC TOPIC   year and block totals every 7 seconds
    stream-feed   EXPORT_DIR OUT       the four snapshots straight from export files
    stream-ingest EXPORT_DIR OUT       typed table and snapshots from arriving CSV text files

EXPORT is a Parquet table of (line_no, line) rows, or CSV text with --text.
Streaming commands read Kafka with --brokers, or a message-log folder with --log.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from blotter.plans.ingest import ingest_export, line_defect_counts
from blotter.plans.saved_results import batch_report_job
from blotter.plans.topics import fan_out, publish
from blotter.session import STREAMING_STATE_CONF, build_session
from blotter.sources.exports import read_export_table, read_export_text, stream_export_table, stream_export_text
from blotter.sources.messages import stream_kafka, stream_message_log
from blotter.streaming import jobs


def _lines(spark: SparkSession, args):
    return read_export_text(spark, args.export) if args.text else read_export_table(spark, args.export)


def _messages(spark: SparkSession, args, topics: list[str]):
    if args.brokers:
        return stream_kafka(spark, args.brokers, topics), False
    return stream_message_log(spark, args.log), True


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    for name in ("batch-report", "ingest", "validate"):
        cmd = sub.add_parser(name)
        cmd.add_argument("export")
        if name != "validate":
            cmd.add_argument("out")
        cmd.add_argument("--text", action="store_true", help="EXPORT is CSV text files")
        if name == "batch-report":
            cmd.add_argument("--top", type=int, default=10, help="rows per section of the printed report")
            cmd.add_argument("--offset", type=int, default=0, help="rows that each section skips")
            cmd.add_argument("--exclude-year", action="append", default=[], help="year to leave out of the report")

    pub = sub.add_parser("publish")
    pub.add_argument("export")
    pub.add_argument("brokers", help="Kafka broker list, or - to write a message log")
    pub.add_argument("--log", help="message-log folder when brokers is -")
    pub.add_argument("--text", action="store_true")

    for name in ("stream-domestic-type", "stream-year-block"):
        cmd = sub.add_parser(name)
        cmd.add_argument("topics", nargs=2)
        cmd.add_argument("--out", required=True, help="snapshot and checkpoint folder")
        source = cmd.add_mutually_exclusive_group(required=True)
        source.add_argument("--brokers")
        source.add_argument("--log")
        cmd.add_argument("--once", action="store_true", help="process what is there, then stop")

    for name in ("stream-feed", "stream-ingest"):
        feed = sub.add_parser(name)
        feed.add_argument("export_dir", help="folder that receives export files")
        feed.add_argument("out")
        feed.add_argument("--once", action="store_true")
        if name == "stream-feed":
            feed.add_argument("--text", action="store_true", help="the files are CSV text, not Parquet")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    streaming = args.command.startswith("stream")
    spark = build_session(f"blotter-{args.command}", **(STREAMING_STATE_CONF if streaming else {}))

    if args.command == "batch-report":
        years = tuple(args.exclude_year)
        batch_report_job(spark, _lines(spark, args), args.out, args.top, args.offset, years)
    elif args.command == "ingest":
        ingest_export(_lines(spark, args), args.out)
    elif args.command == "validate":
        line_defect_counts(_lines(spark, args)).show(truncate=False)
    elif args.command == "publish":
        brokers = None if args.brokers == "-" else args.brokers
        publish(fan_out(_lines(spark, args)), brokers=brokers, log_dir=args.log)
    elif args.command in ("stream-domestic-type", "stream-year-block"):
        first, second = args.topics
        messages, dedupe = _messages(spark, args, [first, second])
        if args.command == "stream-domestic-type":
            trigger = jobs.AVAILABLE_NOW if args.once else jobs.DOMESTIC_TYPE_TRIGGER
            queries = jobs.domestic_type_job(messages, args.out, first, second, trigger, dedupe)
        else:
            trigger = jobs.AVAILABLE_NOW if args.once else jobs.YEAR_BLOCK_TRIGGER
            queries = jobs.year_block_job(messages, args.out, first, second, trigger, dedupe)
        if args.once:
            jobs.await_all(queries)
        else:
            spark.streams.awaitAnyTermination()
    elif args.command == "stream-feed":
        lines = (stream_export_text if args.text else stream_export_table)(spark, args.export_dir)
        trigger = jobs.AVAILABLE_NOW if args.once else jobs.DOMESTIC_TYPE_TRIGGER
        query = jobs.feed_snapshots_job(lines, args.out, trigger)
        query.awaitTermination()
    elif args.command == "stream-ingest":
        trigger = jobs.AVAILABLE_NOW if args.once else jobs.DOMESTIC_TYPE_TRIGGER
        queries = jobs.text_ingest_job(spark, args.export_dir, args.out, trigger)
        if args.once:
            jobs.await_all(queries)
        else:
            spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
