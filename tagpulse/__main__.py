"""Command line of the reports and jobs: ``python -m tagpulse <command> --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagpulse.plans.catalog import reports
from tagpulse.plans.recompute import recompute
from tagpulse.session import build_session
from tagpulse.sources.tables import read_archive_path
from tagpulse.streaming.live import LiveJob
from tagpulse.streaming.producer import ProducerJob
from tagpulse.streaming.source import file_tweet_log, kafka_tweet_log


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagpulse")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(name: str, about: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=about, description=about)
        added.add_argument("--master", help="Spark master, e.g. local[8]")
        return added

    def streaming(name: str, about: str) -> argparse.ArgumentParser:
        added = command(name, about)
        added.add_argument("folder", help="the job's folder: outputs and checkpoints")
        added.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
        added.add_argument("--topic", default="coin-tweets", help="tweet topic")
        added.add_argument("--every", metavar="INTERVAL", help="keep running, e.g. '5 seconds'; without it, stop when drained")
        return added

    commands.add_parser("list", help="print the report names")
    report = command("report", "run one report and print its rows")
    report.add_argument("name", choices=sorted(reports()), metavar="name")
    report.add_argument("tables", help="folder holding <table>.parquet files")
    report.add_argument("--show", type=int, default=20, help="rows to print")

    live = streaming("live", "process the tweet topic: archive, feed, running totals and windows")
    live.add_argument("--watchlist", required=True, help="Parquet coin list")
    live.add_argument("--log", help="folder of landed messages, instead of --kafka")
    live.add_argument("--archive", help="start a new job after the messages of this archive")
    live.add_argument("--feed-seconds", type=int, help="drop recent tweets after this time; without it all are kept")
    live.add_argument("--max-offsets", type=int, help="messages per micro-batch at most, with --kafka")

    produce = streaming("produce", "publish landed raw lines to the tweet topic, or to a folder without --kafka")
    produce.add_argument("landing", help="folder where files of raw lines land")

    batch = command("recompute", "recompute all totals from the archive")
    batch.add_argument("archive")
    batch.add_argument("watchlist", help="Parquet coin list")
    batch.add_argument("out", help="folder of the batch tables")
    return parser


def _live(spark: SparkSession, args: argparse.Namespace, trigger: dict) -> list[StreamingQuery]:
    def source() -> DataFrame:
        if args.log:
            return file_tweet_log(spark, args.log)
        return kafka_tweet_log(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_offsets)
    job = LiveJob(spark, args.folder, spark.read.parquet(args.watchlist), trigger, feed_seconds=args.feed_seconds)
    return job.run(source, read_archive_path(spark, args.archive) if args.archive else None)


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(reports())))
        return
    if args.command == "live" and bool(args.log) == bool(args.kafka):
        parser.error("live reads either --log or --kafka")
    spark = build_session(master=args.master)
    if args.command == "report":
        reports()[args.name](spark, args.tables).show(args.show, truncate=80)
    elif args.command == "recompute":
        recompute(spark, read_archive_path(spark, args.archive), spark.read.parquet(args.watchlist), args.out)
    else:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        if args.command == "live":
            queries = _live(spark, args, trigger)
        else:
            queries = ProducerJob(spark, args.folder, trigger).run(args.landing, (args.kafka, args.topic) if args.kafka else None)
        LiveJob.finish(queries)


if __name__ == "__main__":
    main()
