"""The live job gives the same result however the log is split into
micro-batches and however often it is stopped and restarted."""

import contextlib
import datetime as dt
import io
import json
import os
import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagpulse.operators import feed
from tagpulse.plans import tweet_log
from tagpulse.plans.live import (DEDUPE_TWEETS_SQL, EXPIRING_TOTALS_SQL, PROCESS_TWEET_STREAM_SQL,
                                 RUNNING_SENTIMENT_SQL, SLIDING_ENGAGEMENT_SQL)
from tagpulse.schemas import COIN_LIST, ENGAGEMENT_MEASURES, SENTIMENT_MEASURES, TWEET_LOG
from tagpulse.sources import store
from tagpulse.sources.tables import read_table
from tagpulse.sources.wire import decode_messages
from tagpulse.streaming.live import LiveJob
from tagpulse.streaming.source import file_tweet_log

from helpers import duckdb_rows, rows_of


def land(log_path, folder, parts, seed=None):
    """The log as ``parts`` files, in arrival order or, with a ``seed``, shuffled."""
    table = pq.read_table(log_path)
    if seed is None:
        table = table.take(pc.sort_indices(table, [("log_time", "ascending"), ("kafka_partition", "ascending"),
                                                   ("kafka_offset", "ascending")]))
    else:
        table = table.take(random.Random(seed).sample(range(table.num_rows), table.num_rows))
    size = -(-table.num_rows // parts)
    return [(folder / f"part-{i:03d}.parquet", table.slice(i * size, size)) for i in range(parts)]


def assert_results(job, tables_dir):
    """All results of ``job`` equal what the whole log gives at once."""
    for got, sql in ((job.first_arrivals(), DEDUPE_TWEETS_SQL),
                     (job.totals().select("hashtag", *ENGAGEMENT_MEASURES), PROCESS_TWEET_STREAM_SQL),
                     (job.totals().select("hashtag", *SENTIMENT_MEASURES), RUNNING_SENTIMENT_SQL),
                     (job.windows().select("window_start", "window_end", "hashtag", *ENGAGEMENT_MEASURES),
                      SLIDING_ENGAGEMENT_SQL),
                     (job.runs().select("hashtag", "run_start", "run_end", *ENGAGEMENT_MEASURES), EXPIRING_TOTALS_SQL)):
        assert rows_of(got) == duckdb_rows(tables_dir, sql)[1]


def test_shuffled_messages_and_restarts_change_nothing(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    files = land(f"{tables_dir}/tweet_log.parquet", landing, 4, seed=3)
    watch = read_table(spark, tables_dir, "watchlist")
    for some in (files[:2], files[2:]):
        for path, part in some:
            pq.write_table(part, path)
        job = LiveJob(spark, str(tmp_path / "job"), watch)
        job.finish([job.process(file_tweet_log(spark, str(landing), max_files_per_trigger=1))])
    assert job.read("mention_sums").select("batch_id").distinct().count() == 4
    assert job.read("retractions").count() > 0
    assert_results(job, tables_dir)
    newest = store.latest(job.read("engagement_snapshots"), ["hashtag"], [F.col("batch_id").desc()])
    assert rows_of(newest.select("hashtag", *ENGAGEMENT_MEASURES)) == duckdb_rows(tables_dir, PROCESS_TWEET_STREAM_SQL)[1]


def test_merged_messages_are_remembered_once(spark, data_dir, tmp_path):
    """Half of the log in shuffled micro-batches, whose messages are merged again and again."""
    tables_dir, landing = str(tmp_path / "tables"), tmp_path / "landing"
    Path(tables_dir).mkdir()
    landing.mkdir()
    log = pq.read_table(f"{data_dir}/sf0.001/tweet_log.parquet")
    log = log.take(pc.sort_indices(log, [("log_time", "ascending")]))[:log.num_rows // 2]
    pq.write_table(log, f"{tables_dir}/tweet_log.parquet")
    pq.write_table(pq.read_table(f"{data_dir}/sf0.001/watchlist.parquet"), f"{tables_dir}/watchlist.parquet")
    for path, part in land(f"{tables_dir}/tweet_log.parquet", landing, 6, seed=5):
        pq.write_table(part, path)
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"), merge_batches=2)
    job.finish([job.process(file_tweet_log(spark, str(landing), max_files_per_trigger=1))])
    merged = {p.name for p in (tmp_path / "job" / "merged_messages").glob("log_hour=*/batch_id=*")}
    assert {"batch_id=1", "batch_id=3"} <= merged
    for name in ("mention_sums", "pane_sums"):
        assert {p.name for p in (tmp_path / "job" / f"merged_{name}").iterdir()} == {"batch_id=1", "batch_id=3"}
    assert_results(job, tables_dir)


def test_live_job_writes_every_side_output(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"))
    job.run(lambda: file_tweet_log(spark, f"{tables_dir}/tweet_log.parquet"))
    decoded = decode_messages(spark.read.parquet(f"{tables_dir}/tweet_log.parquet"))

    assert job.read("archive").count() == decoded.where("reject_reason IS NULL").count()
    first = next(p for p in (tmp_path / "job" / "archive").rglob("hour=*"))
    assert [part.split("=")[0] for part in first.relative_to(tmp_path / "job" / "archive").parts] == [
        "topic", "kafka_partition", "year", "month", "day_of_month", "hour"]
    rejects = job.read("rejects")
    assert rejects.count() == decoded.where("reject_reason IS NOT NULL").count()
    assert rejects.where("value IS NULL AND reject_reason <> 'bad_json'").count() == 0
    _, want = duckdb_rows(tables_dir, tweet_log.WRITE_RECENT_TWEETS_SQL)
    assert rows_of(feed.resolve_recent(job.read("recent_tweets"))) == want


def test_all_queries_of_a_new_job_start_after_the_archive(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    archive = spark.read.parquet(f"{tables_dir}/tweet_archive.parquet")
    watch = read_table(spark, tables_dir, "watchlist")
    origin = ["topic", "kafka_partition", "kafka_offset"]
    want = decode_messages(tweet_log.resume_from_archive(spark, tables_dir))
    good, bad = (rows_of(want.where(f"reject_reason IS {x} NULL").select(*origin)) for x in ("", "NOT"))
    os.makedirs(tmp_path / "job" / "_checkpoints" / "process")  # stopped before its first micro-batch was done
    for _ in range(2):
        job = LiveJob(spark, str(tmp_path / "job"), watch)
        job.run(lambda: file_tweet_log(spark, f"{tables_dir}/tweet_log.parquet"), resume_archive=archive)
        for name, rows in (("archive", good), ("messages", good), ("rejects", bad)):
            assert rows_of(job.read(name).select(*origin)) == rows, name


def test_an_unreadable_archive_means_the_full_log(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/tweet_log.parquet")
    log.write.parquet(str(tmp_path / "tweet_log.parquet"))
    (tmp_path / "tweet_archive.parquet").write_bytes(b"PAR1 damaged for the test PAR1")
    assert tweet_log.resume_from_archive(spark, str(tmp_path)).count() == log.count()


def test_queries_run_side_by_side_as_a_service(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"),
                  trigger={"processingTime": "1 second"})
    queries = job.run(lambda: file_tweet_log(spark, str(landing)))
    try:
        for path, part in land(f"{tables_dir}/tweet_log.parquet", landing, 2):
            pq.write_table(part, path)
            for q in queries:
                q.processAllAvailable()
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    assert_results(job, tables_dir)


def test_archive_compaction_keeps_rows_and_reduces_files(spark, data_dir, tmp_path):
    from tagpulse.sources.archive import ARCHIVE_COLUMNS, compact_archive

    tables_dir = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    for path, part in land(f"{tables_dir}/tweet_log.parquet", landing, 4):
        pq.write_table(part, path)
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"))
    job.finish([job.archive(file_tweet_log(spark, str(landing), max_files_per_trigger=1))])
    source = str(tmp_path / "job" / "archive")
    target = str(tmp_path / "compacted")
    compact_archive(spark, source, target)
    before, after = job.read("archive").select(*ARCHIVE_COLUMNS), spark.read.parquet(target).select(*ARCHIVE_COLUMNS)
    assert rows_of(before) == rows_of(after)
    def count(root):
        return sum(1 for _ in Path(root).rglob("*.parquet"))
    assert count(target) <= count(source)


def test_streaming_producer_publishes_what_the_batch_producer_does(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from tagpulse.plans.raw_stream import publish_raw_tweets
    from tagpulse.sources.wire import decode_messages
    from tagpulse.streaming.producer import ProducerJob

    tables_dir = f"{data_dir}/sf0.001"
    # raw lines with embedded line breaks cannot be landed one per line
    lines = (spark.read.parquet(f"{tables_dir}/raw_tweets.parquet")
             .where("line NOT LIKE '%\\n%' AND line NOT LIKE '%\\r%'"))
    landing = str(tmp_path / "landing")
    lines.select("line").repartition(3).write.text(landing)
    job = ProducerJob(spark, str(tmp_path / "producer"))
    job.run(landing)

    published = decode_messages(spark.read.text(job.path("topic")))
    cols = ["tweet_id", "text", "edit_tweet_ids", "hashtags", "language", "retweet_count", "reply_count",
            "like_count", "quote_count", "author_id"]
    got = published.select(*cols, F.unix_millis("created_at").alias("ms"))
    kept = publish_raw_tweets(spark, tables_dir).join(lines.select("line_id"), "line_id", "left_semi")
    want = kept.select(*cols, F.unix_millis("created_at").alias("ms"))
    assert rows_of(got) == rows_of(want)
    rejects = spark.read.parquet(job.path("rejects"))
    assert rejects.count() + published.count() + lines.where("line RLIKE '^\\\\s*$'").count() == lines.count()


def test_a_tag_that_loses_its_only_mention_gets_a_new_snapshot(spark, tmp_path):
    """Made-up copies of one post: the earlier one, without the tag, comes last."""
    def message(offset, second, tags):
        value = json.dumps({"tweetId": "1", "createdAt": 1000, "hashtags": tags})
        return ("t", 0, offset, dt.datetime(2026, 2, 9, 12, 0, second, tzinfo=dt.timezone.utc), value)
    landing = tmp_path / "landing"
    watch = spark.createDataFrame([("b", "btc", "B", 1)], COIN_LIST)
    for row in (message(5, 30, ["btc"]), message(4, 10, [])):
        spark.createDataFrame([row], TWEET_LOG).coalesce(1).write.mode("append").parquet(str(landing))
        job = LiveJob(spark, str(tmp_path / "job"), watch)
        job.finish([job.process(file_tweet_log(spark, str(landing)))])
    assert job.totals().count() == 0
    assert [r.total_tweets for r in job.read("engagement_snapshots").orderBy("batch_id").collect()] == [1, 0]


def test_restated_totals_are_what_a_job_gives_when_one_partition_lags(spark, tmp_path):
    """Made-up copies of three posts over three partitions, one of which the job reads last."""
    def message(partition, offset, minute, tweet, tags, likes):
        value = json.dumps({"tweetId": tweet, "createdAt": 1000, "hashtags": tags, "likeCount": likes})
        return ("t", partition, offset, dt.datetime(2026, 2, 9, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute), value)
    log = [message(0, 1, 0, "1", ["btc"], 1), message(1, 1, 50, "1", ["btc"], 2), message(1, 2, 55, "1", ["btc"], 3),
           message(2, 1, 100, "1", ["btc", "eth"], 4), message(0, 2, 0, "2", [], 5), message(1, 3, 10, "2", ["eth"], 6),
           message(2, 2, 500, "3", ["btc"], 7), ("t", 3, 1, dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc), "{")]
    watch = spark.createDataFrame([("b", "btc", "B", 1), ("e", "ETH", "E", 2)], COIN_LIST)
    names = ("tweets", "likes", "retweets", "replies", "quotes")
    for late in range(4):
        landing, job = tmp_path / f"landing-{late}", LiveJob(spark, str(tmp_path / f"job-{late}"), watch)
        seen = []
        for part in ([row for row in log if row[1] != late], [row for row in log if row[1] == late]):
            spark.createDataFrame(part, TWEET_LOG).coalesce(1).write.mode("append").parquet(str(landing))
            job.finish([job.process(file_tweet_log(spark, str(landing)))])
            seen.append({r.hashtag: tuple(r[f"total_{name}"] for name in names) for r in job.totals().collect()})
        got = job.restatements().where(f"kafka_partition = {late}").collect()
        assert {r.hashtag for r in got} == set(seen[0]) | set(seen[1])
        for r in got:
            for side, totals in zip(("before", "after"), seen):
                assert tuple(r[f"{side}_{name}"] for name in names) == totals.get(r.hashtag, (0,) * 5)
            assert r.after_tweets == r.before_tweets - r.withdrawn_tweets + r.added_tweets


def test_the_feed_drops_expired_minutes_and_keeps_what_readers_see(spark, tmp_path):
    """Made-up posts over twenty minutes, one late and one repeated, in several micro-batches."""
    start = dt.datetime(2026, 2, 9, 12, tzinfo=dt.timezone.utc)

    def message(offset, second, tweet):
        value = json.dumps({"tweetId": tweet, "createdAt": 1000, "hashtags": ["any"], "likeCount": offset})
        return ("t", 0, offset, start + dt.timedelta(seconds=second), value)

    landing, folder = tmp_path / "landing", tmp_path / "job" / "feed"
    watch = spark.createDataFrame([], COIN_LIST)
    job = LiveJob(spark, str(tmp_path / "job"), watch, feed_seconds=240)
    leftover = folder / "minute=1"
    leftover.mkdir(parents=True)
    batches = [[message(1, 0, "a"), message(2, 30, "b")], [message(3, 200, "c"), message(4, 290, "b")],
               [message(5, 400, "d"), message(6, 1, "late")], [("t", 0, 7, start, "{")], [message(8, 1200, "e")]]
    seen = []
    for batch in batches:
        spark.createDataFrame(batch, TWEET_LOG).coalesce(1).write.mode("append").parquet(str(landing))
        job.finish([job.process(file_tweet_log(spark, str(landing)))])
        seen.append(sorted(int(p.name[7:]) - int(start.timestamp()) // 60 for p in folder.glob("minute=*") if p != leftover))
    assert seen == [[0], [0, 3, 4], [3, 4, 6], [3, 4, 6], [20]]
    assert leftover.exists() and job.read("recent_tweets").count() == 0
    assert [r.tweet_id for r in job.feed.read(start + dt.timedelta(seconds=1201)).collect()] == ["e"]
    assert job.feed.read(start + dt.timedelta(seconds=1320)).count() == 0


def test_the_feed_reads_only_the_minutes_asked_for(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"), feed_seconds=10**7)
    job.finish([job.process(file_tweet_log(spark, f"{tables_dir}/tweet_log.parquet"))])
    as_of = spark.read.parquet(f"{tables_dir}/tweet_log.parquet").agg(F.max("log_time")).first()[0]
    got = job.feed.read(as_of)
    assert rows_of(got) == duckdb_rows(tables_dir, tweet_log.RECENT_TWEETS_SQL)[1]
    assert len({path.split("minute=")[1].split("/")[0] for path in got.inputFiles()}) <= 3 < len(job.feed.minutes())


def test_a_copy_replaced_within_its_window_changes_the_counts(spark, tmp_path):
    """Made-up copies of one post, two seconds apart, of which the earlier one is read last."""
    landing = tmp_path / "landing"
    watch = spark.createDataFrame([("b", "btc", "B", 1)], COIN_LIST)
    for partition, second, likes in ((0, 3, 5), (1, 1, 2)):
        value = json.dumps({"tweetId": "1", "createdAt": 1000, "hashtags": ["btc"], "likeCount": likes})
        row = ("t", partition, 1, dt.datetime(2026, 2, 9, 12, 0, second, tzinfo=dt.timezone.utc), value)
        spark.createDataFrame([row], TWEET_LOG).coalesce(1).write.mode("append").parquet(str(landing))
        job = LiveJob(spark, str(tmp_path / "job"), watch)
        job.finish([job.process(file_tweet_log(spark, str(landing)))])
        assert {(r.total_tweets, r.total_likes) for r in job.windows().collect()} == {(1, likes)}


def test_a_micro_batch_reuses_what_it_has_worked_out(spark, tmp_path):
    """Otherwise each output decodes all messages again, and sends their ids to every task."""
    plans = {}

    class Explained(LiveJob):
        def _keep(self, outputs, batch_id):
            for name, rows in outputs.items():
                with contextlib.redirect_stdout(io.StringIO()) as text:
                    rows.explain()
                plans[name, batch_id] = text.getvalue()
            super()._keep(outputs, batch_id)

    for offset in range(2):
        # a message made up for the test
        value = json.dumps({"tweetId": str(offset), "createdAt": 1000, "hashtags": ["btc"]})
        spark.createDataFrame([("t", 0, offset, dt.datetime(2026, 1, 1), value)], TWEET_LOG).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "log"))
    job = Explained(spark, str(tmp_path / "job"), spark.createDataFrame([("btc", "BTC", "Bitcoin", 1)], COIN_LIST))
    job.finish([job.process(file_tweet_log(spark, str(tmp_path / "log"), max_files_per_trigger=1))])
    for batch_id in range(2):
        for name in ("arrivals", "retractions", "mention_sums", "pane_sums", "totals", "engagement_snapshots"):
            assert "InMemoryTableScan" in plans[name, batch_id], (name, batch_id)


def test_readers_see_finished_micro_batches_only(spark, data_dir, tmp_path):
    """Made-up leftovers of a micro-batch that stopped midway, in two of its stores."""
    tables_dir = f"{data_dir}/sf0.001"
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables_dir, "watchlist"))
    job.finish([job.process(file_tweet_log(spark, f"{tables_dir}/tweet_log.parquet"))])
    assert job.last_batch() == 0
    for name in ("mention_sums", "pane_sums", "totals"):
        store.upsert(job.read(name).drop("batch_id"), job.path(name), 1)
        assert len(list((tmp_path / "job" / name).glob("batch_id=*"))) == 2
    assert_results(job, tables_dir)
