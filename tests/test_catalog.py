"""Reports without exact reference SQL: laws and bounds they must keep."""

import math

from pyspark.sql import functions as F

from tagpulse.plans import archive_reports, learned, live, market, raw_stream, recompute, tweet_log
from tagpulse.plans.catalog import reports

from helpers import duckdb_rows


def test_every_report_has_a_result(spark, data_dir):
    for name, fn in reports().items():
        df = fn(spark, f"{data_dir}/sf0.001")
        assert df.columns, name


def test_approx_authors_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = {r.hashtag: r for r in archive_reports.approx_tag_authors(spark, d).collect()}
    _, exact = duckdb_rows(d, """
        SELECT hashtag, count(*)::BIGINT, count(DISTINCT author_id)::BIGINT FROM
          (SELECT lower(unnest(hashtags)) AS hashtag, author_id FROM tweet_archive)
        WHERE hashtag IN (SELECT DISTINCT lower(trim(ticker)) FROM watchlist) GROUP BY hashtag""")
    assert len(got) == len(exact)
    for (tag, mentions, authors), _ in exact.items():
        assert got[tag].mentions == mentions
        assert got[tag].authors_estimate >= 1
        assert abs(got[tag].authors_estimate - authors) <= 0.05 * authors


def test_like_quantiles_within_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = {r.hashtag: r for r in archive_reports.approx_like_quantiles(spark, d).collect()}
    _, likes = duckdb_rows(d, """
        SELECT hashtag, list_sort(list(like_count)) FROM
          (SELECT lower(unnest(hashtags)) AS hashtag, like_count FROM tweet_archive)
        WHERE hashtag IN (SELECT DISTINCT lower(trim(ticker)) FROM watchlist) GROUP BY hashtag""")
    for (tag, values), _ in likes.items():
        n = len(values)
        assert got[tag].mentions == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[tag], col)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (tag, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_recompute_totals_add_up_and_replay_is_harmless(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    archive = spark.read.parquet(f"{d}/tweet_archive.parquet")
    watch = spark.read.parquet(f"{d}/watchlist.parquet")
    out = str(spark.conf.get("spark.checkpoint.dir")) + "/test-recompute"
    first = sorted(recompute.recompute(spark, archive, watch, out).collect())
    again = sorted(recompute.recompute(spark, archive, watch, out).collect())
    assert first == again
    for r in first:
        assert r.total_positives + r.total_negatives + r.total_neutrals == r.total_tweets
    batch = spark.read.parquet(f"{out}/total_tweets_batch")
    assert batch.count() == batch.select("hashtag", "record_date").distinct().count()
    daily = spark.read.parquet(f"{out}/total_tweets_windows_batch")
    summed = {r.hashtag: r.t for r in daily.groupBy("hashtag").agg(F.sum("total_tweets").alias("t")).collect()}
    assert summed == {r.hashtag: r.total_tweets for r in first}
    raw_totals = {r.hashtag: r.total_tweets for r in
                  recompute.recompute(spark, archive, watch, out + "-raw", deduplicate=False).collect()}
    assert raw_totals == {r.hashtag: r.total_tweets for r in
                          archive_reports.engagement_totals(spark, d).collect()}


def test_learned_sentiment_agrees_with_word_lists_on_held_out_tweets(spark, data_dir):
    predictions = learned.learned_sentiment(spark, f"{data_dir}/sf0.01").cache()
    assert predictions.where("held_out").count() > 100
    assert learned.held_out_accuracy(predictions) >= 0.9
    predictions.unpersist()


def test_publish_round_trips_through_the_wire(spark, data_dir):
    from tagpulse.sources.wire import decode_messages, encode_message
    flat = raw_stream.publish_raw_tweets(spark, f"{data_dir}/sf0.01")
    wire = flat.select("line_id", encode_message(flat).alias("value"))
    back = decode_messages(wire)
    assert back.where("reject_reason IS NOT NULL").count() == 0
    cols = ["tweet_id", "text", "edit_tweet_ids", "hashtags", "language", "retweet_count",
            "reply_count", "like_count", "quote_count", "created_at", "author_id"]
    millis = F.timestamp_millis(F.unix_millis("created_at"))
    assert (flat.withColumn("created_at", millis).select("line_id", *cols)
            .exceptAll(back.select("line_id", *cols)).count() == 0)


def test_encode_then_decode_gives_archive_rows_back(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    enc = tweet_log.encode_tweets(spark, d)
    from tagpulse.sources.wire import decode_messages
    back = decode_messages(enc.withColumnRenamed("message", "value"))
    archive = spark.read.parquet(f"{d}/tweet_archive.parquet")
    cols = ["tweet_id", "text", "edit_tweet_ids", "hashtags", "language", "retweet_count",
            "reply_count", "like_count", "quote_count", "author_id"]
    want = archive.select("topic", "kafka_partition", "kafka_offset", *cols,
                          F.timestamp_millis(F.unix_millis("created_at")).alias("created_at"))
    got = back.select("topic", "kafka_partition", "kafka_offset", *cols, "created_at")
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_filter_by_rule_and_cashtags_use_watched_tags_only(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    watched = {r[0] for r in market.read_watchlist(spark, d).select("watched_tag").collect()}
    for r in raw_stream.filter_by_rule(spark, d).collect():
        assert r.matched and set(r.matched) <= watched and r.matched == sorted(set(r.matched))
    for r in raw_stream.track_cashtags(spark, d).collect():
        assert r.symbols and set(r.symbols) <= watched


def test_build_watchlist_writes_a_ranked_csv(spark, data_dir):
    rows = market.build_watchlist(spark, f"{data_dir}/sf0.01").collect()
    ranks = [(r.market_cap_rank, r.coin_id) for r in rows]
    assert ranks == sorted(ranks) and all(r.market_cap_rank <= 100 for r in rows)


def test_live_reports_keep_their_laws(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    running = {r.hashtag: r.total_tweets for r in live.process_tweet_stream(spark, d).collect()}
    windows = live.sliding_engagement(spark, d).groupBy("hashtag").agg(F.sum("total_tweets").alias("t"))
    assert {r.hashtag: r.t for r in windows.collect()} == {k: 3 * v for k, v in running.items()}
    runs = live.expiring_totals(spark, d).groupBy("hashtag").agg(F.sum("total_tweets").alias("t"))
    assert {r.hashtag: r.t for r in runs.collect()} == running


def test_capture_folder_holds_each_kept_document_once(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/odd/raw_tweets.parquet")
    kept = raw_stream.captured(lines)
    folder = str(tmp_path / "capture")
    raw_stream.append_capture(kept, folder)
    back = spark.read.text(folder).withColumnRenamed("value", "document")
    assert back.exceptAll(kept.select("document")).count() == 0
    assert kept.select("document").exceptAll(back).count() == 0


def test_quarantine_keeps_every_rejected_message_with_its_value(spark, data_dir, tmp_path):
    from tagpulse.sources.wire import decode_messages
    log = spark.read.parquet(f"{data_dir}/odd/tweet_log.parquet")
    decoded = decode_messages(log)
    folder = str(tmp_path / "rejects")
    tweet_log.quarantine(decoded, folder)
    rejects = spark.read.parquet(folder)
    want = decoded.where("reject_reason IS NOT NULL").select("topic", "kafka_partition", "kafka_offset",
                                                            "value", "reject_reason")
    got = rejects.select("topic", "kafka_partition", "kafka_offset", "value", "reject_reason")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert rejects.count() > 0
