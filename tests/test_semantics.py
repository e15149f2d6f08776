"""Hand-built cases for the rules every report relies on. All rows are made up
for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from tagpulse.functions.calendar import calendar_parts, weekday_name, whole_days_between
from tagpulse.functions.lexicon import label_of, sentiment_hits
from tagpulse.functions.text import word_tokens
from tagpulse.operators import coins, feed, mentions, runs, sketches, snapshots, trends
from tagpulse.operators.offsets import starting_offsets
from tagpulse.operators.ranking import with_positions
from tagpulse.plans import tweet_log
from tagpulse.sources import store
from tagpulse.sources.archive import archive_rows, calendar_predicate, write_archive
from tagpulse.sources.coin_files import read_coin_list, write_coin_list
from tagpulse.sources.raw import first_reference_type, flatten, not_retweet, parse_lines
from tagpulse.sources.wire import decode_messages

UTC = dt.timezone.utc


def labels(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text STRING")
    pos, neg = sentiment_hits("text")
    return [r[0] for r in df.select(label_of(pos, neg)).collect()]


def test_word_list_sentiment(spark):
    assert labels(spark, ["BUY now", "not good"]) == ["positive", "positive"]
    assert labels(spark, ["sell sell buy"]) == ["negative"]
    assert labels(spark, ["buy sell", "good!", "#bullish", "good\nbuy", "", None]) == ["neutral"] * 6


def test_tokens_keep_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",), (" x",), (None,)], "text STRING")
    got = [r[0] for r in df.select(word_tokens("text")).collect()]
    assert got == [["a", "", "b"], [""], [""], ["", "x"], None]


def tweets(spark, rows):
    return spark.createDataFrame(rows, "tweet_id STRING, hashtags ARRAY<STRING>, like_count BIGINT, "
                                       "retweet_count BIGINT, reply_count BIGINT, quote_count BIGINT")


def watch(spark, tickers):
    return spark.createDataFrame([(f"c{i}", t, t, i) for i, t in enumerate(tickers)],
                                 "coin_id STRING, ticker STRING, name STRING, market_cap_rank INT")


def test_repeated_tags_count_each_time_and_only_tickers_match(spark):
    t = tweets(spark, [("1", ["BTC", "btc", "bitcoin"], 5, 0, 0, 0)])
    m = mentions.watched_mentions(t, watch(spark, ["btc", " BTC "]), "like_count", "retweet_count",
                                  "reply_count", "quote_count")
    rows = trends.engagement_totals(m).collect()
    assert [(r.hashtag, r.total_tweets, r.total_likes) for r in rows] == [("btc", 2, 10)]


def test_empty_watchlist_keeps_nothing(spark):
    t = tweets(spark, [("1", ["btc"], 1, 0, 0, 0)])
    assert mentions.watched_mentions(t, watch(spark, []).limit(0)).count() == 0


def test_decode_rejects_and_defaults(spark):
    # made-up wire messages, including broken ones
    values = ['{"tweetId":"7","createdAt":1673065647000}', '{"tweetId":', '{"createdAt":1}',
              '{"tweetId":"8","createdAt":"2026-01-01T00:00:00Z"}', '[1]', None,
              '{"tweetId":"9","createdAt":5,"hashtags":null,"likeCount":null,"extra":1}']
    log = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                "topic STRING, kafka_partition INT, kafka_offset BIGINT, value STRING")
    got = {r.kafka_offset: r for r in decode_messages(log).collect()}
    assert [got[i].reject_reason for i in range(7)] == [
        None, "bad_json", "no_id", "no_time", "bad_json", "bad_json", None]
    assert got[0].created_at == dt.datetime(2023, 1, 7, 4, 27, 27)
    assert got[6].hashtags == [] and got[6].like_count == 0 and got[6].edit_tweet_ids == []
    assert got[1].tweet_id is None


def test_one_odd_field_never_loses_a_message(spark):
    # made-up wire messages with fields of other types, text after the object, and extreme times
    values = ['{"tweetId":"1","createdAt":5,"hashtags":"btc","likeCount":"x"}', '{"tweetId":"1","createdAt":5} tail',
              '{"tweetId":"1","createdAt":5} {"a":1}', '{"tweetId":"1","createdAt":"5"}', '{"tweetId":"1","createdAt":5.5}',
              '{"tweetId":"1","createdAt":1770000000000000}', '{"tweetId":"1","createdAt":9223372036854775807}',
              ' {"tweetId":"1","createdAt":-5,"text":{"a":1}} ', '{"tweetId":"1","createdAt":5},{"a":1}']
    log = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                "topic STRING, kafka_partition INT, kafka_offset BIGINT, value STRING")
    got = {r.kafka_offset: r for r in decode_messages(log).withColumn("created_at", F.unix_millis("created_at")).collect()}
    assert [got[i].reject_reason for i in range(9)] == [None, "bad_json", "bad_json", "no_time", "no_time", None, "no_time",
                                                        None, "bad_json"]
    assert (got[0].hashtags, got[0].like_count, got[5].created_at) == ([], 0, 1770000000000000)


def test_raw_documents_keep_their_good_fields(spark):
    # made-up raw documents whose other fields have unexpected types, and times that are no instants
    lines = ['{"data":{"id":"1","created_at":"2026-02-05T10:00:00.000Z","entities":[]},"matching_rules":[{"id":"5","tag":"x"}]}',
             '{"data":{"id":"2","created_at":"2026-02-05"}}', '{"data":{"id":"3","created_at":"12:30"}}', '{"data":[]}',
             '{"data":{"id":"4","created_at":"2026-02-05T10:00:00+01:00","lang":{}}} x']
    df = flatten(parse_lines(spark.createDataFrame(list(enumerate(lines)), "line_id BIGINT, line STRING")))
    got = {r.line_id: r for r in df.collect()}
    assert [got[i].reject_reason for i in range(5)] == [None, "no_time", "no_time", "no_data", "bad_json"]
    assert got[0].hashtags == [] and got[0].doc.matching_rules[0].tag == "x"


def test_coin_list_values_survive_the_file(spark, tmp_path):
    rows = [("a", " BTC ", "", 1), ("b", "x,y", 'say "hi"', 2), ("c", "two\nlines", "back\\slash", 3), ("d", None, "end", 4)]
    table = spark.createDataFrame(rows, "coin_id STRING, ticker STRING, name STRING, market_cap_rank INT")
    write_coin_list(table, str(tmp_path / "coins"))
    assert sorted(map(tuple, read_coin_list(spark, str(tmp_path / "coins")).collect())) == rows


def test_starting_offsets_name_every_partition(spark):
    archive = spark.createDataFrame([("t", 0, 98), ("t", 0, 100), ("other", 3, 1)],
                                    "topic STRING, kafka_partition INT, kafka_offset BIGINT")
    assert starting_offsets(archive, {"t": 3}) == {"t": {"0": 101, "1": -2, "2": -2}}


def test_first_reference_decides_retweets(spark):
    # made-up raw documents
    lines = ['{"data":{"id":"1","referenced_tweets":[{"type":"retweeted"}]}}',
             '{"data":{"id":"2","referenced_tweets":[{"type":"quoted"},{"type":"retweeted"}]}}',
             '{"data":{"id":"3","referenced_tweets":[]}}', '{"data":{"id":"4"}}']
    df = parse_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id BIGINT, line STRING"))
    got = df.select(not_retweet().alias("keep"), first_reference_type().alias("t")).collect()
    assert [r.keep for r in got] == [False, True, True, True]
    assert [r.t for r in got] == ["retweeted", "quoted", None, None]


def test_calendar_parts_in_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 7, 4, 27, 27, tzinfo=UTC),)], "ts TIMESTAMP")
    r = df.select(*[c.alias(k) for k, c in calendar_parts("ts").items()], weekday_name("ts").alias("wd")).first()
    assert (r.year, r.month, r.day_of_month, r.hour, r.wd) == (2023, "JANUARY", 7, 4, "SATURDAY")


def test_whole_days_ignore_midnight(spark):
    a, b = dt.datetime(2026, 2, 2, 23, 59, 59, tzinfo=UTC), dt.datetime(2026, 2, 3, 0, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame([(a,), (b,)], "created_at TIMESTAMP")
    assert trends.time_bounds(df).first().whole_days == 0
    assert df.select(whole_days_between(F.lit(a), F.lit(a + dt.timedelta(days=2, seconds=-1)))).first()[0] == 1


def test_offsets_compare_as_numbers(spark):
    df = spark.createDataFrame([("t", 0, 98), ("t", 0, 99), ("t", 0, 100)],
                               "topic STRING, kafka_partition INT, kafka_offset BIGINT")
    assert trends.next_offsets(df).first().next_offset == 101


def snaps(spark, rows):
    return spark.createDataFrame(rows, "hashtag STRING, record_date STRING, total_tweets BIGINT, "
                                       "total_positives BIGINT, total_negatives BIGINT, total_neutrals BIGINT, "
                                       "timestamp TIMESTAMP, batch_id BIGINT")


def test_ties_go_to_the_smaller_tag_and_short_boards_are_kept(spark):
    t = dt.datetime(2026, 2, 2, tzinfo=UTC)
    s = snaps(spark, [("eth", "d", 5, 2, 2, 1, t, 0), ("btc", "d", 5, 2, 2, 1, t, 0)])
    board = snapshots.leaderboard(snapshots.current_per_tag(s), ["total_tweets"])
    assert [(r.position, r.hashtag) for r in snapshots.top(board, 10, ["hashtag"]).collect()] == [(1, "btc"), (2, "eth")]
    lead = {r.metric: r.hashtag for r in snapshots.leaders(snapshots.current_per_tag(s), ["total_tweets"]).collect()}
    assert lead == {"total_tweets": "btc"}


def test_newest_write_wins_and_is_never_added_across_dates(spark):
    t = dt.datetime(2026, 2, 2, tzinfo=UTC)
    s = snaps(spark, [("btc", "d1", 5, 5, 0, 0, t, 0), ("btc", "d2", 9, 9, 0, 0, t + dt.timedelta(days=1), 3),
                      ("btc", "d2", 9, 9, 0, 0, t + dt.timedelta(days=1), 3),
                      ("btc", "d2", 8, 8, 0, 0, t + dt.timedelta(days=1), 2)])
    assert [r.total_tweets for r in snapshots.current_per_tag(s).collect()] == [9]
    assert sorted((r.record_date, r.total_tweets) for r in snapshots.resolve(s).collect()) == [("d1", 5), ("d2", 9)]


def test_share_of_total_rounds_halves_up_and_gives_nulls_for_zero(spark):
    t = dt.datetime(2026, 2, 2, tzinfo=UTC)
    s = snaps(spark, [("a", "d", 3, 2, 1, 3, t, 0), ("b", "d", 0, 0, 0, 0, t, 0)])
    got = {r.hashtag: (r.positive_pct, r.negative_pct, r.neutral_pct) for r in snapshots.share_of_total(s).collect()}
    assert got == {"a": (33.33, 16.67, 50.0), "b": (None, None, None)}


def test_idle_runs_split_only_on_gaps_over_the_limit(spark):
    base = dt.datetime(2026, 2, 2, tzinfo=UTC)
    times = [0, 30 * 60, 2 * 3600, 3 * 3600]  # the last gap is exactly one hour
    df = spark.createDataFrame([("btc", base + dt.timedelta(seconds=s), 1, 1, 0, 0, 0) for s in times],
                               "hashtag STRING, log_time TIMESTAMP, total_tweets BIGINT, total_likes BIGINT, "
                               "total_retweets BIGINT, total_replies BIGINT, total_quotes BIGINT")
    got = sorted((r.run_start, r.total_tweets) for r in runs.idle_gap_runs(df, "log_time", 3600).collect())
    assert [n for _, n in got] == [2, 2]


def test_recent_feed_drops_rows_exactly_at_the_lifetime(spark):
    as_of = dt.datetime(2026, 2, 2, 12, 0, 0, tzinfo=UTC)
    rows = spark.createDataFrame([(as_of - dt.timedelta(seconds=119),), (as_of - dt.timedelta(seconds=120),)],
                                 "written_at TIMESTAMP")
    assert feed.visible(rows, as_of).count() == 1


def test_recent_peaks_of_nothing_are_zero(spark, tables):
    log = spark.createDataFrame([], "topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                                    "log_time TIMESTAMP, value STRING")
    r = tweet_log.recent_peaks(spark, tables(tweet_log=log)).first()
    assert tuple(r) == (0, 0, 0, 0, 0)


def test_replayed_store_write_leaves_one_row_per_key(spark, tmp_path):
    df = spark.createDataFrame([("btc", 1)], "hashtag STRING, n INT")
    path = str(tmp_path / "store")
    store.upsert(df, path, 4)
    store.upsert(df, path, 4)
    assert spark.read.parquet(path).count() == 1


def test_top_coins_is_a_threshold(spark):
    m = spark.createDataFrame([("a", "x", "A", 100), ("b", "y", "B", 100), ("c", "z", "C", 101),
                               ("d", "w", "D", None)], "id STRING, symbol STRING, name STRING, market_cap_rank INT")
    assert sorted(r.coin_id for r in coins.top_coins(m, 100).collect()) == ["a", "b"]


def test_bare_address_is_the_native_coin_and_unknowns_are_null(spark):
    cat = spark.createDataFrame([("tok", {"binance-smart-chain": " 0xAB "}), ("other", {"ethereum": "0xCD"})],
                                "id STRING, platforms MAP<STRING, STRING>")
    mk = spark.createDataFrame([("binancecoin", 300.0, 1.0, 2.0), ("tok", 1.5, 3.0, 4.0)],
                               "id STRING, current_price DOUBLE, market_cap DOUBLE, total_volume DOUBLE")
    got = {r.address: (r.coin_id, r.price) for r in
           coins.token_quotes(spark, cat, mk, "binance-smart-chain", "binancecoin").collect()}
    assert got == {"0x": ("binancecoin", 300.0), "0xab": ("tok", 1.5), "0xcd": (None, None)}


def test_positions_equal_a_single_window(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 101).alias("count"),
                                  F.concat(F.lit("w"), F.col("id").cast("string")).alias("word"))
    ranked = with_positions(df, [F.col("count").desc(), F.col("word").asc()], partitions=7)
    got = sorted((r["position"], r["count"], r["word"]) for r in ranked.collect())
    want = sorted(df.collect(), key=lambda r: (-r["count"], r["word"]))
    assert got == [(i + 1, r["count"], r["word"]) for i, r in enumerate(want)]


def test_calendar_predicate_prunes_archive_folders(spark, tmp_path):
    made = [("1", dt.datetime(2026, 2, d, 10, tzinfo=UTC)) for d in (3, 5, 7, 9)]
    decoded = spark.createDataFrame(
        [(tid, "x", [tid], ["btc"], "en", 0, 0, 0, 0, ts, "a", "t", 0, i, None) for i, (tid, ts) in enumerate(made)],
        "tweet_id STRING, text STRING, edit_tweet_ids ARRAY<STRING>, hashtags ARRAY<STRING>, language STRING, "
        "retweet_count BIGINT, reply_count BIGINT, like_count BIGINT, quote_count BIGINT, created_at TIMESTAMP, "
        "author_id STRING, topic STRING, kafka_partition INT, kafka_offset BIGINT, reject_reason STRING")
    path = str(tmp_path / "archive")
    write_archive(archive_rows(decoded), path)
    pred = calendar_predicate(dt.datetime(2026, 2, 5, tzinfo=UTC), dt.datetime(2026, 2, 8, tzinfo=UTC))
    scan = spark.read.parquet(path).where(pred)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split(", PushedFilters")[0]
    assert "year" in pruned and "month" in pruned
    assert scan.count() == 2


def test_captured_lines_read_back_exactly(spark, data_dir, tmp_path):
    from tagpulse.sources.raw import read_landed_lines
    lines = spark.read.parquet(f"{data_dir}/sf0.001/raw_tweets.parquet").select("line")
    folder = str(tmp_path / "landed")
    lines.where("line NOT LIKE '%\\n%' AND line NOT LIKE '%\\r%'").write.text(folder)
    back = read_landed_lines(spark, folder)
    assert back.select("line_id").distinct().count() == back.count()
    kept = lines.where("line NOT LIKE '%\\n%' AND line NOT LIKE '%\\r%'")
    assert kept.exceptAll(back.select("line")).count() == 0
    assert back.select("line").exceptAll(kept).count() == 0


def test_recent_compaction_keeps_only_visible_newest_rows(spark, data_dir, tmp_path):
    d = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{d}/tweet_log.parquet")
    path = str(tmp_path / "recent")
    store.upsert(feed.recent_rows(decode_messages(log)), path, 0)
    as_of = log.agg(F.max("log_time")).first()[0]
    compacted = tweet_log.compact_recent(spark, path, str(tmp_path / "recent-compact"), as_of, 3600)
    expected = feed.visible(feed.resolve_recent(store.read_store(spark, path)), as_of, 3600)
    cols = feed.RECENT_COLUMNS
    assert compacted.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(compacted.select(*cols)).count() == 0


def test_repeated_json_fields_lose_no_message(spark):
    """Made-up messages in which fields appear twice."""
    wire = '{"tweetId": "1", "text": "a", "createdAt": 1000, "text": "b", "x": 1, "x": 2}'
    decoded = decode_messages(spark.createDataFrame([(wire,)], "value string")).first()
    assert (decoded.reject_reason, decoded.tweet_id, decoded.text) == (None, "1", "b")
    line = '{"data": {"id": "1", "id": "2", "lang": "en"}, "data": {"id": "3", "lang": "en", "lang": "de"}}'
    doc = parse_lines(spark.createDataFrame([(1, line)], "line_id bigint, line string")).first().doc
    assert (doc.data.id, doc.data.lang) == ("3", "de")


def test_merged_word_sketches_keep_their_error_bound(spark):
    """Words of falling frequency, many more than a sketch remembers."""
    sizes = {f"w{i}": 20_000 // i for i in range(1, 4000)}
    rows = spark.createDataFrame(list(sizes.items()), "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("part")).withColumn("part", F.col("part") % 5)
    kept = sketches.word_sketches(words, "part", tracked=400)
    found = sketches.frequent_words(kept, k=20, tracked=400).collect()
    slack = 3.5 / 400 * sum(sizes.values())
    assert [r.position for r in found] == list(range(1, 21))
    assert all(sizes[r.word] <= r["count"] <= sizes[r.word] + slack for r in found)
    assert {f"w{i}" for i in range(1, 20) if sizes[f"w{i}"] > sizes["w20"] + slack} <= {r.word for r in found}
