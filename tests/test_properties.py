"""Tokens and word-list labels equal plain-Python versions on generated text.

The texts are random strings made up by the test, mixing lexicon words with
case changes, punctuation, tabs, newlines and runs of spaces.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS, label_of, sentiment_hits
from tagpulse.functions.text import word_tokens

PIECES = st.sampled_from([*POSITIVE_WORDS[:6], *NEGATIVE_WORDS[:6], "Buy", "SELL", "good!", "x",
                          " ", "  ", "\t", "\n", " ", "é", "#bull", ""])
TEXTS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=12).map("".join)), min_size=1, max_size=30)


def python_tokens(text):
    if text is None:
        return None
    return text.rstrip(" ").split(" ")


def python_label(text):
    tokens = (text or "").lower().split(" ")
    pos = sum(t in POSITIVE_WORDS for t in tokens)
    neg = sum(t in NEGATIVE_WORDS for t in tokens)
    return "positive" if pos > neg else "negative" if neg > pos else "neutral"


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_tokens_and_labels_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, text STRING")
    pos, neg = sentiment_hits("text")
    rows = df.select("i", word_tokens("text").alias("tokens"), label_of(pos, neg).alias("label")).collect()
    got = {r.i: (r.tokens, r.label) for r in rows}
    for i, t in enumerate(texts):
        assert got[i] == (python_tokens(t), python_label(t))


TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=40))
TWEET = st.tuples(
    st.text(alphabet="0123456789", min_size=1, max_size=19), TEXT,
    st.lists(st.text(max_size=8), max_size=3), st.lists(st.one_of(st.none(), st.text(max_size=8)), max_size=4),
    st.one_of(st.none(), st.sampled_from(["en", "es", "tr"])),
    st.integers(0, 10**12), st.integers(0, 10**6), st.integers(0, 10**9), st.integers(0, 50),
    st.integers(0, 2_000_000_000_000), st.one_of(st.none(), st.text(alphabet="0123456789", max_size=19)))


@settings(max_examples=10, deadline=None)
@given(st.lists(TWEET, min_size=1, max_size=20))
def test_decoding_undoes_encoding(spark, tweets):
    from pyspark.sql import functions as F

    from tagpulse.sources.wire import decode_messages, encode_message
    cols = ["tweet_id", "text", "edit_tweet_ids", "hashtags", "language", "retweet_count", "reply_count",
            "like_count", "quote_count", "ms", "author_id"]
    df = (spark.createDataFrame(tweets, ", ".join(f"{c} {t}" for c, t in zip(cols, [
        "STRING", "STRING", "ARRAY<STRING>", "ARRAY<STRING>", "STRING", "BIGINT", "BIGINT", "BIGINT", "BIGINT",
        "BIGINT", "STRING"])))
          .withColumn("created_at", F.timestamp_millis("ms")).drop("ms"))
    back = decode_messages(df.select(encode_message(df).alias("value")))
    out = cols[:9] + ["created_at", "author_id"]
    assert back.where("reject_reason IS NOT NULL").count() == 0
    assert df.select(*out).exceptAll(back.select(*out)).count() == 0


TAGS = st.sampled_from(["btc", "BTC", "Eth", "doge", "x", "", " btc", None])
ARCHIVE_ROW = st.tuples(
    st.integers(1, 30), st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join)),
    st.one_of(st.none(), st.lists(TAGS, max_size=4)),
    st.integers(0, 50), st.integers(0, 50), st.integers(0, 5), st.integers(0, 5),
    st.integers(0, 3 * 86_400_000), st.integers(0, 9))
TICKERS = st.lists(st.sampled_from(["btc", " BTC ", "eth", "doge", "sol"]), max_size=5)


@settings(max_examples=6, deadline=None)
@given(st.lists(ARCHIVE_ROW, min_size=1, max_size=25), TICKERS)
def test_archive_reports_equal_reference_sql_on_generated_tables(spark, tmp_path_factory, rows, tickers):
    import datetime as dt

    from pyspark.sql import functions as F

    from tagpulse.plans import archive_reports, recompute

    from helpers import duckdb_rows, rows_of

    folder = str(tmp_path_factory.mktemp("generated"))
    base = dt.datetime(2026, 2, 5, 23, 0, tzinfo=dt.timezone.utc)
    # made-up archive rows: ids repeat so first copies matter; each row has its own offset
    archive = spark.createDataFrame(
        [(str(i), text, tags, likes, rts, replies, quotes, base + dt.timedelta(milliseconds=ms), 100 + n, "a")
         for n, (i, text, tags, likes, rts, replies, quotes, ms, _) in enumerate(rows)],
        "tweet_id STRING, text STRING, hashtags ARRAY<STRING>, like_count BIGINT, retweet_count BIGINT, "
        "reply_count BIGINT, quote_count BIGINT, created_at TIMESTAMP, kafka_offset BIGINT, author_id STRING")
    archive = archive.select(
        "tweet_id", "text", F.array(F.col("tweet_id")).alias("edit_tweet_ids"), "hashtags",
        F.lit("en").alias("language"), "retweet_count", "reply_count", "like_count", "quote_count",
        "created_at", "author_id", "kafka_offset", F.lit("t").alias("topic"),
        F.lit(0).alias("kafka_partition"), F.year("created_at").alias("year"),
        F.upper(F.date_format("created_at", "MMMM")).alias("month"),
        F.dayofmonth("created_at").alias("day_of_month"), F.hour("created_at").alias("hour"))
    archive.write.parquet(f"{folder}/tweet_archive.parquet")
    spark.createDataFrame([(f"c{i}", t, t, i + 1) for i, t in enumerate(tickers)],
                          "coin_id STRING, ticker STRING, name STRING, market_cap_rank INT") \
        .repartition(1).write.parquet(f"{folder}/watchlist.parquet")
    cases = [
        (archive_reports.engagement_totals, archive_reports.ENGAGEMENT_TOTALS_SQL),
        (archive_reports.sentiment_totals, archive_reports.SENTIMENT_TOTALS_SQL),
        (archive_reports.daily_engagement, archive_reports.DAILY_ENGAGEMENT_SQL),
        (archive_reports.hourly_mentions, archive_reports.HOURLY_MENTIONS_SQL),
        (archive_reports.tag_mentions, archive_reports.TAG_MENTIONS_SQL),
        (archive_reports.dedupe_archive, archive_reports.DEDUPE_ARCHIVE_SQL),
        (archive_reports.tweet_sentiment, archive_reports.TWEET_SENTIMENT_SQL),
        (archive_reports.interval_engagement, archive_reports.INTERVAL_ENGAGEMENT_SQL),
        (recompute.recompute_from_archive, recompute.RECOMPUTE_FROM_ARCHIVE_SQL),
    ]
    for fn, sql in cases:
        df = fn(spark, folder)
        columns, want = duckdb_rows(folder, sql)
        assert df.columns == columns, fn.__name__
        assert rows_of(df) == want, fn.__name__
