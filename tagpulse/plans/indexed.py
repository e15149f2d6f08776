"""Reports that answer from side tables of the archive, which they build first, and reports on authors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.calendar import day_text
from tagpulse.functions.keys import tag_key, ticker_key
from tagpulse.functions.lexicon import sentiment_value
from tagpulse.operators import dedupe, mentions
from tagpulse.operators.asof import with_nearest
from tagpulse.plans.archive_reports import SEARCH_HASHTAG_SQL, archive, top_watched_tag, watchlist
from tagpulse.plans.sql import ENGAGEMENT_SUMS, FIRST_COPIES, SENTIMENT_VALUE, WATCHED
from tagpulse.session import run_folder
from tagpulse.sources import indexes
from tagpulse.sources.tables import read_archive_path, read_table

AUDIENCE_DAYS = 7
SHIFT_START = dt.datetime(2026, 2, 4, 22, 20, tzinfo=dt.timezone.utc)
SHIFT_END = dt.datetime(2026, 2, 7, 6, 40, tzinfo=dt.timezone.utc)


def indexed_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest tweets with the top-ranked coin's tag, by the tag index and Bloom filters."""
    folder = run_folder(spark, "search")
    indexes.write_tag_index(archive(spark, tables_dir), f"{folder}/tags")
    indexes.write_lookup_archive(archive(spark, tables_dir), f"{folder}/archive")
    entries = spark.read.schema("hashtag STRING, created_at TIMESTAMP, tweet_id STRING, tag_folder INT").parquet(f"{folder}/tags")
    found = indexes.newest_entries(entries, top_watched_tag(watchlist(spark, tables_dir)) or "", 10).collect()
    ranks = spark.createDataFrame([(i, row["tweet_id"]) for i, row in enumerate(found, 1)], "rank INT, tweet_id STRING")
    tweets = indexes.find_tweets(read_archive_path(spark, f"{folder}/archive"), [row["tweet_id"] for row in found])
    return tweets.join(F.broadcast(ranks), "tweet_id").select("rank", "tweet_id", "author_id", "created_at", "text")


INDEXED_SEARCH_SQL = SEARCH_HASHTAG_SQL


def shift_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per watched tag between two moments within hours, from stored hourly totals."""
    folder = run_folder(spark, "hourly-totals")
    indexes.write_hourly_totals(archive(spark, tables_dir), folder)
    return indexes.engagement_from_hours(spark.read.parquet(folder), archive(spark, tables_dir), watchlist(spark, tables_dir),
                                         SHIFT_START, SHIFT_END)


SHIFT_ENGAGEMENT_SQL = f"""
WITH m AS (SELECT lower(unnest(hashtags)) AS hashtag, like_count, retweet_count, reply_count, quote_count
           FROM tweet_archive WHERE created_at >= TIMESTAMPTZ '{SHIFT_START}' AND created_at < TIMESTAMPTZ '{SHIFT_END}')
SELECT hashtag, {ENGAGEMENT_SUMS} FROM m WHERE hashtag IN ({WATCHED}) GROUP BY hashtag
"""


def tag_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched tag and day: mentions, authors of the last seven days and authors who are new to the tag."""
    folder = run_folder(spark, "daily-authors")
    found = mentions.watched_mentions(archive(spark, tables_dir), watchlist(spark, tables_dir), "author_id", "created_at")
    indexes.write_daily_authors(found, folder)
    days = indexes.trailing_authors(spark.read.schema("hashtag STRING, record_date STRING, mentions BIGINT, authors BINARY").parquet(folder),
                                    AUDIENCE_DAYS)
    first = found.where("author_id is not null").groupBy("hashtag", "author_id").agg(F.min("created_at").alias("created_at"))
    fresh = first.groupBy("hashtag", day_text("created_at").alias("record_date")).agg(F.count(F.lit(1)).alias("new_authors"))
    return (days.join(fresh, ["hashtag", "record_date"], "left").fillna(0, ["new_authors"])
                .select("hashtag", "record_date", "mentions", F.col("authors").alias("authors_7d"), "new_authors"))


def author_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the price of a coin moved within a day the way an author's posts said.

    A positive or negative post is a call on each watched coin that it names.
    Calls without a price before them, or a day after them, don't count.
    """
    rows = archive(spark, tables_dir).select("tweet_id", "kafka_offset", "kafka_partition", "author_id", "created_at", "hashtags",
                                             sentiment_value("text").alias("sign"))
    posts = dedupe.first_copies(rows).where("author_id is not null and sign <> 0")
    tags = posts.select("author_id", "created_at", "sign", F.explode(F.array_distinct(F.transform("hashtags", tag_key))).alias("hashtag"))
    coins = watchlist(spark, tables_dir).select("coin_id", ticker_key("ticker").alias("hashtag"))
    calls = tags.join(coins, "hashtag").withColumn("closes_at", F.col("created_at") + F.expr("interval 24 hours"))
    prices = read_table(spark, tables_dir, "market_history").where("current_price > 0 and current_price < double('infinity')")
    opened = with_nearest(calls, prices, "coin_id", "created_at", "crawled_at", "current_price", "entry")
    closed = with_nearest(opened, prices, "coin_id", "closes_at", "crawled_at", "current_price", "exit", after=True)
    gain = F.expr("sign * 100 * (exit - entry) / entry")
    return closed.groupBy("author_id").agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.expr("sign * (exit - entry) > 0")).alias("hits"),
                                           F.avg(gain).alias("mean_gain"))


AUTHOR_CALLS_SQL = f"""
WITH t AS (SELECT tweet_id, author_id, created_at, {SENTIMENT_VALUE} AS sign,
                  unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag FROM ({FIRST_COPIES})),
calls AS (SELECT row_number() OVER () AS i, author_id, created_at, sign, coin_id
          FROM t JOIN watchlist ON lower(trim(ticker)) = hashtag WHERE author_id IS NOT NULL AND sign <> 0),
p AS (SELECT * FROM market_history WHERE current_price > 0 AND isfinite(current_price)),
priced AS (SELECT i, any_value(author_id) AS author_id, any_value(sign) AS sign,
                  arg_max(current_price, crawled_at) FILTER (WHERE crawled_at <= created_at) AS entry,
                  arg_min(current_price, crawled_at) FILTER (WHERE crawled_at >= created_at + INTERVAL 24 HOUR) AS exit
           FROM calls JOIN p USING (coin_id) GROUP BY i)
SELECT author_id, count(*)::BIGINT AS calls, count(*) FILTER (WHERE sign * (exit - entry) > 0)::BIGINT AS hits,
       avg(sign * 100 * (exit - entry) / entry) AS mean_gain
FROM priced WHERE entry IS NOT NULL AND exit IS NOT NULL GROUP BY author_id
"""
