"""Dashboard reports over the versioned snapshot stores.

Every report starts from current values: the newest write per (hashtag,
record_date), or per hashtag over all dates. Snapshots of different dates
are never added, since each holds a running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.keys import ticker_key
from tagpulse.operators import snapshots
from tagpulse.schemas import ENGAGEMENT_MEASURES, SENTIMENT_MEASURES
from tagpulse.session import run_folder
from tagpulse.sources.store import compact
from tagpulse.sources.tables import read_table

TOP_K = 10
SNAPSHOT_DATE = "2026-02-10"


def _engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "engagement_snapshots")


def _sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_snapshots")


def _compacted(spark: SparkSession, tables_dir: str, name: str, label: str) -> DataFrame:
    source = f"{tables_dir.rstrip('/')}/{name}.parquet"
    resolved = snapshots.resolve(spark.read.parquet(source))
    target = run_folder(spark, label)
    compact(resolved, source, target)
    return spark.read.parquet(target)


def latest_engagement_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current engagement rows per (hashtag, record_date), compacted to a new location."""
    return _compacted(spark, tables_dir, "engagement_snapshots", "engagement-current")


def latest_sentiment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sentiment rows per (hashtag, record_date), compacted to a new location."""
    return _compacted(spark, tables_dir, "sentiment_snapshots", "sentiment-current")


_LATEST = """
SELECT * FROM {t} QUALIFY row_number() OVER
  (PARTITION BY hashtag, record_date ORDER BY "timestamp" DESC, batch_id DESC) = 1
"""
_CURRENT = """
SELECT * FROM {t} QUALIFY row_number() OVER
  (PARTITION BY hashtag ORDER BY "timestamp" DESC, batch_id DESC) = 1
"""
LATEST_ENGAGEMENT_SNAPSHOTS_SQL = _LATEST.format(t="engagement_snapshots")
LATEST_SENTIMENT_SNAPSHOTS_SQL = _LATEST.format(t="sentiment_snapshots")


def engagement_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engagement measure: the highest current value and its tag."""
    return snapshots.leaders(snapshots.current_per_tag(_engagement(spark, tables_dir)), ENGAGEMENT_MEASURES)


def sentiment_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sentiment measure: the highest current value and its tag."""
    return snapshots.leaders(snapshots.current_per_tag(_sentiment(spark, tables_dir)), SENTIMENT_MEASURES)


def _leaders_sql(table: str, measures: list[str]) -> str:
    parts = []
    for m in measures:
        parts.append(f"""
SELECT '{m}' AS metric, max({m})::BIGINT AS max_value,
       arg_min(hashtag, ({m} * -1, hashtag)) AS hashtag, count(*)::BIGINT AS tag_count
FROM c HAVING count(*) > 0""")
    return f"WITH c AS ({_CURRENT.format(t=table)})" + " UNION ALL ".join(parts)


ENGAGEMENT_LEADERS_SQL = _leaders_sql("engagement_snapshots", ENGAGEMENT_MEASURES)
SENTIMENT_LEADERS_SQL = _leaders_sql("sentiment_snapshots", SENTIMENT_MEASURES)


def engagement_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag's current engagement, most mentioned first."""
    return snapshots.leaderboard(snapshots.current_per_tag(_engagement(spark, tables_dir)),
                                 ENGAGEMENT_MEASURES)


def sentiment_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag's current sentiment, most mentioned first."""
    return snapshots.leaderboard(snapshots.current_per_tag(_sentiment(spark, tables_dir)),
                                 SENTIMENT_MEASURES)


def _board_sql(table: str, measures: list[str]) -> str:
    cols = ", ".join(measures)
    return f"""
SELECT row_number() OVER (ORDER BY total_tweets DESC, hashtag)::BIGINT AS position, hashtag, {cols},
       record_date
FROM ({_CURRENT.format(t=table)})
"""


ENGAGEMENT_LEADERBOARD_SQL = _board_sql("engagement_snapshots", ENGAGEMENT_MEASURES)
SENTIMENT_LEADERBOARD_SQL = _board_sql("sentiment_snapshots", SENTIMENT_MEASURES)


def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned tags and their current mention totals."""
    return snapshots.top(engagement_leaderboard(spark, tables_dir), TOP_K, ["hashtag", "total_tweets"])


TOP_HASHTAGS_SQL = f"SELECT position, hashtag, total_tweets FROM ({ENGAGEMENT_LEADERBOARD_SQL}) WHERE position <= {TOP_K}"


def top_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts of the ten most mentioned tags."""
    return snapshots.top(sentiment_leaderboard(spark, tables_dir), TOP_K,
                         ["hashtag", "total_positives", "total_negatives", "total_neutrals"])


TOP_SENTIMENT_SQL = (
    "SELECT position, hashtag, total_positives, total_negatives, total_neutrals "
    f"FROM ({SENTIMENT_LEADERBOARD_SQL}) WHERE position <= {TOP_K}"
)


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's current class counts as percentages of their sum."""
    return snapshots.share_of_total(snapshots.current_per_tag(_sentiment(spark, tables_dir)))


def daily_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record date, the ten most mentioned tags of that date's current rows."""
    return snapshots.top_per_date(snapshots.resolve(_engagement(spark, tables_dir)), TOP_K)


DAILY_TOP_HASHTAGS_SQL = f"""
SELECT record_date, position::INTEGER AS position, hashtag, total_tweets FROM (
  SELECT record_date, hashtag, total_tweets,
         row_number() OVER (PARTITION BY record_date ORDER BY total_tweets DESC, hashtag) AS position
  FROM ({LATEST_ENGAGEMENT_SNAPSHOTS_SQL})) WHERE position <= {TOP_K}
"""


def snapshot_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current engagement of every tag on 10 February 2026."""
    resolved = snapshots.resolve(_engagement(spark, tables_dir).where(F.col("record_date") == SNAPSHOT_DATE))
    return resolved


SNAPSHOT_ON_DATE_SQL = f"SELECT * FROM ({LATEST_ENGAGEMENT_SNAPSHOTS_SQL}) WHERE record_date = '{SNAPSHOT_DATE}'"


def sentiment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and neutral counts of the top-ranked coin's tag."""
    wl = read_table(spark, tables_dir, "watchlist")
    first = (wl.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc())
               .select(ticker_key("ticker")).first())
    store = _sentiment(spark, tables_dir)
    if first is None:
        return snapshots.breakdown(store.limit(0))
    current = snapshots.current_per_tag(store.where(F.col("hashtag") == first[0]))
    return snapshots.breakdown(current)


SENTIMENT_BREAKDOWN_SQL = f"""
WITH h AS (SELECT lower(trim(ticker)) AS h FROM watchlist ORDER BY market_cap_rank, coin_id LIMIT 1),
c AS (SELECT s.* FROM sentiment_snapshots s JOIN h ON s.hashtag = h.h
      ORDER BY "timestamp" DESC, batch_id DESC LIMIT 1)
SELECT hashtag, record_date, 'positive' AS label, total_positives AS count FROM c
UNION ALL SELECT hashtag, record_date, 'negative', total_negatives FROM c
UNION ALL SELECT hashtag, record_date, 'neutral', total_neutrals FROM c
"""


SHARE_OF_TOTAL_SQL = f"""
SELECT hashtag,
       CASE WHEN s <> 0 THEN round(100.0 * total_positives / s, 2) END AS positive_pct,
       CASE WHEN s <> 0 THEN round(100.0 * total_negatives / s, 2) END AS negative_pct,
       CASE WHEN s <> 0 THEN round(100.0 * total_neutrals / s, 2) END AS neutral_pct
FROM (SELECT *, total_positives + total_negatives + total_neutrals AS s
      FROM ({_CURRENT.format(t="sentiment_snapshots")}))
"""
