"""Schemas declared once, as Spark DDL, for every table the jobs read or write."""

from __future__ import annotations

# A tweet as the jobs use it: the flat form of a post.
TWEET_COLUMNS = [
    "tweet_id", "text", "edit_tweet_ids", "hashtags", "language",
    "retweet_count", "reply_count", "like_count", "quote_count",
    "created_at", "author_id",
]
TWEET = (
    "tweet_id STRING, text STRING, edit_tweet_ids ARRAY<STRING>, hashtags ARRAY<STRING>, "
    "language STRING, retweet_count BIGINT, reply_count BIGINT, like_count BIGINT, "
    "quote_count BIGINT, created_at TIMESTAMP, author_id STRING"
)

# Where a message came from on the tweet topic.
ORIGIN_COLUMNS = ["topic", "kafka_partition", "kafka_offset"]

# Calendar parts of created_at that partition the archive, in folder order.
ARCHIVE_PARTITIONS = ["topic", "kafka_partition", "year", "month", "day_of_month", "hour"]
ARCHIVE = (
    TWEET + ", kafka_offset BIGINT, topic STRING, kafka_partition INT, year INT, "
    "month STRING, day_of_month INT, hour INT"
)

# One message of the tweet topic, as a stream source delivers it.
TWEET_LOG = "topic STRING, kafka_partition INT, kafka_offset BIGINT, log_time TIMESTAMP, value STRING"

COIN_LIST = "coin_id STRING, ticker STRING, name STRING, market_cap_rank INT"

ENGAGEMENT_MEASURES = ["total_tweets", "total_likes", "total_retweets", "total_replies", "total_quotes"]
SENTIMENT_MEASURES = ["total_tweets", "total_positives", "total_negatives", "total_neutrals"]

ENGAGEMENT_SNAPSHOT = (
    "hashtag STRING, record_date STRING, total_tweets BIGINT, total_likes BIGINT, "
    "total_retweets BIGINT, total_replies BIGINT, total_quotes BIGINT, "
    "timestamp TIMESTAMP, batch_id BIGINT"
)
SENTIMENT_SNAPSHOT = (
    "hashtag STRING, record_date STRING, total_tweets BIGINT, total_positives BIGINT, "
    "total_negatives BIGINT, total_neutrals BIGINT, timestamp TIMESTAMP, batch_id BIGINT"
)

RECENT_TWEET = (
    "tweet_id STRING, user_id STRING, created_at TIMESTAMP, tweet_text STRING, "
    "like_count BIGINT, retweet_count BIGINT, reply_count BIGINT, quote_count BIGINT, "
    "hashtags ARRAY<STRING>, written_at TIMESTAMP"
)

# Rows of the recent-tweets store: the feed columns plus the message origin
# that orders copies, and the micro-batch that wrote them.
RECENT_STORE = RECENT_TWEET + ", kafka_partition INT, kafka_offset BIGINT, batch_id BIGINT"

REJECTS = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, log_time TIMESTAMP, value STRING, "
    "reject_reason STRING"
)
