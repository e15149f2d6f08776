"""The camelCase JSON form of a tweet on the tweet topic.

Decoding never fails a job: every message is kept, and one that cannot be
used carries a reject reason instead of tweet fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.calendar import epoch_millis, from_epoch_millis
from tagpulse.functions.json import accept_repeated_fields, json_object

BAD_JSON, NO_ID, NO_TIME = "bad_json", "no_id", "no_time"
MAX_MILLIS = (2**63 - 1) // 1000  # a timestamp counts microseconds in 64 bits

_COUNTS = {
    "retweet_count": "retweetCount", "reply_count": "replyCount",
    "like_count": "likeCount", "quote_count": "quoteCount",
}


def decode_messages(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded tweet columns and ``reject_reason`` to each message.

    The reason is the first that applies: ``bad_json`` (null or not a JSON
    object), ``no_id`` (tweetId absent, null or empty), ``no_time`` (createdAt
    absent, not an integer, or beyond the times Spark can hold). Rejected
    messages get null tweet fields. Lists default to empty and counts to 0, also
    where a field has another type; unknown fields are ignored.
    """
    # Parsed inside a one-row generator: predicates on the reject reason stay
    # above it, so the optimizer never copies the parse into each condition.
    accept_repeated_fields(log.sparkSession)
    parsed = log.select("*", F.explode(F.array(json_object(F.col(value_col)))).alias("_wire"))

    def field(name: str, kind: str = "string") -> Column:
        return F.try_variant_get("_wire", f"$.{name}", kind)

    created = field("createdAt", "bigint")
    integer = F.schema_of_variant(field("createdAt", "variant")) == "BIGINT"
    reason = (F.when(F.col("_wire").isNull(), BAD_JSON)
              .when(F.coalesce(field("tweetId"), F.lit("")) == "", NO_ID)
              .when(~F.coalesce(integer & created.between(-MAX_MILLIS, MAX_MILLIS), F.lit(False)), NO_TIME))
    parsed = parsed.withColumn("reject_reason", reason)

    def good(c: Column) -> Column:
        return F.when(F.col("reject_reason").isNull(), c)

    def strings(name: str) -> Column:
        return F.coalesce(field(name, "array<string>"), F.array().cast("array<string>"))

    fields = {
        "tweet_id": good(field("tweetId")),
        "text": good(field("text")),
        "edit_tweet_ids": good(strings("editTweetIds")),
        "hashtags": good(strings("hashtags")),
        "language": good(field("language")),
        **{name: good(F.coalesce(field(src, "bigint"), F.lit(0).cast("bigint"))) for name, src in _COUNTS.items()},
        "created_at": good(from_epoch_millis(created)),
        "author_id": good(field("authorId")),
    }
    return parsed.withColumns(fields).drop("_wire")


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages that decoded into a tweet."""
    return decoded.where(F.col("reject_reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages that did not decode, with their raw value and reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


def encode_message(tweets: DataFrame) -> Column:
    """The wire JSON of each tweet row: camelCase keys, createdAt in epoch ms.

    Every key is present; nulls are written as JSON null.
    """
    return F.to_json(
        F.struct(
            F.col("tweet_id").alias("tweetId"),
            F.col("text").alias("text"),
            F.col("edit_tweet_ids").alias("editTweetIds"),
            F.col("hashtags").alias("hashtags"),
            F.col("language").alias("language"),
            F.col("retweet_count").alias("retweetCount"),
            F.col("reply_count").alias("replyCount"),
            F.col("like_count").alias("likeCount"),
            F.col("quote_count").alias("quoteCount"),
            epoch_millis("created_at").alias("createdAt"),
            F.col("author_id").alias("authorId"),
        ),
        {"ignoreNullFields": "false"},
    )
