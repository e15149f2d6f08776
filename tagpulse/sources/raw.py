"""Raw documents of the filtered post stream, one JSON document per line.

A document is ``{"data": {...}, "matching_rules": [...]}``. Lines can be
keep-alive blanks, truncated JSON or error documents without ``data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.json import accept_repeated_fields, json_object

BLANK, BAD_JSON, NO_DATA, NO_ID, NO_TIME = "blank", "bad_json", "no_data", "no_id", "no_time"
#: An ISO-8601 instant: a date, a time and a zone.
INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def read_landed_lines(spark, path: str) -> DataFrame:
    """Raw lines landed as text files (one document per line), in the
    raw-tweets columns: ``line_id`` unique within the read, ``received_at``
    the landing time of the file, ``line`` the text as received."""
    return (spark.read.text(path)
                 .select(F.monotonically_increasing_id().alias("line_id"),
                         F.col("_metadata.file_modification_time").alias("received_at"),
                         F.col("value").alias("line")))


def stream_landed_lines(spark, path: str) -> DataFrame:
    """New raw-line files in a folder as a stream: ``source_file``,
    ``received_at`` (the file's landing time) and ``line``."""
    return (spark.readStream.text(path)
                 .select(F.col("_metadata.file_path").alias("source_file"),
                         F.col("_metadata.file_modification_time").alias("received_at"),
                         F.col("value").alias("line")))


def parse_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``doc`` (the parsed document, null unless it is a JSON object with
    a ``data`` object), ``is_object`` (the line is a JSON object) and
    ``blank`` (the line is empty after trimming white space)."""
    # The document is parsed inside a one-row generator so that filters on
    # derived columns never re-parse it.
    accept_repeated_fields(raw.sparkSession)
    line = F.col(line_col)
    blank = F.coalesce(line.rlike(r"^\s*$"), F.lit(True))
    kind = F.schema_of_variant(F.try_variant_get("_json", "$.data", "variant"))
    return (raw.withColumn("blank", blank)
               .select("*", F.explode(F.array(json_object(line))).alias("_json"))
               .withColumn("is_object", ~F.col("blank") & F.col("_json").isNotNull())
               .withColumn("doc", F.when(F.col("is_object") & kind.startswith("OBJECT"), _document(F.col("_json"))))
               .drop("_json"))


def _document(json: Column) -> Column:
    """The fields any job reads, each null if absent or of another type."""
    def fields(path: str, **kinds: str) -> Column:
        return F.struct(*[F.try_variant_get(json, f"{path}.{name}", kind).alias(name) for name, kind in kinds.items()])

    tags = "array<struct<tag:string>>"
    counts = dict.fromkeys(("retweet_count", "reply_count", "like_count", "quote_count"), "bigint")
    data = fields("$.data", id="string", text="string", author_id="string", created_at="string", lang="string",
                  edit_history_tweet_ids="array<string>", referenced_tweets="array<struct<type:string,id:string>>")
    data = data.withField("public_metrics", fields("$.data.public_metrics", **counts))
    data = data.withField("entities", fields("$.data.entities", hashtags=tags, cashtags=tags))
    return F.struct(data.alias("data"), F.try_variant_get(json, "$.matching_rules", "array<struct<id:string,tag:string>>")
                    .alias("matching_rules"))


def documents(parsed: DataFrame) -> DataFrame:
    """Only the lines that hold a document with a data object."""
    return parsed.where(F.col("doc").isNotNull())


def first_reference_type(doc: Column | None = None) -> Column:
    """Type of the first referenced tweet, null when the list is absent or empty."""
    doc = F.col("doc") if doc is None else doc
    return F.try_element_at(doc["data"]["referenced_tweets"], F.lit(1))["type"]


def not_retweet(doc: Column | None = None) -> Column:
    """True unless the first referenced tweet is of type 'retweeted'."""
    return ~F.coalesce(first_reference_type(doc) == F.lit("retweeted"), F.lit(False))


def hashtag_tags(doc: Column | None = None) -> Column:
    """The tag of each hashtag entity, in order, [] when absent."""
    doc = F.col("doc") if doc is None else doc
    tags = F.transform(doc["data"]["entities"]["hashtags"], lambda h: h["tag"])
    return F.coalesce(tags, F.array().cast("array<string>"))


def cashtag_tags(doc: Column | None = None) -> Column:
    """The tag of each cashtag entity, in order, [] when absent."""
    doc = F.col("doc") if doc is None else doc
    tags = F.transform(doc["data"]["entities"]["cashtags"], lambda h: h["tag"])
    return F.coalesce(tags, F.array().cast("array<string>"))


def _count(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))


def flatten(parsed: DataFrame) -> DataFrame:
    """Flat tweets from parsed lines, with ``reject_reason`` for unusable ones.

    A line is skipped (``blank``) when empty after trimming. Otherwise it is
    rejected unless it is a JSON object whose data has a non-empty id and a
    created_at that parses as an ISO-8601 instant.
    """
    doc = F.col("doc")
    data = doc["data"]
    created = F.when(data["created_at"].rlike(INSTANT), F.try_to_timestamp(data["created_at"]))
    reason = (F.when(F.col("blank"), F.lit(BLANK))
              .when(F.col("is_object") & doc.isNull(), F.lit(NO_DATA))
              .when(doc.isNull(), F.lit(BAD_JSON))
              .when(F.coalesce(data["id"], F.lit("")) == "", F.lit(NO_ID))
              .when(created.isNull(), F.lit(NO_TIME)))
    metrics = data["public_metrics"]
    return parsed.select(
        "*",
        reason.alias("reject_reason"),
        data["id"].alias("tweet_id"),
        data["text"].alias("text"),
        F.coalesce(data["edit_history_tweet_ids"], F.array().cast("array<string>")).alias("edit_tweet_ids"),
        hashtag_tags().alias("hashtags"),
        data["lang"].alias("language"),
        _count(metrics["retweet_count"]).alias("retweet_count"),
        _count(metrics["reply_count"]).alias("reply_count"),
        _count(metrics["like_count"]).alias("like_count"),
        _count(metrics["quote_count"]).alias("quote_count"),
        created.alias("created_at"),
        data["author_id"].alias("author_id"),
    )
