"""Token frequencies over archived texts and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import STOP_WORDS
from tagpulse.operators import dedupe, mentions, words
from tagpulse.plans.sql import FIRST_COPIES, WATCHED, in_list
from tagpulse.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_archive").select("text")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token counts over every archived text, numbered by
    count descending then word."""
    counted = words.counts(words.tokens(_texts(spark, tables_dir)))
    return words.ranked_counts(counted).select("word", "count", "position")


_TOKENS = "SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM tweet_archive WHERE text IS NOT NULL"
WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count,
       row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS position
FROM ({_TOKENS}) GROUP BY word
"""


def longest_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest token over archived texts (ties go to the smallest)."""
    return words.longest(words.tokens(_texts(spark, tables_dir)))


LONGEST_WORD_SQL = f"""
SELECT word, length(word)::INTEGER AS length FROM ({_TOKENS})
ORDER BY length(word) DESC, word LIMIT 1
"""


def drop_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over archived texts without stop words (case-sensitive)."""
    return words.counts(words.without_stop_words(words.tokens(_texts(spark, tables_dir))))


DROP_STOP_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({_TOKENS})
WHERE word NOT IN {in_list(STOP_WORDS)} GROUP BY word
"""


def tag_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that are most typical of each watched tag's tweets.

    A word counts for a tag by how many more of the tag's tweets hold it than
    would if the tag made no difference. Words are counted per tag and overall
    before anything is joined.
    """
    found = F.array_distinct(F.split(F.lower("text"), " "))
    kept = F.filter(found, lambda w: (w != "") & ~w.startswith("#") & ~w.startswith("$") & ~w.isin(*STOP_WORDS))
    rows = read_table(spark, tables_dir, "tweet_archive").select("tweet_id", "kafka_offset", "kafka_partition", "hashtags", kept.alias("words"))
    tweets = dedupe.first_copies(rows)
    tagged = tweets.select("words", F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag"))
    named = mentions.keep_watched(tagged, mentions.watched_tags(read_table(spark, tables_dir, "watchlist")))
    in_tag = named.select("hashtag", F.explode("words").alias("word")).groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("tag_tweets"))
    overall = tweets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("word_tweets"))
    sizes = named.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tag_size"))
    total = tweets.agg(F.count(F.lit(1)).alias("all_tweets"))  # one row
    scored = (in_tag.join(overall, "word").join(sizes, "hashtag").join(total)
                    .withColumn("excess", F.expr("tag_tweets * all_tweets - word_tweets * tag_size")).where("excess > 0"))
    best = F.row_number().over(Window.partitionBy("hashtag").orderBy(F.col("excess").desc(), "word"))
    return scored.withColumn("position", best).where(F.col("position") <= k).select(
        "hashtag", "position", "word", "tag_tweets", "word_tweets", "excess")


TAG_WORDS_SQL = f"""
WITH t AS (SELECT tweet_id, list_distinct(list_transform(coalesce(hashtags, []), lambda h: lower(h))) AS tags,
                  list_filter(list_distinct(string_split(lower(coalesce(text, '')), ' ')), lambda w: w <> ''
                              AND NOT starts_with(w, '#') AND NOT starts_with(w, '$') AND w NOT IN {in_list(STOP_WORDS)}) AS words
           FROM ({FIRST_COPIES})),
n AS (SELECT * FROM (SELECT words, unnest(tags) AS hashtag FROM t) WHERE hashtag IN ({WATCHED})),
s AS (SELECT hashtag, count(*) AS tag_size FROM n GROUP BY hashtag),
a AS (SELECT word, count(*)::BIGINT AS word_tweets FROM (SELECT unnest(words) AS word FROM t) GROUP BY word),
b AS (SELECT hashtag, word, count(*)::BIGINT AS tag_tweets FROM (SELECT hashtag, unnest(words) AS word FROM n) GROUP BY ALL),
e AS (SELECT hashtag, word, tag_tweets, word_tweets,
             (tag_tweets * (SELECT count(*) FROM t) - word_tweets * tag_size)::BIGINT AS excess
      FROM b JOIN a USING (word) JOIN s USING (hashtag))
SELECT hashtag, row_number() OVER (PARTITION BY hashtag ORDER BY excess DESC, word)::INTEGER AS position, word, tag_tweets, word_tweets, excess
FROM e WHERE excess > 0 QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY excess DESC, word) <= 10
"""
