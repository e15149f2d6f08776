"""Pieces shared by the DuckDB reference SQL of the reports.

The SQL states each report's result over the same tables, registered as
views under their table names, and is used by the tests as an independent
check of the Spark plans.
"""

from __future__ import annotations

from tagpulse.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS


def in_list(words) -> str:
    return "(" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words))) + ")"


WATCHED = "SELECT DISTINCT lower(trim(ticker)) AS hashtag FROM watchlist"

_TOKENS = "string_split(lower(coalesce(text, '')), ' ')"
POSITIVE_HITS = f"len(list_filter({_TOKENS}, lambda t: t IN {in_list(POSITIVE_WORDS)}))"
NEGATIVE_HITS = f"len(list_filter({_TOKENS}, lambda t: t IN {in_list(set(NEGATIVE_WORDS) - set(POSITIVE_WORDS))}))"
SENTIMENT_VALUE = f"sign({POSITIVE_HITS} - {NEGATIVE_HITS})"

ENGAGEMENT_SUMS = (
    "count(*)::BIGINT AS total_tweets, sum(like_count)::BIGINT AS total_likes, "
    "sum(retweet_count)::BIGINT AS total_retweets, sum(reply_count)::BIGINT AS total_replies, "
    "sum(quote_count)::BIGINT AS total_quotes"
)
SENTIMENT_COUNTS = (
    "count(*)::BIGINT AS total_tweets, count(*) FILTER (WHERE sv = 1)::BIGINT AS total_positives, "
    "count(*) FILTER (WHERE sv = -1)::BIGINT AS total_negatives, "
    "count(*) FILTER (WHERE sv = 0)::BIGINT AS total_neutrals"
)

FIRST_COPIES = (
    "SELECT * FROM tweet_archive QUALIFY row_number() OVER "
    "(PARTITION BY tweet_id ORDER BY kafka_offset, kafka_partition) = 1"
)
