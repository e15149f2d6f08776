"""Every report by name, with its DuckDB reference SQL where its result is
exactly stated. Used by the command line and by the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans import archive_reports, dashboard, indexed, insights, learned, live, maintenance, market, raw_stream, recompute, tweet_log, words


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Report name -> function of (spark, tables_dir)."""
    return {
        "engagement_totals": archive_reports.engagement_totals,
        "sentiment_totals": archive_reports.sentiment_totals,
        "daily_engagement": archive_reports.daily_engagement,
        "daily_sentiment": archive_reports.daily_sentiment,
        "time_bounds": archive_reports.time_bounds,
        "latest_offsets": archive_reports.latest_offsets,
        "hourly_mentions": archive_reports.hourly_mentions,
        "tag_mentions": archive_reports.tag_mentions,
        "dedupe_archive": archive_reports.dedupe_archive,
        "read_archive": archive_reports.read_archive,
        "tweet_sentiment": archive_reports.tweet_sentiment,
        "interval_engagement": archive_reports.interval_engagement,
        "search_hashtag": archive_reports.search_hashtag,
        "lookup_tweets": archive_reports.lookup_tweets,
        "approx_tag_authors": archive_reports.approx_tag_authors,
        "approx_like_quantiles": archive_reports.approx_like_quantiles,
        "mentions_with_market": archive_reports.mentions_with_market,
        "word_counts": words.word_counts,
        "longest_word": words.longest_word,
        "drop_stop_words": words.drop_stop_words,
        "recompute_from_archive": recompute.recompute_from_archive,
        "latest_engagement_snapshots": dashboard.latest_engagement_snapshots,
        "latest_sentiment_snapshots": dashboard.latest_sentiment_snapshots,
        "engagement_leaders": dashboard.engagement_leaders,
        "sentiment_leaders": dashboard.sentiment_leaders,
        "engagement_leaderboard": dashboard.engagement_leaderboard,
        "sentiment_leaderboard": dashboard.sentiment_leaderboard,
        "top_hashtags": dashboard.top_hashtags,
        "top_sentiment": dashboard.top_sentiment,
        "share_of_total": dashboard.share_of_total,
        "daily_top_hashtags": dashboard.daily_top_hashtags,
        "snapshot_on_date": dashboard.snapshot_on_date,
        "sentiment_breakdown": dashboard.sentiment_breakdown,
        "coin_ids": market.coin_ids,
        "coin_platforms": market.coin_platforms,
        "resolve_addresses": market.resolve_addresses,
        "token_prices": market.token_prices,
        "token_info": market.token_info,
        "coins_by_rank": market.coins_by_rank,
        "shared_tickers": market.shared_tickers,
        "watchlist_changes": market.watchlist_changes,
        "markets_for_coins": market.markets_for_coins,
        "build_watchlist": market.build_watchlist,
        "read_watchlist": market.read_watchlist,
        "chain_names": market.chain_names,
        "publish_raw_tweets": raw_stream.publish_raw_tweets,
        "capture_raw_tweets": raw_stream.capture_raw_tweets,
        "filter_by_rule": raw_stream.filter_by_rule,
        "rule_labels": raw_stream.rule_labels,
        "match_rules": raw_stream.match_rules,
        "track_cashtags": raw_stream.track_cashtags,
        "text_lengths": raw_stream.text_lengths,
        "decode_tweets": tweet_log.decode_tweets,
        "arrival_lag_report": tweet_log.arrival_lag_report,
        "resume_from_archive": tweet_log.resume_from_archive,
        "write_recent_tweets": tweet_log.write_recent_tweets,
        "recent_tweets": tweet_log.recent_tweets,
        "recent_peaks": tweet_log.recent_peaks,
        "encode_tweets": tweet_log.encode_tweets,
        "process_tweet_stream": live.process_tweet_stream,
        "running_sentiment": live.running_sentiment,
        "dedupe_tweets": live.dedupe_tweets,
        "sliding_engagement": live.sliding_engagement,
        "sliding_sentiment": live.sliding_sentiment,
        "latest_windows": live.latest_windows,
        "expiring_totals": live.expiring_totals,
        "restate_totals": live.restate_totals,
        "tumbling_word_counts": live.tumbling_word_counts,
        "frequent_words": live.frequent_words,
        "live_feed": live.live_feed,
        "with_ingest_metadata": live.with_ingest_metadata,
        "archive_tweets": live.archive_tweets,
        "learned_sentiment": learned.learned_sentiment,
        "interval_sentiment": insights.interval_sentiment,
        "author_leaderboard": insights.author_leaderboard,
        "sentiment_vs_price": insights.sentiment_vs_price,
        "sentiment_price_lag": insights.sentiment_price_lag,
        "trending_tags": insights.trending_tags,
        "co_mentioned_tags": insights.co_mentioned_tags,
        "archive_gaps": insights.archive_gaps,
        "serve_totals": insights.serve_totals,
        "compact_stores": maintenance.compact_stores,
        "indexed_search": indexed.indexed_search,
        "shift_engagement": indexed.shift_engagement,
        "tag_audience": indexed.tag_audience,
        "author_calls": indexed.author_calls,
        "tag_words": words.tag_words,
        "compare_layers": insights.compare_layers,
    }


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL over the tables registered as views."""
    return {
        "engagement_totals": archive_reports.ENGAGEMENT_TOTALS_SQL,
        "sentiment_totals": archive_reports.SENTIMENT_TOTALS_SQL,
        "daily_engagement": archive_reports.DAILY_ENGAGEMENT_SQL,
        "daily_sentiment": archive_reports.DAILY_SENTIMENT_SQL,
        "time_bounds": archive_reports.TIME_BOUNDS_SQL,
        "latest_offsets": archive_reports.LATEST_OFFSETS_SQL,
        "hourly_mentions": archive_reports.HOURLY_MENTIONS_SQL,
        "tag_mentions": archive_reports.TAG_MENTIONS_SQL,
        "dedupe_archive": archive_reports.DEDUPE_ARCHIVE_SQL,
        "read_archive": archive_reports.READ_ARCHIVE_SQL,
        "tweet_sentiment": archive_reports.TWEET_SENTIMENT_SQL,
        "interval_engagement": archive_reports.INTERVAL_ENGAGEMENT_SQL,
        "search_hashtag": archive_reports.SEARCH_HASHTAG_SQL,
        "mentions_with_market": archive_reports.MENTIONS_WITH_MARKET_SQL,
        "word_counts": words.WORD_COUNTS_SQL,
        "longest_word": words.LONGEST_WORD_SQL,
        "drop_stop_words": words.DROP_STOP_WORDS_SQL,
        "latest_engagement_snapshots": dashboard.LATEST_ENGAGEMENT_SNAPSHOTS_SQL,
        "latest_sentiment_snapshots": dashboard.LATEST_SENTIMENT_SNAPSHOTS_SQL,
        "engagement_leaders": dashboard.ENGAGEMENT_LEADERS_SQL,
        "sentiment_leaders": dashboard.SENTIMENT_LEADERS_SQL,
        "engagement_leaderboard": dashboard.ENGAGEMENT_LEADERBOARD_SQL,
        "sentiment_leaderboard": dashboard.SENTIMENT_LEADERBOARD_SQL,
        "top_hashtags": dashboard.TOP_HASHTAGS_SQL,
        "top_sentiment": dashboard.TOP_SENTIMENT_SQL,
        "share_of_total": dashboard.SHARE_OF_TOTAL_SQL,
        "daily_top_hashtags": dashboard.DAILY_TOP_HASHTAGS_SQL,
        "snapshot_on_date": dashboard.SNAPSHOT_ON_DATE_SQL,
        "sentiment_breakdown": dashboard.SENTIMENT_BREAKDOWN_SQL,
        "coin_ids": market.COIN_IDS_SQL,
        "coin_platforms": market.COIN_PLATFORMS_SQL,
        "resolve_addresses": market.RESOLVE_ADDRESSES_SQL,
        "token_prices": market.TOKEN_PRICES_SQL,
        "token_info": market.TOKEN_INFO_SQL,
        "coins_by_rank": market.COINS_BY_RANK_SQL,
        "shared_tickers": market.SHARED_TICKERS_SQL,
        "watchlist_changes": market.WATCHLIST_CHANGES_SQL,
        "markets_for_coins": market.MARKETS_FOR_COINS_SQL,
        "build_watchlist": market.BUILD_WATCHLIST_SQL,
        "read_watchlist": market.READ_WATCHLIST_SQL,
        "chain_names": market.CHAIN_NAMES_SQL,
        "text_lengths": raw_stream.TEXT_LENGTHS_SQL,
        "filter_by_rule": raw_stream.FILTER_BY_RULE_SQL,
        "match_rules": raw_stream.MATCH_RULES_SQL,
        "track_cashtags": raw_stream.TRACK_CASHTAGS_SQL,
        "rule_labels": raw_stream.RULE_LABELS_SQL,
        "capture_raw_tweets": raw_stream.CAPTURE_RAW_TWEETS_SQL,
        "publish_raw_tweets": raw_stream.PUBLISH_RAW_TWEETS_SQL,
        "resume_from_archive": tweet_log.RESUME_FROM_ARCHIVE_SQL,
        "recompute_from_archive": recompute.RECOMPUTE_FROM_ARCHIVE_SQL,
        "decode_tweets": tweet_log.DECODE_TWEETS_SQL,
        "arrival_lag_report": tweet_log.ARRIVAL_LAG_REPORT_SQL,
        "write_recent_tweets": tweet_log.WRITE_RECENT_TWEETS_SQL,
        "recent_tweets": tweet_log.RECENT_TWEETS_SQL,
        "recent_peaks": tweet_log.RECENT_PEAKS_SQL,
        "lookup_tweets": tweet_log.LOOKUP_TWEETS_SQL,
        "process_tweet_stream": live.PROCESS_TWEET_STREAM_SQL,
        "running_sentiment": live.RUNNING_SENTIMENT_SQL,
        "dedupe_tweets": live.DEDUPE_TWEETS_SQL,
        "sliding_engagement": live.SLIDING_ENGAGEMENT_SQL,
        "sliding_sentiment": live.SLIDING_SENTIMENT_SQL,
        "latest_windows": live.LATEST_WINDOWS_SQL,
        "expiring_totals": live.EXPIRING_TOTALS_SQL,
        "restate_totals": live.RESTATE_TOTALS_SQL,
        "tumbling_word_counts": live.TUMBLING_WORD_COUNTS_SQL,
        "frequent_words": live.FREQUENT_WORDS_SQL,
        "live_feed": tweet_log.RECENT_TWEETS_SQL,
        "archive_tweets": live.ARCHIVE_TWEETS_SQL,
        "interval_sentiment": insights.INTERVAL_SENTIMENT_SQL,
        "author_leaderboard": insights.AUTHOR_LEADERBOARD_SQL,
        "sentiment_vs_price": insights.SENTIMENT_VS_PRICE_SQL,
        "sentiment_price_lag": insights.SENTIMENT_PRICE_LAG_SQL,
        "trending_tags": insights.TRENDING_TAGS_SQL,
        "co_mentioned_tags": insights.CO_MENTIONED_TAGS_SQL,
        "archive_gaps": insights.ARCHIVE_GAPS_SQL,
        "serve_totals": insights.SERVE_TOTALS_SQL,
        "compact_stores": maintenance.COMPACT_STORES_SQL,
        "indexed_search": indexed.INDEXED_SEARCH_SQL,
        "shift_engagement": indexed.SHIFT_ENGAGEMENT_SQL,
        "author_calls": indexed.AUTHOR_CALLS_SQL,
        "tag_words": words.TAG_WORDS_SQL,
        "compare_layers": insights.COMPARE_LAYERS_SQL,
    }
