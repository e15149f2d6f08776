"""Coins: the ranked watchlist, market records and token contract addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.keys import address_key, ticker_key

NATIVE_ADDRESS = "0x"


def top_coins(markets: DataFrame, n: int = 100) -> DataFrame:
    """Coins with a known rank of at most ``n``; ties at ``n`` are all kept."""
    return (markets.where(F.col("market_cap_rank").isNotNull() & (F.col("market_cap_rank") <= n))
                   .select(F.col("id").alias("coin_id"), F.col("symbol").alias("ticker"),
                           "name", "market_cap_rank"))


def by_rank(coins: DataFrame) -> DataFrame:
    """Coin list order: rank ascending, then coin id."""
    return coins.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc())


def coins_by_rank(markets: DataFrame) -> DataFrame:
    """Every coin numbered by rank (nulls last), ties by id."""
    coins = markets.select(F.col("id").alias("coin_id"), F.col("symbol").alias("ticker"),
                           "name", "market_cap_rank")
    # The market table holds one record per listed coin (a fixed-size
    # dimension), so one ordered window over it is cheap.
    w = Window.orderBy(F.col("market_cap_rank").asc_nulls_last(), F.col("coin_id").asc())
    return coins.select(F.row_number().over(w).cast("int").alias("position"),
                        "coin_id", "ticker", "name", "market_cap_rank")


def shared_tickers(markets: DataFrame) -> DataFrame:
    """Tickers held by two or more coins, with those coins."""
    return (markets.groupBy(ticker_key("symbol").alias("ticker"))
                   .agg(F.count_distinct("id").alias("coin_count"),
                        F.sort_array(F.collect_set("id")).alias("coin_ids"))
                   .where(F.col("coin_count") >= 2))


def watchlist_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Coins added, removed or re-ranked between two coin lists."""
    o = old.select("coin_id", F.col("market_cap_rank").alias("old_rank"), F.lit(True).alias("_old"))
    n = new.select("coin_id", F.col("market_cap_rank").alias("new_rank"), F.lit(True).alias("_new"))
    both = o.join(n, "coin_id", "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
               .when(F.col("_new").isNull(), F.lit("removed"))
               .when(~F.col("old_rank").eqNullSafe(F.col("new_rank")), F.lit("rank_changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
                .select("coin_id", "change", "old_rank", "new_rank"))


def platform_addresses(catalogue: DataFrame) -> DataFrame:
    """One row per (coin, platform) with the address exactly as stored."""
    return catalogue.select("id", F.explode("platforms").alias("platform", "address"))


def resolve_addresses(spark: SparkSession, catalogue: DataFrame, platform: str,
                      native_coin: str) -> DataFrame:
    """Address on ``platform`` -> owning coin.

    Addresses are compared trimmed and lower-cased; empty ones are skipped.
    When two coins claim an address the greatest id wins. The bare address
    ``0x`` always names the platform's native coin.
    """
    claims = (catalogue.select("id", address_key(F.try_element_at("platforms", F.lit(platform))).alias("address"))
                       .where(F.col("address").isNotNull() & (F.col("address") != "")
                              & (F.col("address") != NATIVE_ADDRESS)))
    owners = claims.groupBy("address").agg(F.max("id").alias("coin_id"))
    native = spark.range(1).select(F.lit(NATIVE_ADDRESS).alias("address"), F.lit(native_coin).alias("coin_id"))
    return owners.unionByName(native)


def queried_addresses(spark: SparkSession, catalogue: DataFrame) -> DataFrame:
    """Every distinct non-empty address on any platform, plus ``0x``."""
    stored = (catalogue.select(F.explode(F.map_values("platforms")).alias("raw"))
                       .select(address_key("raw").alias("address"))
                       .where(F.col("address").isNotNull() & (F.col("address") != "")))
    return stored.unionByName(spark.range(1).select(F.lit(NATIVE_ADDRESS).alias("address"))).distinct()


def token_quotes(spark: SparkSession, catalogue: DataFrame, markets: DataFrame, platform: str,
                 native_coin: str) -> DataFrame:
    """Each queried address with its coin and that coin's market values.

    Unknown addresses and coins without a market record give nulls.
    """
    owners = resolve_addresses(spark, catalogue, platform, native_coin)
    quotes = markets.select(F.col("id").alias("coin_id"), F.col("current_price").alias("price"),
                            "market_cap", F.col("total_volume").alias("volume_24h"))
    return (queried_addresses(spark, catalogue)
            .join(owners, "address", "left")
            .join(quotes, "coin_id", "left")
            .select("address", "coin_id", "price", "market_cap", "volume_24h"))


def markets_for_coins(markets: DataFrame, coin_list: DataFrame) -> DataFrame:
    """Market records of the coins in a coin list, each once."""
    ids = coin_list.select(F.col("coin_id").alias("id"))
    return markets.join(ids, "id", "left_semi")


def with_market(totals: DataFrame, watchlist: DataFrame, markets: DataFrame) -> DataFrame:
    """Tag totals next to each coin holding the tag as ticker and its market record."""
    coins = watchlist.select(ticker_key("ticker").alias("hashtag"), "coin_id")
    market = markets.select(F.col("id").alias("coin_id"), "market_cap_rank", "current_price")
    return (totals.join(coins, "hashtag")
                  .join(market, "coin_id", "left")
                  .select("hashtag", "coin_id", "total_tweets", "total_likes",
                          "market_cap_rank", "current_price"))
