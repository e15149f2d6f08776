"""Coin reports: the watchlist, market records and token contract addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.chains import CHAIN_NAMES, CHAIN_PLATFORMS, chain_name
from tagpulse.functions.keys import address_key, ticker_key
from tagpulse.operators import coins
from tagpulse.session import run_folder
from tagpulse.sources.coin_files import read_coin_list, write_coin_list
from tagpulse.sources.tables import read_table

PLATFORM = "binance-smart-chain"
NATIVE_COIN = "binancecoin"
WATCH_TOP_N = 100


def _markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coin_markets")


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coin_catalogue")


def coin_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all catalogue coins."""
    return _catalogue(spark, tables_dir).select("id")


COIN_IDS_SQL = "SELECT id FROM coin_catalogue"


def coin_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per coin and platform with the address as stored."""
    return coins.platform_addresses(_catalogue(spark, tables_dir))


COIN_PLATFORMS_SQL = """
SELECT id, unnest(map_keys(platforms)) AS platform, unnest(map_values(platforms)) AS address
FROM coin_catalogue
"""


def resolve_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract address on BNB Smart Chain -> owning coin."""
    return coins.resolve_addresses(spark, _catalogue(spark, tables_dir), PLATFORM, NATIVE_COIN)


RESOLVE_ADDRESSES_SQL = f"""
SELECT address, max(id) AS coin_id FROM (
  SELECT id, lower(trim(platforms['{PLATFORM}'])) AS address FROM coin_catalogue)
WHERE address IS NOT NULL AND address <> '' AND address <> '0x' GROUP BY address
UNION ALL SELECT '0x', '{NATIVE_COIN}'
"""


def token_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price of each contract address; ``0x`` is the native coin."""
    return (coins.token_quotes(spark, _catalogue(spark, tables_dir), _markets(spark, tables_dir),
                               PLATFORM, NATIVE_COIN)
            .select("address", "coin_id", "price"))


def token_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, market cap and 24-hour volume of each contract address."""
    return coins.token_quotes(spark, _catalogue(spark, tables_dir), _markets(spark, tables_dir),
                              PLATFORM, NATIVE_COIN)


_QUOTES = f"""
WITH r AS ({RESOLVE_ADDRESSES_SQL}),
q AS (SELECT DISTINCT lower(trim(a)) AS address FROM
        (SELECT unnest(map_values(platforms)) AS a FROM coin_catalogue)
      WHERE lower(trim(a)) <> '' UNION SELECT '0x')
SELECT q.address, r.coin_id, m.current_price AS price, m.market_cap, m.total_volume AS volume_24h
FROM q LEFT JOIN r ON r.address = q.address LEFT JOIN coin_markets m ON m.id = r.coin_id
"""
TOKEN_INFO_SQL = _QUOTES
TOKEN_PRICES_SQL = f"SELECT address, coin_id, price FROM ({_QUOTES})"


def coins_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All coins numbered by market-cap rank, nulls last, ties by id."""
    return coins.coins_by_rank(_markets(spark, tables_dir))


COINS_BY_RANK_SQL = """
SELECT row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, id)::INTEGER AS position,
       id AS coin_id, symbol AS ticker, name, market_cap_rank FROM coin_markets
"""


def shared_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers held by more than one coin."""
    return coins.shared_tickers(_markets(spark, tables_dir))


SHARED_TICKERS_SQL = """
SELECT lower(trim(symbol)) AS ticker, count(DISTINCT id)::BIGINT AS coin_count,
       list_sort(list_distinct(list(id))) AS coin_ids
FROM coin_markets GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def fresh_watchlist(markets: DataFrame, n: int = WATCH_TOP_N) -> DataFrame:
    return coins.by_rank(coins.top_coins(markets, n))


def build_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler job: write the top coins by market-cap rank as the ranked coin
    list (CSV with a header) and return the list as read back."""
    ranked = fresh_watchlist(_markets(spark, tables_dir))
    target = run_folder(spark, "watchlist")
    write_coin_list(ranked, target)
    return read_coin_list(spark, target, header=True)


BUILD_WATCHLIST_SQL = f"""
SELECT id AS coin_id, symbol AS ticker, name, market_cap_rank FROM coin_markets
WHERE market_cap_rank IS NOT NULL AND market_cap_rank <= {WATCH_TOP_N} ORDER BY market_cap_rank, id
"""


def read_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist with each coin's watched tag."""
    return read_table(spark, tables_dir, "watchlist").withColumn("watched_tag", ticker_key("ticker"))


READ_WATCHLIST_SQL = "SELECT *, lower(trim(ticker)) AS watched_tag FROM watchlist"


def watchlist_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins a fresh crawl would add, remove or re-rank in the watchlist."""
    new = coins.top_coins(_markets(spark, tables_dir), WATCH_TOP_N)
    return coins.watchlist_changes(read_table(spark, tables_dir, "watchlist"), new)


WATCHLIST_CHANGES_SQL = f"""
WITH n AS ({BUILD_WATCHLIST_SQL})
SELECT coalesce(o.coin_id, n.coin_id) AS coin_id,
       CASE WHEN o.coin_id IS NULL THEN 'added' WHEN n.coin_id IS NULL THEN 'removed'
            ELSE 'rank_changed' END AS change,
       o.market_cap_rank AS old_rank, n.market_cap_rank AS new_rank
FROM watchlist o FULL OUTER JOIN n ON o.coin_id = n.coin_id
WHERE o.coin_id IS NULL OR n.coin_id IS NULL OR o.market_cap_rank IS DISTINCT FROM n.market_cap_rank
"""


def markets_for_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market records of the watched coins."""
    return (coins.markets_for_coins(_markets(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))
            .select("id", "symbol", "name", "current_price", "market_cap", "market_cap_rank",
                    "total_volume", "last_updated"))


MARKETS_FOR_COINS_SQL = """
SELECT id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, last_updated
FROM coin_markets WHERE id IN (SELECT coin_id FROM watchlist)
"""


def chain_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known chains with their catalogue platform and how many coins have a
    contract address there (0 when the catalogue has none)."""
    platforms = F.create_map(*[F.lit(x) for kv in CHAIN_PLATFORMS.items() for x in kv])
    chains = (spark.range(1).select(F.explode(F.array(*[F.lit(cid) for cid in CHAIN_NAMES])).alias("chain_id"))
                   .withColumn("chain_name", chain_name("chain_id"))
                   .withColumn("platform", F.element_at(platforms, F.col("chain_name"))))
    listed = (coins.platform_addresses(_catalogue(spark, tables_dir))
              .where(address_key("address") != "")
              .groupBy("platform").agg(F.count_distinct("id").alias("coins")))
    return (chains.join(listed, "platform", "left")
                  .select("chain_id", "chain_name", "platform",
                          F.coalesce("coins", F.lit(0)).cast("bigint").alias("coins")))


_CHAIN_ROWS = ", ".join(f"('{cid}', '{name}', '{CHAIN_PLATFORMS[name]}')" for cid, name in CHAIN_NAMES.items())
CHAIN_NAMES_SQL = f"""
WITH c(chain_id, chain_name, platform) AS (VALUES {_CHAIN_ROWS}),
l AS (SELECT platform, count(DISTINCT id)::BIGINT AS coins
      FROM (SELECT id, unnest(map_keys(platforms)) AS platform, unnest(map_values(platforms)) AS address
            FROM coin_catalogue)
      WHERE lower(trim(address)) <> '' GROUP BY platform)
SELECT c.chain_id, c.chain_name, c.platform, coalesce(l.coins, 0)::BIGINT AS coins
FROM c LEFT JOIN l ON l.platform = c.platform
"""
