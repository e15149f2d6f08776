"""The ranked coin list as CSV: ``coin_id,ticker,name,market_cap_rank``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.schemas import COIN_LIST

#: Values come back as they were written: padded, quoted or with line breaks. An empty value is quoted, null is not.
EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
NOTHING = "\0"  # no field is read as null because of its text


def read_coin_list(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a coin list; files written by hand may lack the header line."""
    return spark.read.options(**EXACT, multiLine=True, emptyValue="", nullValue=NOTHING).csv(path, schema=COIN_LIST, header=header)


def write_coin_list(coins: DataFrame, path: str) -> None:
    """Write an ordered coin list as one CSV file with a header line.

    The list is a threshold on market-cap rank, so its size is bounded by the
    rank cut plus ties; one file keeps its order for readers of the file.
    """
    coins.coalesce(1).write.mode("errorifexists").options(**EXACT).csv(path, header=True)
