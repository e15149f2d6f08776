"""Helpers shared by the corpus operators: words, row keys and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.session import run_folder, ship_with_functions

BLANKS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of ``text``: runs without ASCII white space. Null gives an empty array."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)), " ")
    return F.array_remove(split, "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has; 0 for null."""
    return F.size(words(text)).cast("bigint")


def arrow_column(kind: str):
    """Decorator for a function of Arrow arrays that executors run without having this package installed."""
    ship_with_functions()
    return F.arrow_udf(kind)


def group_key(column: Column) -> Column:
    """A never-null text key that keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit("null"))


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the written table.

    This cuts the lineage a lost executor would replay, and gives the optimizer
    the table's true size, by which it chooses between join strategies.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def looked_up(rows: DataFrame, values: DataFrame, key: str, spread_by: str, tasks: int = 64) -> DataFrame:
    """``rows`` joined with ``values`` on ``key``, which is unique in ``values``.

    One key may hold most of ``rows``: its rows are dealt to ``tasks`` parts by
    a hash of ``spread_by``, and its value is copied to the parts that it has.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(tasks)))
    copies = dealt.select(key, "_part").distinct().join(values, key)
    return dealt.join(copies, [key, "_part"]).drop("_part")
