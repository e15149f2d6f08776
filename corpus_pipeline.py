"""From raw documents to training shards.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes every result as Parquet below ``spark.checkpoint.dir``
and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontaminate, mixing, sharding, simhash, toxicity
from tagpulse.llm.common import staged
from tagpulse.llm.reports import SHARDS, SOURCE_WEIGHTS
from tagpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model, trained on all labelled documents, finds toxic.

    Documents without anything that the model has a weight for stay, so all do if it has learned nothing.
    """
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    score = model.score(docs.text)
    return docs.where((score < 0.5) | (F.abs(score - model.prior) < 1e-12))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.clean(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources have their target weights."""
    return mixing.repeat_rows(mixing.mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS)))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and slot of every row; every shard holds the mixture."""
    return sharding.interleave(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take table ``documents`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
