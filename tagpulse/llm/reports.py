"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (centroids, decontaminate, html_text, language, mixing, quality, quality_model, sharding, simhash, toxicity,
                          url_filter, warc)
from tagpulse.llm.common import staged
from tagpulse.session import run_folder
from tagpulse.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
)


def _fold(key: str, folds: int):
    """Which of ``folds`` parts a key falls into, by a checksum of its digits."""
    return F.crc32(F.col(key).cast("string")) % folds


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; row counts of shards differ by one at most."""
    docs = read_table(spark, tables_dir, "documents")
    placed = sharding.interleave(docs.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32")), SHARDS, text="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", html_text.extracted(pages.html).alias("text"))
                 .withColumn("n_chars", F.length("text").cast("bigint")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(docs.text).alias("score"))
                .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and item, with the share found."""
    docs = decontaminate.with_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.coverage")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first.key").alias("component_id"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures and failed rules of every document, and whether the current policy keeps it."""
    rows = quality.ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return (rows.withColumn("base_failed", ~quality.passes("base"))
                .withColumn("kept", quality.passes("base") & quality.passes("v1")))


def rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule of the current quality policy rejects, and what would be kept without it."""
    ledger = quality.ledger(read_table(spark, tables_dir, "documents").select("text"))
    return quality.ablations(ledger.select("failures"), "v1")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by model."""
    judged = url_filter.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by dictionaries made from three quarters of the labelled texts."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict(docs.text).alias("found"))
                .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every page after its archive was written and read back."""
    folder = run_folder(spark, "archives")
    archive = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    measured = staged(docs.select("doc_id", quality_model.statistics(docs.text).alias("stats")), "document-statistics")
    model = quality_model.train(measured, read_table(spark, tables_dir, "labels").where(~held_out))
    return (measured.select("doc_id", held_out.alias("held_out"), model.score(F.col("stats")).alias("score"))
                    .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight each cluster is."""
    return centroids.cluster(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
