"""URL verdicts: listed rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import staged

FEATURES = ("url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "host_hyphens", "host_entropy",
            "parameters", "suffix_blocked", "domain_blocked")


@dataclass(frozen=True)
class UrlRule:
    """``prefix`` is a host, with all its subdomains, and the start of a path: ``example.com/en/``."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, start = self.prefix.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null urls and those without ``://``."""
    rest = F.expr("case when instr(_url, '://') > 0 then substr(_url, instr(_url, '://') + 3) else '' end")
    host = F.regexp_extract("_rest", "^[^/?#]*", 0)
    return (pages.withColumn("_url", F.coalesce(pages[url], F.lit(""))).withColumn("_rest", rest)
                 .withColumn("path", F.regexp_extract(F.expr("substr(_rest, length(regexp_extract(_rest, '^[^/?#]*', 0)) + 1)"),
                                                      "^[^?#]*", 0))
                 .withColumn("host", F.translate(host, string.ascii_uppercase, string.ascii_lowercase)).drop("_rest", "_url"))


def _first_fitting(rules: Sequence[UrlRule]) -> Column:
    ordered = sorted(rules, key=lambda rule: -len(rule.prefix))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ordered):
        found = F.when(rule.fits(F.col("host"), F.col("path")),
                       F.struct(F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(rows: DataFrame, url: str) -> DataFrame:
    text = F.coalesce(F.col(url), F.lit(""))
    letters = F.array_remove(F.split("host", ""), "")
    size = F.greatest(F.length("host"), F.lit(1))

    def share(letter: Column) -> Column:
        return (F.length("host") - F.length(F.replace(F.col("host"), letter, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, x: total - share(x) * F.log2(share(x)))
    labels = F.split("host", r"\.")
    return (rows.withColumn("suffix", F.element_at(labels, -1))
                .withColumn("domain", F.substring_index("host", ".", -2))
                .withColumn("url_length", F.length(text)).withColumn("host_length", F.length("host"))
                .withColumn("host_labels", F.size(labels))
                .withColumn("path_depth", F.length("path") - F.length(F.translate("path", "/", "")))
                .withColumn("digit_ratio", 1 - F.length(F.translate(text, string.digits, "")) / F.greatest(F.length(text), F.lit(1)))
                .withColumn("host_hyphens", F.length("host") - F.length(F.translate("host", "-", "")))
                .withColumn("host_entropy", F.coalesce(entropy, F.lit(0.0)))
                .withColumn("parameters", F.when(F.contains(text, F.lit("?")), 1 + F.length(text) - F.length(F.translate(text, "&", "")))
                            .otherwise(0)))


def _rate(blocked: Column, urls: Column) -> Column:
    """Share of blocked urls, drawn towards one half where urls are few."""
    return (blocked + 1) / (urls + 2)


def _block_rate(labelled: DataFrame, by: str) -> DataFrame:
    """Share of blocked urls per ``by``."""
    return staged(labelled.groupBy(by).agg(_rate(F.sum("label"), F.count(F.lit(1))).alias(f"{by}_blocked")), "url-rates")


def _with_rates_of_others(labelled: DataFrame, folds: int = 5) -> DataFrame:
    """The examples with block rates from other folds than their own.

    A url's own label must not show in its features, or the trees would trust
    the rates of rare domains as much as those of frequent ones.
    """
    rows = labelled.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(folds)))
    for by in ("suffix", "domain"):
        every, same = Window.partitionBy(by), Window.partitionBy(by, "fold")
        rows = rows.withColumn(f"{by}_blocked", _rate(F.sum("label").over(every) - F.sum("label").over(same),
                                                      F.count(F.lit(1)).over(every) - F.count(F.lit(1)).over(same)))
    return rows


def judge(pages: DataFrame, rules: Sequence[UrlRule], max_rows: int = 50_000, trees: int = 10, depth: int = 4,
          url: str = "url", seed: int = 42) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` allow or block.

    Urls that a rule fits are the labelled examples. Boosted trees learn from
    ``max_rows`` of them at most, chosen by a seeded hash, on lengths, depth,
    digits, entropy, parameters and how often other urls of the same suffix and
    domain are blocked, and judge the rest. If the rules give one verdict only,
    the rest gets it too; without any labelled url the rest is allowed. Null
    urls are judged like empty ones. Columns with the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    row = F.struct(*[pages[c] for c in pages.columns if c not in added]).alias("row")
    rows = with_url_parts(pages.select(row, pages[url].alias("url"))).withColumn("found", _first_fitting(rules))
    labelled = staged(
        _lexical(rows.where("found is not null").orderBy(F.xxhash64(F.lit(seed), F.col("url")), "url").limit(max_rows)
                     .select("url", "host", "path", (F.col("found.verdict") == "block").cast("double").alias("label")), "url"),
        "labelled-urls")
    verdicts = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(verdicts) < 2:
        rest = F.lit("block" if verdicts == [1.0] else "allow")
        judged = rows
    else:
        rates = [_block_rate(labelled, by) for by in ("suffix", "domain")]
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def vectors(df: DataFrame) -> DataFrame:
            for by, rate in zip(("suffix", "domain"), rates):
                df = df.join(rate, by, "left").fillna(0.5, [f"{by}_blocked"])
            return assembler.transform(df)
        examples = assembler.transform(_with_rates_of_others(labelled)).select("features", "label")
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(examples)
        judged = model.transform(vectors(_lexical(rows, "url")))
        rest = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce(F.col("found.verdict"), rest).alias("verdict"))
