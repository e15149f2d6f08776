"""Quality rules as a ledger: measured once, judged by any policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_marked_words")


def repeated_words(found: Column, run: int = 3) -> Column:
    """How many words of the array ``found`` lie in a run of ``run`` words that occurs twice or more in it.

    Runs are sorted by hash next to their places, equal neighbours are repeats,
    and the places they cover are summed: n log n steps for n words.
    """
    def places(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array) - run)
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[F.get(array, i + step) for step in range(run)]).alias("hash"), i.alias("at")))

    def repeats(sorted_runs: Column) -> Column:
        def twin(x: Column, k: Column) -> Column:
            same = [F.coalesce(F.get(sorted_runs, k + step)["hash"] == x["hash"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]
        return F.transform(F.filter(sorted_runs, twin), lambda x: x["at"])

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).alias("sum"), F.lit(-run).alias("last")), lambda so_far, i: F.struct(
            (so_far["sum"] + F.least(F.lit(run), i - so_far["last"])).alias("sum"), i.alias("last")), lambda x: x["sum"])

    # a one-element array binds each step's result to a name, so it is worked out once per text
    bound = F.transform(F.array(found), lambda array: F.when(F.size(array) > run, F.sort_array(places(array))))
    bound = F.transform(bound, lambda runs: F.when(runs.isNotNull(), F.sort_array(repeats(runs))))
    return F.coalesce(F.get(F.transform(bound, covered), F.lit(0)), F.lit(0)).cast("bigint")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that all rules read, from the whole text. Null counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line, ``n_marked_words`` words that end in a
    symbol, an exclamation mark or a bar.
    """
    body = F.coalesce(docs[text], F.lit(""))

    def counts(found: Column) -> Column:
        joined = F.array_join(found, "")
        lines = F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"), F.length(joined).cast("bigint").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
            F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
             .cast("bigint").alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
            F.size(F.filter(found, lambda w: (F.upper(w) == w) & (F.lower(w) != w) & (F.length(w) > 1)))
             .cast("bigint").alias("n_upper_words"),
            F.size(F.filter(found, lambda w: F.substring(w, -1, 1).isin(*"#*$%&|<>!"))).cast("bigint").alias("n_marked_words"))
    measures = F.get(F.transform(F.array(words(docs[text])), counts), F.lit(0))
    row = F.struct(*[docs[c] for c in docs.columns if c not in (*MEASURES, "failures")])
    return docs.select(row.alias("row"), measures.alias("measures")).select("row.*", "measures.*")


@dataclass(frozen=True)
class Rule:
    """A named condition that fails a document; its place in ``RULES`` is its bit."""

    name: str
    fails: str


#: Bits are never reused: a changed rule is appended, so that old ledgers keep their meaning.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_runs", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_or_long_words", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("many_repeated_lines", "n_dup_lines > 3 and 20 * n_dup_lines > n_words"),
    Rule("shouting", "10 * n_upper_words > 3 * n_words"),
    Rule("marked_words", "10 * n_marked_words > 3 * n_words"),
)
#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_runs"),
    "v1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every measure and ``failures``, a bigint with one bit per failed rule of ``RULES``.

    The texts are read once; policies are then applied to the stored bits.
    """
    measured = measure(docs, text)
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row has none of the policy's failures."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of ``policy`` does, from a ledger: documents that fail it, and documents
    that it alone rejects, which would be kept without it."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    patterns = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    named = F.explode(F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit"))
                                for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy]]))
    return (patterns.select("failed", "n", named.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
