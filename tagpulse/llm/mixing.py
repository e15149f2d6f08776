"""Mix sources to target weights by order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import group_key, staged, word_count

#: Documents of this many words count half as much as very long ones when copies are dealt.
HALF_PREFERENCE_WORDS = 16
#: Ranks are summed in this many buckets per source before the bucket with the cut is sorted.
RANK_BUCKETS = 4096
TINY = 1e-9


def fill_to_total(df: DataFrame, group: list[str], cap: str, weight: str, total: str) -> DataFrame:
    """Add ``amount``: shares of ``total`` by ``weight`` within ``group``, none above its ``cap``.

    What a capped row leaves goes to the others by weight until none is above
    its cap. Rows of weight 0 get 0. If the caps sum to less than the total,
    every row gets its cap. One window sorts each group's rows, so a group must
    be a summary (one row per source or per size class), not raw rows.
    """
    by_ratio = Window.partitionBy(*group).orderBy("ratio", weight)
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighted = (df.where((F.col(weight) > 0) & (F.col(cap) > 0))
                  .withColumn("ratio", F.col(cap) / F.col(weight))
                  .withColumn("level", (F.col(total) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
                              / F.sum(weight).over(rest)))
    # capped rows come first; the first row that its level does not fill sets the level of all others
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(Window.partitionBy(*group))
    return (weighted.withColumn("shared", level)
                    .withColumn("amount", F.coalesce(F.least(F.col(cap), F.col("shared") * F.col(weight)), F.col(cap)))
                    .drop("ratio", "level", "shared"))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """One row per source (``source``, ``weight``): sources in code-point order, null
    last, take the given weights in turn."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (docs.select(F.col(source).alias("source")).distinct()
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)))


def _length_class(size: Column) -> Column:
    """Power of two below a document's word count; null for documents without words."""
    return F.when(size > 0, F.floor(F.log2(size.cast("double"))).cast("int"))


def _measured(docs: DataFrame, source: str, key: str, text: str, seed: int, carried: list[Column]) -> DataFrame:
    return (docs.select(*carried, group_key(docs[source]).alias("stratum"), word_count(docs[text]).alias("size"),
                        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("draw"))
                .withColumn("length_class", _length_class(F.col("size"))))


def _ranked(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add certain whole copies (``whole``), what is left to chance (``left``) and the
    Pareto rank: the row's random odds over the odds of its inclusion."""
    uniform = (F.shiftrightunsigned("draw", 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    expected = F.coalesce(F.element_at("copies_by_class", F.col("length_class")), F.lit(0.0))
    return (measured.join(plan, "stratum", "left")
            .withColumn("whole", F.floor(expected + TINY))
            .withColumn("left", F.greatest(expected - F.col("whole"), F.lit(0.0)))
            .withColumn("rank", F.when(F.col("left") > TINY,
                                       uniform / (1 - uniform) * (1 - F.col("left")) / F.col("left")))
            .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS)))


def _before_cut() -> Column:
    at = F.struct("rank", "draw")
    return (F.col("bucket") < F.col("cut_bucket")) | ((F.col("bucket") == F.col("cut_bucket"))
                                                     & F.coalesce(at <= F.col("cut_at"), F.lit(False)))


def _plan(measured: DataFrame, weights: DataFrame, share: float, max_copies: int) -> DataFrame:
    """One row per source: its size and target, expected copies by length, and where its sample is cut."""
    by_class = staged(measured.groupBy("stratum", "length_class").agg(F.sum("size").cast("double").alias("words")),
                      "mix-lengths")
    sources = (by_class.groupBy("stratum").agg(F.sum("words").alias("source_words"))
               .join(weights.select(group_key(F.col("source")).alias("stratum"), "weight"), "stratum")
               .withColumn("cap", F.col("source_words") * max_copies)
               .withColumn("total", F.sum("source_words").over(Window.partitionBy()) * share))
    targets = fill_to_total(sources, [], "cap", "weight", "total").select(
        "stratum", "source_words", F.col("amount").alias("target"))

    middle = F.pow(F.lit(2.0), F.col("length_class") + 0.5)
    lengths = (by_class.join(targets, "stratum")
               .withColumn("cap", F.col("words") * max_copies)
               .withColumn("preference", F.col("words") * middle / (middle + HALF_PREFERENCE_WORDS)))
    copies = fill_to_total(lengths, ["stratum"], "cap", "preference", "target").withColumn(
        "copies", F.col("amount") / F.col("words"))
    by_source = staged(
        copies.groupBy("stratum").agg(
            F.first("source_words").alias("source_words"), F.first("target").alias("target"),
            F.sum(F.col("words") * (F.col("copies") - F.floor(F.col("copies") + TINY))).alias("sampled_words"),
            F.map_from_entries(F.collect_list(F.struct("length_class", "copies"))).alias("copies_by_class")),
        "mix-sources")

    ranked = _ranked(measured, by_source).where("rank is not null")
    upto = Window.partitionBy("stratum").orderBy("bucket")
    cut = (ranked.groupBy("stratum", "bucket").agg(F.sum("size").alias("words"), F.first("sampled_words").alias("aim"))
                 .withColumn("after", F.sum("words").over(upto))
                 .where(F.col("after") >= F.col("aim") - 0.5)
                 .groupBy("stratum").agg(F.min_by(F.struct("bucket", (F.col("after") - F.col("words")).alias("before")),
                                                  "bucket").alias("cut"))
                 .select("stratum", F.col("cut.bucket").alias("cut_bucket"), F.col("cut.before").alias("before")))
    running = Window.partitionBy("stratum").orderBy("rank", "draw")
    last = (ranked.join(cut, "stratum").where("bucket = cut_bucket")
                  .withColumn("words", F.col("before") + F.sum("size").over(running))
                  .where(F.col("words") <= F.col("sampled_words") + 0.5)
                  .groupBy("stratum").agg(F.max(F.struct("rank", "draw")).alias("cut_at"), F.max("words").alias("reached")))
    cuts = staged(cut.join(last, "stratum", "left").select(
        "stratum", "cut_bucket", "cut_at", F.coalesce("reached", "before").alias("reached")), "mix-cuts")
    # the gap that whole documents leave is closed by the one unselected document that fits it best
    missing = F.abs(F.col("sampled_words") - F.col("reached") - F.col("size"))
    closing = (ranked.join(cuts, "stratum").where(~_before_cut())
                     .where(missing < F.col("sampled_words") - F.col("reached"))
                     .groupBy("stratum").agg(F.min_by("draw", F.struct(missing, "rank", "draw")).alias("closing_draw")))
    return staged(by_source.drop("sampled_words").join(cuts.drop("reached"), "stratum", "left")
                           .join(closing, "stratum", "left"), "mix-plan")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_copies: int = 3, source: str = "source",
        key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """Decide how often the mixture takes each document, by Pareto order sampling.

    ``weights`` has one row per source (``source``, ``weight``). Together the
    sources get ``share`` of all words, dealt by weight; no source gets more
    than ``max_copies`` times its words, and what it can't use goes to the
    others. Within a source, documents expect copies in proportion to a
    preference that rises with length, again up to ``max_copies``. Whole
    expected copies are certain. The rest is an inclusion probability: each
    document is ranked by the odds of a seeded uniform number over the odds of
    its inclusion, and the lowest ranks are taken until the source's words are
    reached. The order depends only on seed, key and text, so reruns agree.

    Full rows are never shuffled or sorted: the cut of each source is found on
    word counts per rank bucket, then inside one bucket, and kept as one row per
    source.

    Adds ``mix`` (``size``, ``source_size``, ``target`` in words, and
    ``copies``) and replaces a column of that name. Documents without words
    get no copies. Null is a source like others. Rows equal in key and text
    share one decision. An empty table gives an empty table.
    """
    counted = staged(_measured(docs, source, key, text, seed, []), "mix-sizes")
    plan = _plan(counted, weights, share, max_copies)
    row = F.struct(*[docs[c] for c in docs.columns if c != "mix"]).alias("row")
    chosen = F.coalesce(_before_cut() | (F.col("draw") == F.col("closing_draw")), F.lit(False))
    copies = F.col("whole") + F.when(F.col("rank").isNotNull() & chosen, 1).otherwise(0)
    return _ranked(_measured(docs, source, key, text, seed, [row]), plan).select("row.*", F.struct(
        "size", F.coalesce(F.col("source_words").cast("bigint"), F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies.cast("int").alias("copies")).alias("mix"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every row of ``mix``'s result as often as it is taken."""
    kept = mixed.where("mix.copies > 0")
    return kept.select(*[kept[c] for c in kept.columns if c != "mix"],
                       F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("mix")).drop("mix")
