"""The quality model: statistics, calibration and held-out accuracy on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm import quality_model
from tagpulse.llm.quality_model import STATISTICS, isotonic, statistics


def test_statistics_of_odd_texts(spark, clashing):
    rows = {r.doc_id: dict(zip(STATISTICS, r.stats)) for r in clashing.where("doc_id is not null").select("doc_id", statistics(F.col("text")).alias("stats")).collect()}
    assert rows[2] == rows[3] and rows[2]["log_words"] == 0 and all(np.isfinite(list(rows[2].values())))
    assert rows[5]["distinct_words"] == 1 / 30_000 and abs(rows[5]["space"] - 0.2) < 1e-9
    assert rows[1]["distinct_triples"] == 1 and rows[1]["log_words"] == np.log1p(6)


def test_statistics_do_not_depend_on_neighbours_or_chunks(spark, monkeypatch):
    texts = ["He said: STOP!! now $5", "x" * 700 + "! y", "", "a b a b a b"] * 3
    whole = [tuple(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(statistics(F.col("text"))).collect()]
    assert whole[:4] == whole[4:8] == whole[8:]
    assert whole[0][STATISTICS.index("marked_words")] == 1 / 5
    monkeypatch.setattr(quality_model, "CHUNK", 7)
    counts = [quality_model._byte_counts(memoryview(t.encode())) for t in texts[:2]]
    monkeypatch.undo()
    assert all((quality_model._byte_counts(memoryview(t.encode())) == c).all() for t, c in zip(texts, counts))


def test_isotonic_is_the_closest_rising_function():
    places, levels = isotonic(np.arange(5.0), np.array([0, 3, 1, 4, 4]), np.array([4, 4, 4, 4, 4]))
    assert places.tolist() == [0, 1.5, 3.5] and levels.tolist() == [0, 0.5, 1]


def test_held_out_accuracy_nulls_and_no_labels(spark, documents):
    draw = random.Random(5)
    good = [" ".join(draw.choice(["sun", "rain", "walk", "home", "bird", "tree"]) + draw.choice(["", "", ","]) for _ in range(60)) + "." for _ in range(150)]
    bad = [" ".join(draw.choice(["WIN", "BUY", "NOW"]) + draw.choice(["!!", "$$"]) for _ in range(60)) for _ in range(60)]
    docs = documents([(i, text, "en", "a") for i, text in enumerate(good + bad)] + [(900, None, None, None), (None, "x", None, None)])
    measured = docs.select("doc_id", statistics(docs.text).alias("stats"))
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 210, 2)] + [(None, 1), (1, None), (3, 7)], "doc_id bigint, quality int")
    model = quality_model.train(measured, labels)
    scores = {r.doc_id: r.score for r in measured.select("doc_id", model.score(F.col("stats")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 212
    assert sum((scores[i] >= 0.5) == (i < 150) for i in range(1, 210, 2)) >= 103
    nothing = quality_model.train(measured, labels.where(F.lit(False)))
    assert {r[0] for r in measured.select(nothing.score(F.col("stats"))).collect()} == {0.5}
    assert measured.where(F.lit(False)).select(model.score(F.col("stats"))).collect() == []
