"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column
from tagpulse.llm.spans import Tokens, tokenized
from tagpulse.session import ship_with_functions

BITS = 20
BIAS = 1 << BITS


def features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs of neighbours and pairs with one word between them, and their texts."""
    parts = [(tokens.hashes, tokens.text), tokens.runs(1), tokens.runs(2)]
    return (np.concatenate([h for h, _ in parts]) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(
        [t for _, t in parts])


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression: a learning rate per coordinate and exact zeros by ``l1``.

    The bias is the last coordinate, also of those asked for, and free of ``l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.1

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        steps = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        w = np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / steps, 0.0)
        w[-1] = -z[-1] / steps[-1]
        return w

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        square = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + square) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += square


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in order, and their weights: a few thousand numbers."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    @property
    def prior(self) -> float:
        """The score of a text without features."""
        return float(1 / (1 + np.exp(-np.clip(self.bias, -35, 35))))

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic. Null and empty texts get that of a text without features."""
        index, weight, bias = self.index, self.weight, self.bias

        @arrow_column("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << BITS, np.float64)
            table[index] = weight
            sums = np.full(len(texts), bias)
            for tokens in tokenized(texts):
                at, text_of = features(tokens)
                weighted = table[at] != 0
                pairs = np.unique(text_of[weighted] << BITS | at[weighted])
                sums[tokens.first:tokens.first + tokens.texts] += np.bincount(
                    pairs >> BITS, table[pairs & (1 << BITS) - 1], tokens.texts)
            return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
        return toxicity(text)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int, key: str, text: str, label: str, seed: int) -> DataFrame:
    """``text`` and ``label`` of ``max_rows`` labelled rows at most, in the order of a seeded hash of the key.

    The bound holds before the join, so that the keys can be broadcast, and after
    it, as many rows may share a key.
    """
    order = F.xxhash64(F.lit(seed), F.col("key"))
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
                    .where("key is not null and label in (0, 1)").orderBy(order, "label").limit(max_rows))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).where("text is not null")
    return rows.join(F.broadcast(chosen), "key").orderBy(order, "label", F.xxhash64("text")).limit(max_rows).select("text", "label")


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000, max_features: int = 100_000_000, epochs: int = 4, key: str = "doc_id",
          text: str = "text", label: str = "toxic", seed: int = 42) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (toxic) or 0.

    At most ``max_rows`` labelled rows are used, chosen by a seeded hash of the
    key, and one task learns from them in that order, up to the row with which
    they have ``max_features`` features; this bounds its memory however long the
    texts are. Rows with a null key, label or text are left out. Without any row
    every text scores 0.5.
    """
    rows = training_rows(docs, labels, max_rows, key, text, label, seed)
    ship_with_functions()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, held = [], 0
        for batch in batches:
            for tokens in tokenized(batch.column("text")):
                if held >= max_features:
                    break
                at, text_of = features(tokens)
                pairs = np.unique(text_of << BITS | at)
                cuts = np.searchsorted(pairs >> BITS, np.arange(1, tokens.texts))
                found = np.split((pairs & (1 << BITS) - 1).astype(np.int32), cuts)
                held += len(pairs)
                examples += zip(found, batch.column("label").to_pylist()[tokens.first:tokens.first + tokens.texts])
        model = Ftrl()
        for _ in range(epochs):
            for at, y in examples:
                model.learn(np.append(at, BIAS), y)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.record_batch({"at": used, "weight": weights[used]})

    learned = rows.mapInArrow(fit, "at bigint, weight double").toPandas().sort_values("at")
    at, weight = learned["at"].to_numpy(), learned["weight"].to_numpy()
    return ToxicityModel(at[at < BIAS], weight[at < BIAS], float(weight[at == BIAS].sum()))
