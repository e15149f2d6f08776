"""Quality scores from document statistics: kernel ridge regression on random Fourier features, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column
from tagpulse.llm.spans import tokenized
from tagpulse.session import ship_with_functions

#: Byte classes whose share of a text is a statistic.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r\x0b\x0c", "line": b"\n",
           "stop": b".,;:?'\"()-", "mark": b"!", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "foreign": bytes(range(128, 256))}
STATISTICS = (*CLASSES, "log_bytes", "log_words", "word_bytes", "marked_words", "distinct_words", "distinct_triples")
CHUNK = 1 << 20
FOLDS = 4
#: Scores are counted in steps of this size before calibration, so their number has a bound.
STEP = 1e-3


def _byte_counts(text: memoryview) -> np.ndarray:
    """Bytes per value, and in the last place how many marks and symbols end a word."""
    ends, after = np.zeros((2, 256), bool)
    ends[list(CLASSES["mark"] + CLASSES["symbol"])] = after[list(CLASSES["space"] + CLASSES["line"])] = True
    counts = np.zeros(257)
    for at in range(0, len(text), CHUNK):
        data = np.frombuffer(text[at:at + CHUNK + 1], np.uint8)
        counts[:256] += np.bincount(data[:CHUNK], minlength=256)
        counts[256] += (ends[data[:-1]] & after[data[1:]]).sum()
    return counts


def _distinct_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every text, and the shares of distinct ones among its words and runs of three words."""
    words, shares = np.zeros(len(texts)), np.ones((2, len(texts)))
    for tokens in tokenized(texts):
        part = slice(tokens.first, tokens.first + tokens.texts)
        words[part] = np.bincount(tokens.text, minlength=tokens.texts)
        for share, (hashes, text) in zip(shares, [(tokens.hashes, tokens.text), tokens.runs(1, 2)]):
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            fresh = np.ones(len(text), bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            found = np.bincount(text, minlength=tokens.texts)
            share[part] = np.where(found, np.bincount(text, fresh, tokens.texts) / np.maximum(found, 1), 1.0)
    return words, *shares


def statistics(text: Column) -> Column:
    """The ``STATISTICS`` of the whole text as an array. Null counts as empty."""
    @arrow_column("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        counts = np.array([_byte_counts(memoryview(t.as_buffer())) if t.is_valid else np.zeros(257) for t in texts]).reshape(-1, 257)
        size = counts[:, :256].sum(axis=1)
        words, distinct_words, distinct_triples = _distinct_shares(texts)
        some_words = np.maximum(words, 1)
        found = [counts[:, list(members)].sum(axis=1) / np.maximum(size, 1) for members in CLASSES.values()]
        found += [np.log1p(size), np.log1p(words), size / some_words, counts[:, 256] / some_words, distinct_words, distinct_triples]
        ends = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(ends, np.stack(found, axis=1).ravel())
    return measured(text)


@dataclass(frozen=True)
class Kernel:
    """Random Fourier features whose products approximate a Gaussian kernel of standardized statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    features: int = 256
    width: float = 4.0
    seed: int = 42

    def map(self, stats: pa.Array) -> np.ndarray:
        """A row of features and a constant for each row of ``stats``."""
        values = stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.mean))
        standard = np.clip((values - self.mean) / self.deviation, -8, 8)
        draw = np.random.default_rng(self.seed)
        directions = draw.normal(0, 1 / self.width, (len(self.mean), self.features))
        waves = np.sqrt(2 / self.features) * np.cos(standard @ directions + draw.uniform(0, 2 * np.pi, self.features))
        return np.hstack([waves, np.ones((len(waves), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the points between which calibrated scores are interpolated."""

    kernel: Kernel
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, stats: Column) -> Column:
        """Probability of good quality for texts with these ``statistics``."""
        @arrow_column("double")
        def quality(stats: pa.Array) -> pa.Array:
            return pa.array(np.interp(self.kernel.map(stats) @ self.weights, self.raw, self.calibrated))
        return quality(stats)


def isotonic(raw: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the shares ``good / count`` at the ascending places ``raw``.

    Returns the mean place and the level of each step.
    """
    steps: list[list[float]] = []
    for place, ones, n in zip(raw, good, count):
        steps.append([place * n, ones, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    places, ones, n = np.array(steps).T
    return places / n, ones / n


def _normal_equations(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Per fold, the products of all features with each other and with the label, summed over its rows.

    Each task sums its own rows; the sums are then added up in as many tasks as
    there are folds, so their memory depends on the number of features only.
    """
    ship_with_functions()
    size = kernel.features + 1
    shape = (size, size + 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, *shape))
        for batch in batches:
            waves, fold = kernel.map(batch.column("stats")), batch.column("fold").to_numpy()
            both = np.hstack([waves, batch.column("label").to_numpy()[:, None]])
            for i in range(FOLDS):
                sums[i] += waves[fold == i].T @ both[fold == i]
        yield pa.record_batch({"fold": np.arange(FOLDS, dtype=np.int32), "sums": pa.array([s.tobytes() for s in sums], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in zip(batch.column("fold").to_pylist(), batch.column("sums")):
                sums[fold] = sums.get(fold, 0) + np.frombuffer(part.as_buffer(), np.float64)
        yield pa.record_batch({"fold": pa.array(list(sums), pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    kind = "fold int, sums binary"
    total = np.zeros((FOLDS, *shape))
    for row in rows.mapInArrow(products, kind).repartition(FOLDS, "fold").mapInArrow(added, kind).collect():
        total[row["fold"]] += np.frombuffer(row["sums"], np.float64).reshape(shape)
    return total


def train(measured: DataFrame, labels: DataFrame, ridge: float = 1e-3, key: str = "doc_id", stats: str = "stats",
          label: str = "quality") -> QualityModel:
    """Learn from all rows of ``measured`` that ``labels`` marks 1 (good) or 0.

    ``measured`` holds the ``statistics`` of texts. The regression is solved
    once for all rows, and once without each of four folds; scores of rows that
    a solution has not seen then show how often a score means a good text. So
    calibration needs no rows of its own. Rows with a null key or label are
    left out. Without any row every text scores 0.5.
    """
    width = len(STATISTICS)
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    rows = (measured.select(measured[key].alias("key"), measured[stats].alias("stats")).join(known, "key")
                    .select("stats", "label", F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int").alias("fold")))
    about = rows.agg(F.count(F.lit(1)), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if not about[0]:
        nothing = Kernel(np.zeros(width), np.ones(width))
        return QualityModel(nothing, np.zeros(nothing.features + 1), np.zeros(1), np.full(1, 0.5))
    mean, deviation = np.array(about[1:], float).reshape(2, width)
    kernel = Kernel(mean, np.maximum(deviation, 1e-6))
    sums = _normal_equations(rows, kernel)

    def solved(equations: np.ndarray) -> np.ndarray:
        penalty = ridge * max(equations[-1, -2], 1.0) * np.diag([1.0] * kernel.features + [1e-9])
        return np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1])
    unseen = np.array([solved(sums.sum(axis=0) - fold) for fold in sums])

    @arrow_column("double")
    def raw_score(stats: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array((kernel.map(stats) * unseen[fold.to_numpy()]).sum(axis=1))
    place = F.round(F.least(F.greatest(raw_score("stats", "fold"), F.lit(-1.0)), F.lit(2.0)) / STEP).cast("int")
    counted = rows.select(place.alias("place"), "label").groupBy("place").agg(
        F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    places, good, n = np.array([tuple(row) for row in counted], float).T
    return QualityModel(kernel, solved(sums.sum(axis=0)), *isotonic(places * STEP, good, n))
