"""Documents that contain benchmark passages, found by greedy string tiling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column, staged
from tagpulse.llm.spans import BASE, INVERSE, powers, tokenized, windows

#: A match starts from this many equal words in a row; tiles around it may be shorter.
SEED_WORDS = 5
SHORTEST_TILE = 3
FILTER_BITS = 22
HITS = "array<struct<item_id:bigint,coverage:double>>"


def _longest_common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, most: int,
                    shortest: int, up: np.ndarray, down: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The longest run of free words in both, at most ``most`` long, and the places that hold one of that length."""
    def shared(length: int) -> tuple[np.ndarray, np.ndarray]:
        def open_runs(free: np.ndarray) -> np.ndarray:
            taken = np.concatenate([[0], np.cumsum(~free)])
            return np.flatnonzero(taken[length:] == taken[:len(taken) - length])
        at_a, at_b = open_runs(free_a), open_runs(free_b)
        hash_a, hash_b = windows(a, length, up, down)[at_a], windows(b, length, up, down)[at_b]
        return at_a[np.isin(hash_a, hash_b)], at_b[np.isin(hash_b, hash_a)]

    best = (0, np.zeros(0, int), np.zeros(0, int))
    low, high = shortest, min(most, len(a), len(b))
    while low <= high:  # a shared run of some length holds shared runs of every smaller one
        length = (low + high) // 2
        places = shared(length)
        if len(places[0]):
            best, low = (length, *places), length + 1
        else:
            high = length - 1
    return best


def coverage(item: np.ndarray, passage: np.ndarray, shortest: int = SHORTEST_TILE) -> float:
    """Share of ``item``'s words in tiles: runs of words that also stand in ``passage``, in any order.

    The longest run that both still have free is marked in both, again and
    again, down to ``shortest`` words (or the whole item, if that is shorter).
    """
    if not len(item):
        return 0.0
    n = max(len(item), len(passage))
    up, down = powers(BASE, n), powers(INVERSE, n)
    free_item, free_passage = np.ones(len(item), bool), np.ones(len(passage), bool)
    most, shortest = len(item), min(shortest, len(item))
    while most >= shortest:
        most, in_item, in_passage = _longest_common(item, passage, free_item, free_passage, most, shortest, up, down)
        if not most:
            break
        for at in in_item:
            if not free_item[at:at + most].all():
                continue
            for to in in_passage:
                if free_passage[to:to + most].all() and (item[at:at + most] == passage[to:to + most]).all():
                    free_item[at:at + most] = free_passage[to:to + most] = False
                    break
    return float((~free_item).sum() / len(item))


def _places(index: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """All places in the sorted ``index`` that hold one of the distinct ``hashes``."""
    low, high = (np.searchsorted(index, hashes, side) for side in ("left", "right"))
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


@dataclass(frozen=True)
class Runs:
    """Hashes of all runs of ``length`` words in benchmark items, in order, and the item and place of each."""

    length: int
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(items: list[np.ndarray], chosen: list[int], length: int) -> Runs:
        up, down = (powers(base, max([length, *map(len, items)])) for base in (BASE, INVERSE))
        found = [windows(items[i], length, up, down) for i in chosen]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(hashes, kind="stable")
        sizes = [len(h) for h in found]
        places = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
        return Runs(length, hashes[order], np.repeat(np.array(chosen, np.int64), sizes)[order], places[order])


@dataclass(frozen=True)
class Benchmark:
    """Word hashes of benchmark texts, their seeds by length, and the shortest runs that tiles can have."""

    ids: list[int]
    items: list[np.ndarray]
    seeds: list[Runs]
    shortest: Runs

    @staticmethod
    def of(rows: list[tuple[int, str | None]]) -> Benchmark:
        items = [np.zeros(0, np.uint64)] * len(rows)
        for tokens in tokenized(pa.array([text for _, text in rows], pa.string())):
            for i in range(tokens.texts):
                items[tokens.first + i] = tokens.hashes[slice(*np.searchsorted(tokens.text, [i, i + 1]))]
        by_length: dict[int, list[int]] = {}
        for i, words in enumerate(items):
            by_length.setdefault(min(len(words), SEED_WORDS), []).append(i)
        seeds = [Runs.of(items, chosen, length) for length, chosen in sorted(by_length.items()) if length]
        return Benchmark([i for i, _ in rows], items, seeds, Runs.of(items, list(range(len(items))), SHORTEST_TILE))

    def most_coverage(self, passage: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
        """An upper bound of every item's coverage: the share of its words in the shortest runs that ``passage`` holds too."""
        at = _places(self.shortest.hashes, np.unique(windows(passage, SHORTEST_TILE, up, down)))
        sizes = np.array([len(words) for words in self.items])
        first = np.cumsum(sizes) - sizes
        begins = first[self.shortest.item[at]] + self.shortest.place[at]
        words = np.unique(np.concatenate([begins + step for step in range(SHORTEST_TILE)]))
        held = np.bincount(np.searchsorted(first, words, "right") - 1, minlength=len(sizes)) if len(words) else np.zeros(len(sizes))
        return np.where(sizes > SHORTEST_TILE, held / np.maximum(sizes, 1), 1.0)

    def leaks(self, text: np.ndarray, near: set[int], least: float, up: np.ndarray, down: np.ndarray) -> list[dict]:
        """The items in ``near``, which share a seed with ``text``, that it holds to a share of ``least`` or more."""
        bound = self.most_coverage(text, up, down)
        found = []
        for item in sorted(i for i in near if bound[i] >= least):
            words = self.items[item]
            length, wide = min(len(words), SEED_WORDS), len(words)
            places = np.flatnonzero(np.isin(windows(text, length, up, down), windows(words, length, up, down)))
            around = np.zeros(len(text) + 1, np.int64)
            np.add.at(around, np.maximum(places - wide, 0), 1)
            np.add.at(around, np.minimum(places + 2 * wide, len(text)), -1)
            if (share := coverage(words, text[np.cumsum(around)[:-1] > 0])) >= least:
                found.append({"item_id": self.ids[item], "coverage": share})
        return found


def _found(text: Column, benchmark: Benchmark, least: float) -> Column:
    @arrow_column(HITS)
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        hits: list[list[dict]] = [[] for _ in range(len(texts))]
        filters = []
        for seeds in benchmark.seeds:
            filters.append(np.zeros(1 << FILTER_BITS, bool))
            filters[-1][seeds.hashes >> np.uint64(64 - FILTER_BITS)] = True
        for tokens in tokenized(texts):
            up, down = (powers(base, max([len(tokens.hashes), *map(len, benchmark.items)]) + 1) for base in (BASE, INVERSE))
            near: dict[int, set[int]] = {}
            for seeds, likely in zip(benchmark.seeds, filters):
                runs = windows(tokens.hashes, seeds.length, up, down)
                at = np.flatnonzero(likely[runs >> np.uint64(64 - FILTER_BITS)])
                at = at[tokens.text[at] == tokens.text[at + seeds.length - 1]]
                for row in np.unique(tokens.text[at]):
                    items = seeds.item[_places(seeds.hashes, np.unique(runs[at[tokens.text[at] == row]]))]
                    if len(items):
                        near.setdefault(int(row), set()).update(np.unique(items).tolist())
            for row, items in near.items():
                begin, end = np.searchsorted(tokens.text, [row, row + 1])
                hits[tokens.first + row] = benchmark.leaks(tokens.hashes[begin:end], items, least, up, down)
        return pa.array(hits, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))
    return benchmark_hits(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, text: str = "text", item: str = "item_id",
               item_text: str = "text", block_bytes: int = 16_000_000) -> DataFrame:
    """Add ``leaks``: the benchmark items of which ``docs`` rows hold a share of ``least`` or more.

    Words are letters and digits, in any case. Documents are searched where
    five words in a row stand in an item (all words of shorter items). There
    greedy string tiling measures how many of the item's words the document
    repeats in runs of three or more, so passages whose sentences were moved
    count in full. Items that can't reach ``least``, as too few of their
    three-word runs are in the document, are not tiled.

    The benchmark is sent to every task in blocks of about ``block_bytes`` of
    text, and each block takes one pass over the texts. With one block no row is
    shuffled; with more, the leaks found are joined to ``docs`` by a hash of
    the text. Null and empty texts have no leaks; null items are not searched
    for. A column ``leaks`` is replaced.
    """
    items = benchmark.select(F.col(item).cast("bigint").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1

    def found(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        return _found(docs[text], Benchmark.of([tuple(row) for row in rows]), least)
    if blocks == 1:
        return docs.withColumn("leaks", found(0))
    of_text = F.struct(*[F.xxhash64(F.lit(side), docs[text]) for side in range(2)])
    parts = [staged(docs.select(of_text.alias("_text"), found(block).alias("_leaks")).where(F.size("_leaks") > 0), "leaks")
             for block in range(blocks)]
    leaks = reduce(DataFrame.union, parts).distinct().groupBy("_text").agg(F.flatten(F.collect_list("_leaks")).alias("_leaks"))
    row = F.struct(*[docs[c] for c in docs.columns if c != "leaks"]).alias("_row")
    return docs.select(row, of_text.alias("_text")).join(leaks, "_text", "left").select(
        "_row.*", F.coalesce("_leaks", F.array().cast(HITS)).alias("leaks"))


def clean(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    return with_leaks(docs, benchmark, least).where(F.size("leaks") == 0).select(docs.columns)
