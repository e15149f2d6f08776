"""K-means on integer vectors, in which centroids meet in a tournament of bisecting planes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column, staged
from tagpulse.session import ship_with_functions

#: Scaled components are cut off here, so that a squared distance of 64 components fits a 64-bit integer.
LARGEST = 1 << 27
#: Vectors compared at once, which bounds the memory of a task.
ROWS = 8192
FOUND = "struct<cluster:int,distance:bigint>"


@dataclass(frozen=True)
class Grid:
    """Which vectors count, and how they become integers: ``floor(scale * x)`` for each of ``size`` components."""

    size: int = 64
    scale: int = 256

    def read(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places of usable vectors, those of ``size`` finite components, and their integers."""
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(lengths == self.size)
        flat = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64()).to_numpy(zero_copy_only=False)
        values = flat.reshape(-1, self.size)  # nulls are read as NaN
        usable = np.isfinite(values).all(axis=1)
        scaled = np.clip(np.floor(self.scale * values[usable]), -LARGEST, LARGEST)
        return at[usable], scaled.astype(np.int64)


@dataclass(frozen=True)
class Planes:
    """The bisecting plane of every two centroids, in whole numbers."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def between(centroids: np.ndarray) -> Planes:
        norms = (centroids * centroids).sum(axis=1)
        return Planes(centroids, 2 * (centroids[None, :] - centroids[:, None]), norms[None, :] - norms[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector, the smaller number if two are as near, and its squared distance.

        Every centroid in turn meets the best one so far. The side of their
        plane on which the vector lies decides; on the plane the best one,
        whose number is smaller, stays.
        """
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        gap = vectors - self.centroids[best]
        return best, np.einsum("ij,ij->i", gap, gap)


def _first_centroids(vectors: DataFrame, k: int, seed: int, grid: Grid) -> np.ndarray:
    """The ``k`` usable vectors whose ids have the smallest hashes. Null ids come last."""
    ship_with_functions()

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = grid.read(batch.column("vector"))
            # each batch gives its own k smallest, so that few vectors are ever written
            draws = batch.column("draw").take(pa.array(at))
            least = pc.sort_indices(draws).slice(0, k)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values[least.to_numpy()].ravel()), grid.size)
            yield pa.record_batch({"draw": draws.take(least), "vector": lists.cast(pa.list_(pa.int64()))})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = vectors.select(draw.alias("draw"), "vector").mapInArrow(usable, "draw string, vector array<bigint>")
    rows = drawn.orderBy(F.col("draw").asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], np.int64).reshape(-1, grid.size)


def _moved(vectors: DataFrame, planes: Planes, grid: Grid) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; those without any stay.

    Every task adds up its own vectors, so one row per task and centroid is shuffled.
    """
    ship_with_functions()
    k = len(planes.centroids)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, grid.size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, values = grid.read(batch.column("vector"))
            for at in range(0, len(values), ROWS):
                part = values[at:at + ROWS]
                best, _ = planes.nearest(part)
                np.add.at(sums, best, part)
                counts += np.bincount(best, minlength=k)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), grid.size).cast(pa.list_(pa.int64()))
        yield pa.record_batch({"cluster": np.arange(k, dtype=np.int32), "n": counts, "sums": lists}).filter(pa.array(counts > 0))

    parts = vectors.select("vector").mapInArrow(partial_sums, "cluster int, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(grid.size)]).alias("sums"))
    moved = planes.centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return moved


def _assigned(vector: Column, planes: Planes, grid: Grid) -> Column:
    """``cluster`` and ``distance`` of every vector; null for those that don't count."""
    @arrow_column(FOUND)
    def nearest_centroid(vectors: pa.Array) -> pa.Array:
        at, values = grid.read(vectors)
        clusters, distances, counted = np.zeros(len(vectors), np.int32), np.zeros(len(vectors), np.int64), np.zeros(len(vectors), bool)
        for begin in range(0, len(at), ROWS):
            places = at[begin:begin + ROWS]
            clusters[places], distances[places] = planes.nearest(values[begin:begin + ROWS])
        counted[at] = True
        return pa.StructArray.from_arrays([pa.array(clusters), pa.array(distances)], ["cluster", "distance"], mask=pa.array(~counted))
    return nearest_centroid(vector)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, grid: Grid = Grid(), key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of Lloyd's algorithm.

    Vectors with another number of components than ``grid`` says, or with one
    that is null or not finite, are left out. All others become whole numbers,
    and everything from there on is exact, so the result does not depend on how
    the rows are dealt to tasks. Components are cut off at 2^27 after scaling.
    With fewer than ``k`` vectors there are fewer centroids; repeated rows count
    each time.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null if too
    large for a bigint) and ``centroid_sha256``, a hash of the centroid's
    components joined by commas.
    """
    rows = vectors.select(vectors[key].alias("id"), vectors[vector].alias("vector"))
    centroids = _first_centroids(rows, k, seed, grid)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, Planes.between(centroids), grid)
    planes = Planes.between(centroids)
    placed = rows.select(F.col("id").alias(key), _assigned(F.col("vector"), planes, grid).alias("found")).where("found is not null")
    placed = staged(placed.select(key, "found.*"), "clusters")
    hashes = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance").alias("inertia"))
    # one row per centroid
    about = F.broadcast(sums.join(named, "cluster").join(total))
    return placed.join(about, "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
