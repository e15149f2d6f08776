"""K-means against a plain version with Python's unbounded integers. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm.centroids import Grid, Planes, cluster

VECTORS = "vec_id bigint, embedding array<float>, cluster string, distance string"


def plain(rows, k, rounds, size):
    """(id, cluster, distance, cluster inertia, inertia, centroid hash) of every usable row."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    return sorted((i, c, d, sum(e for _, b, e in placed if b == c), sum(e for *_, e in placed),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in placed)


def test_clusters_equal_the_plain_version(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.004, -0.5, draw.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[i][1]) for i in range(0, 300, 3)]  # repeated rows
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] + [1.0] * 5), (905, [math.inf] * 6)]
    table = spark.createDataFrame([(*row, "kept", "kept") for row in rows], VECTORS).repartition(5)
    found = cluster(table, k=12, rounds=3, grid=Grid(size=6))
    assert sorted(map(tuple, found.collect())) == plain(rows, 12, 3, 6)


def test_the_smaller_number_wins_ties():
    planes = Planes.between(np.array([[0, 0], [4, 0], [4, 0], [0, 4]]))
    best, distance = planes.nearest(np.array([[2, 0], [2, 2], [4, 1], [3, 9]]))
    assert best.tolist() == [0, 0, 1, 3]
    assert distance.tolist() == [4, 8, 1, 34]


def test_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [3e38, -3e38], "", ""), (None, [1.0, 2.0], "", "")], VECTORS)
    rows = {r.vec_id: r.distance for r in cluster(few, k=40, grid=Grid(size=2)).collect()}
    assert rows == {1: 0, None: 0}
    assert cluster(few.where(F.lit(False)), grid=Grid(size=2)).collect() == []
