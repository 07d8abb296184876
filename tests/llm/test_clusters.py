"""Clustering of vectors against brute force, on small vectors made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from kestrel.llm.clusters import CentroidTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string, vector int"


def brute_force(rows, size, k, rounds):
    grid = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    centroids = [grid[i] for i in sorted(grid, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * rounds + [True]:
        placed = {i: min((squared(v, c), n) for n, c in enumerate(centroids)) for i, v in grid.items()}
        if last:
            return {i: (n, d) for i, (d, n) in placed.items()}, centroids
        for n in range(len(centroids)):
            members = [grid[i] for i, (_, at) in placed.items() if at == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members, strict=True)]


@pytest.mark.parametrize("k", [1, 6, 40])
def test_clusters_match_brute_force(spark, k):
    rng = random.Random(k)
    # Few distinct values, so that many distances tie; a third of the vectors are equal.
    rows = [(i, [0.5, 0.5, -0.5] if i % 3 == 0 else [rng.randrange(-3, 4) / 32 + i % 2 for _ in range(3)]) for i in range(200)]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, math.nan, 2.0]), (905, [math.inf, 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", "y", 1) for i, v in rows + odd], SCHEMA).repartition(3)
    placed, centroids = brute_force(rows, 3, k, 2)
    assigned, clusters = cluster_vectors(table, size=3, k=k, rounds=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == placed
    inertia = [sum(d for n, d in placed.values() if n == c) for c in range(k)]
    assert sorted((r.cluster, r.centroid, r.inertia) for r in clusters.collect()) == list(zip(range(k), centroids, inertia, strict=True))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.25], "", "", 0), (2, [0.5], "", "", 0)], SCHEMA)
    assigned, clusters = cluster_vectors(table, size=1, k=16)
    assert assigned.where("distance = 0").count() == clusters.count() == 2
    assert [f.count() for f in cluster_vectors(table.limit(0), size=1)] == [0, 0]


def test_tree_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(4)
    for spread in (3, 1000, 1 << 28):
        centroids, vectors = rng.integers(-spread, spread, (300, 5)), rng.integers(-spread, spread, (500, 5))
        squared = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = CentroidTree(centroids).nearest(vectors)
        assert (cluster == squared.argmin(axis=1)).all()
        assert (distance == squared.min(axis=1)).all()
