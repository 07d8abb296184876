"""Cluster vectors around centroids on an integer grid, searching a vantage-point tree of the centroids."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import saved

#: Vectors that are searched together.
CHUNK = 4096
#: Centroids that a leaf of the tree holds at most.
LEAF = 4


def grid_vectors(batch: pa.RecordBatch, size: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number components floor(scale * x) of the vectors in a batch that can be used.

    Those with another number of components, a null, or one that is not finite are
    left out, and so are those so long that squared distances could pass 64 bits.
    """
    fits = np.asarray(batch.column(1).value_lengths().fill_null(-1)) == size
    kept = batch.filter(pa.array(fits))
    values = np.asarray(kept.column(1).flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        grid = np.floor(values * scale)
        usable = (np.abs(grid) <= math.isqrt((1 << 60) // max(size, 1))).all(axis=1)
    return kept.column(0).filter(pa.array(usable)), grid[usable].astype(np.int64)


class CentroidTree:
    """Nearest centroid by branch and bound. Distances are exact whole numbers; ties go to the smaller centroid."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: Centroids to compare at each node, and its children with the range of their distances from the first one.
        self.members: list[np.ndarray] = []
        self.children: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._build(np.arange(len(centroids)))

    def _build(self, ids: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(ids if len(ids) <= LEAF else ids[:1])
        self.children.append([])
        if len(ids) > LEAF:
            reach = np.sqrt(self._squared(self.centroids[ids[1:]], ids[0]))
            order = np.argsort(reach, kind="stable")
            for half in np.array_split(order, 2):
                self.children[node].append((self._build(ids[1:][half]), reach[half].min(), reach[half].max()))
        return node

    def _squared(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        apart = vectors - self.centroids[centroid]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and its squared distance.

        Every vector visits the open node with the lowest bound next, and is done
        once no bound is within its best distance. Vectors at the same node are
        compared together.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.members)), np.inf)
        bounds[:, 0] = 0
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            node = bounds[open_rows].argmin(axis=1)
            # A bound equal to the best distance may hide a tie, so it is searched too.
            within = bounds[open_rows, node] <= np.sqrt(best[open_rows])
            open_rows, node = open_rows[within], node[within]
            for at in np.unique(node):
                rows = open_rows[node == at]
                found = vectors[rows]
                for centroid in self.members[at]:
                    squared = self._squared(found, centroid)
                    closer = (squared < best[rows]) | ((squared == best[rows]) & (centroid < cluster[rows]))
                    best[rows[closer]], cluster[rows[closer]] = squared[closer], centroid
                for child, low, high in self.children[at]:
                    away = np.sqrt(squared)
                    # The last term outweighs rounding of the square roots.
                    bounds[rows, child] = np.maximum(np.maximum(away - high, low - away), bounds[rows, at]) - 1e-12 * (away + high)
                bounds[rows, at] = np.inf
        return cluster, best


def first_centroids(vectors: DataFrame, size: int, scale: int, k: int, seed: int) -> np.ndarray:
    """The k usable vectors whose ids come first by the SHA-256 of `seed:id`."""
    id_type = vectors.schema[0].dataType.simpleString()

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grid = grid_vectors(batch, size, scale)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, grid.ravel())
            yield pa.RecordBatch.from_arrays([ids, lists], names=["id", "grid"])

    drawn = vectors.mapInArrow(usable, f"id {id_type}, grid array<long>")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = drawn.orderBy(F.asc_nulls_last(draw), "grid").limit(k).collect()
    return np.array([r.grid for r in rows], np.int64).reshape(len(rows), size)


def _moved(vectors: DataFrame, tree, centroids: np.ndarray, size: int, scale: int) -> np.ndarray:
    """Centroids after one round: the whole part of each cluster's mean, or the old one if it is empty."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(tree.value.centroids)
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, grid = grid_vectors(batch, size, scale)
            for start in range(0, len(grid), CHUNK):
                chunk = grid[start : start + CHUNK]
                cluster, _ = tree.value.nearest(chunk)
                order = np.argsort(cluster, kind="stable")
                present, heads = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(chunk[order], heads)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        columns = [np.repeat(used, size), np.tile(np.arange(size), len(used)), sums[used].ravel(), np.repeat(counts[used], size)]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["cluster", "place", "total", "members"])

    parts = vectors.mapInArrow(add_up, "cluster long, place long, total long, members long")
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "place").agg(total.alias("total"), F.sum("members").alias("members")).collect():
        moved[r.cluster, r.place] = int(r.total) // r.members
    return moved


def cluster_vectors(
    frame: DataFrame, id_column: str = "vec_id", column: str = "embedding", size: int = 64, scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to k centroids after a number of rounds of moving these to their clusters' means.

    Vectors become whole numbers, floor(scale * x), so distances, means and ties are
    exact and a rerun agrees whatever the partitions. Returns two tables: id, cluster
    and distance (squared) of each vector, and cluster, centroid (its components) and
    inertia (distances summed) of each of the k centroids.

    Each round sends the tree of centroids to all tasks and gets k * size sums back,
    so the driver holds nothing that grows with the vectors. Left out are null
    vectors, those without exactly `size` finite components, and those so far out that
    a squared distance could pass 64 bits. Repeated rows count each time; other
    columns are ignored. With fewer than k vectors each starts a cluster; an empty
    table gives two empty results.
    """
    vectors = frame.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
    context = frame.sparkSession.sparkContext
    centroids = first_centroids(vectors, size, scale, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        tree = context.broadcast(CentroidTree(centroids))
        centroids = _moved(vectors, tree, centroids, size, scale)
        tree.destroy()
    tree = context.broadcast(CentroidTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grid = grid_vectors(batch, size, scale)
            for start in range(0, len(ids), CHUNK):
                cluster, best = tree.value.nearest(grid[start : start + CHUNK])
                columns = [ids.slice(start, CHUNK), pa.array(cluster.astype(np.int32)), pa.array(best)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    id_type = vectors.schema[0].dataType.simpleString()
    assigned = saved(vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    places = frame.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    clusters = places.join(inertia, "cluster", "left").fillna(0, ["inertia"])
    return assigned.withColumnRenamed("id", id_column), clusters
