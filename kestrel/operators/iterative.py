"""Hand-rolled iterative algorithms whose exact update rule matters.

Loop state is model-sized (centres, a weight vector) and lives on the driver as
literal arrays; each round is one distributed aggregate over the cached points,
so the plan does not grow between rounds and nothing but k×d numbers moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import dot, scale, squared_distance, to_array, to_vector


def _literal_matrix(rows: list[list[float]]):
    return F.array(*[F.array(*[F.lit(float(v)) for v in r]) for r in rows])


def nearest_centre(points_col: str, centres: list[list[float]]):
    """Index of the nearest centre by squared distance, ties to the lower index."""
    cs = _literal_matrix(centres)
    scored = F.transform(
        cs, lambda c, i: F.struct(squared_distance(F.col(points_col), c).alias("d"), i.alias("i"))
    )
    return F.array_min(scored)["i"]


def kmeans_lloyd(
    points: DataFrame,
    col: str,
    initial: list[list[float]],
    tol: float = 1e-4,
    max_iter: int = 100,
) -> tuple[list[list[float]], list[int], int]:
    """Lloyd's k-means from given centres.

    Each round assigns every point to its nearest centre and moves each centre
    to the mean of its points; a centre without points stays. Stops after the
    first round whose summed squared centre movement is at most ``tol``, or
    after ``max_iter`` rounds. Returns centres, point counts and rounds run.
    """
    from pyspark.ml.stat import Summarizer

    centres = [list(map(float, c)) for c in initial]
    cached = points.select(col).persist()
    counts = [0] * len(centres)
    rounds = 0
    try:
        for rounds in range(1, max_iter + 1):
            assigned = cached.select(nearest_centre(col, centres).alias("cluster"), col)
            sums = assigned.groupBy("cluster").agg(
                F.count("*").alias("n"), to_array(Summarizer.mean(to_vector(col))).alias("mean")
            ).collect()
            new = [list(c) for c in centres]
            counts = [0] * len(centres)
            for r in sums:
                i = int(r["cluster"])
                counts[i] = int(r["n"])
                new[i] = list(r["mean"])
            shift = sum(sum((a - b) ** 2 for a, b in zip(o, n)) for o, n in zip(centres, new))
            centres = new
            if shift <= tol:
                break
        return centres, counts, rounds
    finally:
        cached.unpersist()


def smallest_distinct_points(points: DataFrame, col: str, k: int) -> list[list[float]]:
    """The ``k`` smallest distinct points in lexicographic order (a top-k, no full sort)."""
    rows = points.select(col).distinct().orderBy(col).limit(k).collect()
    return [list(r[0]) for r in rows]


def logistic_gradient_descent(
    points: DataFrame, x: str, y: str, dim: int, iterations: int, step: float = 1.0,
    initial: list[float] | None = None,
) -> list[float]:
    """Full-batch gradient descent for logistic loss with labels ±1, no intercept.

    ``w -= step * Σ (σ(y·w·x) − 1)·y·x`` -- a sum over rows, not a mean. One
    vector aggregate per round.
    """
    from pyspark.ml.stat import Summarizer

    w = list(initial) if initial is not None else [0.0] * dim
    cached = points.select(x, y).persist()
    try:
        for _ in range(iterations):
            wl = F.array(*[F.lit(float(v)) for v in w])
            margin = F.col(y) * dot(F.col(x), wl)
            coef = (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.lit(1.0)) * F.col(y)
            total = Summarizer.metrics("sum").summary(to_vector(scale(x, coef)))["sum"]
            # Grouped by a constant, an empty table has no row to sum.
            for row in cached.groupBy(F.lit("all")).agg(to_array(total).alias("gradient")).collect():
                w = [v - step * g for v, g in zip(w, row["gradient"], strict=True)]
        return w
    finally:
        cached.unpersist()
