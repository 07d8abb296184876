"""Helpers around ``pyspark.ml`` estimators: hold-out scoring and model persistence.

Training itself is Spark's: every estimator here runs its passes as distributed
aggregates (tree-aggregated gradients, binned split statistics, alternating
least-squares blocks), and only model parameters reach the driver. Scores are
single-row aggregates over the prediction table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import to_array


# Column metadata declaring a label as a category with two values, so a
# classifier is two-class even when its training rows hold only one of them.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def binary_label(col: str = "label"):
    return F.col(col).cast("double").alias("label", metadata=BINARY_LABEL)


def accuracy_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Accuracy and majority-class share in one pass over a prediction table."""
    by_label = predictions.groupBy(label).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == F.col(prediction)).alias("hit")
    ).collect()
    total = sum(r["n"] for r in by_label)
    hits = sum(r["hit"] for r in by_label)
    majority = max((r["n"] for r in by_label), default=0)
    return {
        "rows": total,
        "accuracy": hits / total if total else 0.0,
        "majority_share": majority / total if total else 0.0,
    }


def rmse_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Root mean squared error and population standard deviation of the label."""
    row = predictions.agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"),
        F.stddev_pop(label).alias("sd"),
    ).first()
    return {"rows": row["n"], "rmse": row["rmse"], "stddev": row["sd"]}


def probability_of(col: str, index: int = 1):
    """Probability of one class from a probability vector column."""
    return to_array(col)[index]


def save_and_load(model, path: str):
    """Write a fitted model to ``path`` and read it back with its own reader."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_with_params(estimator, df: DataFrame, overrides: dict) -> tuple:
    """Fit with per-call parameter overrides (``{param: value}``) and report the
    effective value of every parameter the fitted model carries."""
    model = estimator.fit(df, overrides)
    effective = {p.name: v for p, v in model.extractParamMap().items()}
    return model, effective


def fit_cached(estimator, train: DataFrame) -> tuple:
    """Fit on a cached copy of the training rows (estimators pass over them many
    times); return the model and the row count, and release the cache."""
    cached = train.persist()
    try:
        model = estimator.fit(cached)
        return model, cached.count()
    finally:
        cached.unpersist()
