"""Inputs at the edge of what the jobs accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import metrics, sampling
from kestrel.sources.formats import libsvm_fields


def test_very_wide_libsvm_line_is_parsed(spark):
    line = "1 " + " ".join(f"{i}:0.5" for i in range(1, 20_001))
    row = spark.createDataFrame([(line,)], "line string").select(*libsvm_fields()).first()
    assert (row.status, len(row.indices)) == ("ok", 20_000)


def test_regression_metrics_of_equal_labels(spark):
    row = metrics.regression_metrics(spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "prediction double, label double")).first()
    assert (row.mse, row.r2) == (0.5, None)


def test_draws_tell_null_columns_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert rows.select(sampling.uniform(1, F.col("x"), F.col("y"))).distinct().count() == 2
