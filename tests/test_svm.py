"""LIBSVM jobs: reference SQL where the result is exact, properties and laws elsewhere."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from kestrel.operators import iterative
from kestrel.plans import reference_sql
from kestrel.plans import svm as jobs
from kestrel.sources import formats
from tests.conftest import data_root

EXACT = {
    "svm_parse": jobs.svm_parse,
    "svm_malformed_lines": jobs.svm_malformed_lines,
    "feature_vectors_write": jobs.feature_vectors_write,
    "svm_feature_binarize": jobs.svm_feature_binarize,
    "svm_normalize": jobs.svm_normalize,
    "svm_scale_weights": jobs.svm_scale_weights,
    "svm_poly_expand": jobs.svm_poly_expand,
    "svm_feature_means": jobs.svm_feature_means,
    "svm_label_correlations": jobs.svm_label_correlations,
    "svm_standardize": jobs.svm_standardize,
    "svm_multiclass_metrics": jobs.svm_multiclass_metrics,
    "svm_per_class_metrics": jobs.svm_per_class_metrics,
}


def test_parser_quarantines_malformed(spark):
    lines = ["1 1:0.5 3:2", "", "# comment", "0", "1 3:abc", "1 2:1 2:3", "1 0:4", "x 1:1", "  0\t2:1e1  "]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    parsed, bad, size = formats.parse_libsvm_sized(df)
    assert size == 3
    got = sorted((r.label, tuple(r.indices), tuple(r.values)) for r in parsed.collect())
    assert got == [(0.0, (), ()), (0.0, (1,), (10.0,)), (1.0, (0, 2), (0.5, 2.0))]
    assert sorted(r.line for r in bad.collect()) == sorted(["1 3:abc", "1 2:1 2:3", "1 0:4", "x 1:1"])


def _points(spark, d):
    dense, dim = jobs.dense_rows(spark, d)
    rows = dense.select("label", "x").collect()
    return np.array([r.x for r in rows]), np.array([r.label for r in rows]), dim


def test_kmeans_lloyd_matches_brute_force(spark, sf0001):
    x, _, _ = _points(spark, sf0001)
    got = {r.cluster: (np.array(r.center), r.points) for r in jobs.kmeans_lloyd(spark, sf0001).collect()}
    start = sorted({tuple(p) for p in x.tolist()})[:5]
    c = np.array(start, dtype=float)
    for _ in range(100):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for i in range(len(c)):
            if (a == i).any():
                new[i] = x[a == i].mean(axis=0)
        shift = ((new - c) ** 2).sum()
        c = new
        if shift <= 1e-4:
            break
    for i in range(len(c)):
        assert np.allclose(got[i][0], c[i], atol=1e-9)
        assert got[i][1] == int((a == i).sum())


def test_logistic_gradient_descent_matches_brute_force(spark, sf0001):
    x, label, dim = _points(spark, sf0001)
    y = np.where(label > 0, 1.0, -1.0)
    w = np.zeros(dim)
    for _ in range(10):
        m = y * (x @ w)
        w = w - (((1 / (1 + np.exp(-m))) - 1) * y) @ x
    got = sorted((r.dim, r.weight) for r in jobs.logistic_gradient_descent(spark, sf0001).collect())
    assert np.allclose([v for _, v in got], w, rtol=1e-9, atol=1e-9)


def test_nearest_centre_ties_go_low(spark):
    df = spark.createDataFrame([([0.0, 0.0],)], "x array<double>")
    got = df.select(iterative.nearest_centre("x", [[1.0, 0.0], [-1.0, 0.0]]).alias("c")).first().c
    assert got == 0


def test_binary_metrics_brute_force(spark, sf0001):
    x, label, _ = _points(spark, sf0001)
    y = (label > 0).astype(float)
    s = x[:, 0] if x.shape[1] else np.zeros(len(y))
    pos, neg = y.sum(), (1 - y).sum()
    roc = [(0.0, 0.0)]
    pr = []
    for t in sorted(set(s), reverse=True):
        sel = s >= t
        tp, fp = (y[sel]).sum(), (1 - y[sel]).sum()
        roc.append((fp / neg, tp / pos))
        pr.append((tp / pos, tp / (tp + fp)))
    roc.append((1.0, 1.0))
    pr = [(0.0, pr[0][1])] + pr
    area = lambda pts: sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
    got = jobs.svm_binary_metrics(spark, sf0001).first()
    assert math.isclose(got.area_under_roc, area(roc), rel_tol=1e-9)
    assert math.isclose(got.area_under_pr, area(pr), rel_tol=1e-9)


def test_split_covers_input(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    n = jobs.svm_parse(spark, sf001).count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 5


def test_pca_matches_numpy_up_to_sign(spark, sf0001):
    x, _, _ = _points(spark, sf0001)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    expected = x @ top
    rows = jobs.svm_pca(spark, sf0001).collect()
    got = np.array([r.pca for r in rows])
    for j in range(3):
        col = got[:, j]
        assert np.allclose(col, expected[:, j], atol=1e-6) or np.allclose(col, -expected[:, j], atol=1e-6)


def test_isotonic_golden_case(spark):
    from pyspark.ml.regression import IsotonicRegression

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, label double")
    model = IsotonicRegression(featuresCol="x").fit(df)
    q = spark.createDataFrame([(v,) for v in (0.0, 1.5, 2.0, 3.0, 9.0)], "x double")
    got = [r.prediction for r in model.transform(q).orderBy("x").collect()]
    assert got == [1.0, 1.75, 2.5, 2.5, 4.0]


def test_fit_with_params_reports_overrides(spark, sf0001):
    from pyspark.ml.classification import LogisticRegression

    from kestrel.operators import models

    rows = jobs.logistic_param_overrides(spark, sf0001).collect()
    for r in rows:
        assert (r.prediction == 1.0) == (r.p1 / 0.55 > (1 - r.p1) / 0.45)
    lr = LogisticRegression(maxIter=10)
    _, effective = models.fit_with_params(lr, jobs._binary(jobs.svm_parse(spark, sf0001)), {lr.maxIter: 20, lr.thresholds: [0.45, 0.55]})
    assert effective["maxIter"] == 20 and effective["thresholds"] == [0.45, 0.55]


def test_models_predict_the_same_after_reload(spark, sf0001):
    rows = jobs.model_save_reload(spark, sf0001).collect()
    assert {r.model for r in rows} >= {"tree_classifier", "forest_regressor", "boosted_regressor", "isotonic_regression", "als"}
    assert all(r.mismatches == 0 and r.rows > 0 for r in rows)


def test_kmeans_reports_cost_and_counts_of_its_centres(spark, sf001):
    x, _, _ = _points(spark, sf001)
    rows = sorted(jobs.svm_kmeans(spark, sf001).collect(), key=lambda r: r.cluster)
    distances = ((x[:, None, :] - np.array([r.center for r in rows])[None]) ** 2).sum(axis=2)
    assert [r.points for r in rows] == np.bincount(distances.argmin(axis=1), minlength=len(rows)).tolist()
    assert np.allclose([r.cost for r in rows], distances.min(axis=1).sum())
    assert rows[0].cost < ((x - x.mean(axis=0)) ** 2).sum()


def test_gaussian_mixture_is_a_distribution(spark, sf001):
    x, _, dim = _points(spark, sf001)
    rows = jobs.svm_gaussian_mixture(spark, sf001).collect()
    assert math.isclose(sum(r.weight for r in rows), 1.0, abs_tol=1e-9)
    assert sum(r.points for r in rows) == len(x)
    assert np.allclose(sum(r.weight * np.array(r.mean) for r in rows), x.mean(axis=0), atol=1e-6)
    for r in rows:
        covariance = np.array(r.covariance).reshape(dim, dim)
        assert np.allclose(covariance, covariance.T)
        assert np.linalg.eigvalsh(covariance).min() > -1e-9


def test_isotonic_fit_matches_pooled_neighbours(spark, sf001):
    x, label, _ = _points(spark, sf001)
    pools = []
    for value in np.unique(x[:, 0]):
        at = label[x[:, 0] == value]
        pools.append([at.sum(), len(at), [value]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, size, values = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + size, pools[-1][2] + values]
    expected = [(value, total / size) for total, size, values in pools for value in values]
    got = sorted((r.x, r.fitted) for r in jobs.svm_isotonic_regression(spark, sf001).collect())
    assert np.allclose(got, expected)


def test_vector_index_recodes_small_dimensions_only(spark, sf001):
    x, _, dim = _points(spark, sf001)
    rows = jobs.svm_vector_index(spark, sf001).collect()
    small = [d for d in range(dim) if len(np.unique(x[:, d])) <= 10]
    indexed = np.array([r.indexed for r in rows])
    assert sorted(rows[0].categorical) == small
    for d in range(dim):
        if d in small:
            assert set(indexed[:, d]) == set(range(len(np.unique(x[:, d]))))
        else:
            assert np.allclose(np.sort(indexed[:, d]), np.sort(x[:, d]))


@pytest.mark.parametrize("job", [jobs.svm_tree_classifier, jobs.svm_forest_classifier, jobs.svm_boosted_classifier])
def test_tree_classifiers_beat_a_coin(spark, sf001, job):
    _, label, _ = _points(spark, sf001)
    row = job(spark, sf001).first()
    assert row.train_rows + row.test_rows == len(label)
    assert 0 <= row.test_error < 0.5


def test_overrides_reach_the_fitted_model(spark, sf001):
    row = jobs.logistic_param_report(spark, sf001).first()
    assert row.max_iter == 20 and row.probability_col == "myProbability"
    assert np.allclose(row.thresholds, [0.45, 0.55])


@pytest.mark.parametrize("job", [jobs.svm_multinomial_regression, jobs.svm_mlp_classifier])
def test_three_class_models_beat_the_majority(spark, sf001, job):
    _, label, _ = _points(spark, sf001)
    row = job(spark, sf001).first()
    assert row.train_rows + row.test_rows == len(label)
    assert row.test_accuracy >= row.majority_share + 0.2


def test_linear_regression_is_no_worse_than_the_mean(spark, sf001):
    _, label, _ = _points(spark, sf001)
    row = jobs.svm_linear_regression(spark, sf001).first()
    assert row.train_rows + row.test_rows == len(label)
    assert row.test_rmse <= 1.01 * row.test_label_stddev


def test_logistic_regression_keeps_up_with_the_majority(spark, sf001):
    _, label, _ = _points(spark, sf001)
    row = jobs.svm_logistic_regression(spark, sf001).first()
    assert row.train_rows + row.test_rows == len(label)
    assert row.test_accuracy >= row.majority_share - 5 * math.sqrt(1 / row.train_rows + 1 / row.test_rows)


@pytest.mark.parametrize("job", [jobs.svm_tree_regressor, jobs.svm_forest_regressor, jobs.svm_boosted_regressor])
def test_tree_regressors_beat_the_mean_given_enough_rows(spark, job):
    row = job(spark, os.path.join(data_root(), "sf0.1")).first()
    assert row.train_rows >= 1000
    assert row.test_rmse < row.test_label_stddev


def test_sparse_and_dense_vectors_hold_the_same_values(spark):
    from pyspark.sql import functions as F

    from kestrel.functions import vectors

    rows = [(4, [0, 2], [1.5, -1e-300]), (4, [], []), (4, [3], [math.inf]), (1 << 20, [5, 1 << 19], [2.0, 3.0]), (0, [], [])]
    table = spark.createDataFrame(rows, "size int, indices array<int>, values array<double>")
    dense = vectors.dense_from_sparse(F.col("size"), "indices", "values")
    got = table.select("size", "indices", "values", dense.alias("x"), vectors.sparse_vector("size", "indices", "values").alias("v"))
    for r in got.collect():
        assert len(r.x) == r.v.size == r.size
        assert [i for i, x in enumerate(r.x) if x] == list(r.v.indices) == r["indices"]
        assert [r.x[i] for i in r["indices"]] == list(r.v.values) == r["values"]
    # Rows that a later filter drops: not ascending, and beyond the size.
    bad = spark.createDataFrame([(4, [2, 1], [1.0, 2.0]), (4, [1 << 30], [1.0])], table.schema)
    assert bad.where(dense.isNotNull()).count() == 0
