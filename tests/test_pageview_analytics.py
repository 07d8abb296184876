"""Page-view analytics: category measures against reference SQL, itemsets and survival laws."""

from __future__ import annotations

import math

import pytest

from kestrel.plans import pageviews as jobs
from kestrel.plans import reference_sql
from tests.oracle import assert_same

JOBS = {
    "category_multilabel_metrics": jobs.category_multilabel_metrics,
    "category_per_label_metrics": jobs.category_per_label_metrics,
    "session_frequent_itemsets": jobs.session_frequent_itemsets,
    "page_view_daily_summary": jobs.page_view_daily_summary,
}


@pytest.mark.parametrize(
    "name",
    ["category_multilabel_metrics", "category_per_label_metrics", "session_frequent_itemsets", "page_view_daily_summary"],
)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", ["category_multilabel_metrics", "category_per_label_metrics", "page_view_daily_summary"])
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)


def test_multilabel_golden_case(spark):
    from kestrel.operators import metrics

    # One visit guessed half right, one guessed fully right.
    df = spark.createDataFrame([([11.0, 12.0], [12.0, 13.0]), ([14.0], [14.0])], "predicted array<double>, actual array<double>")
    got = metrics.multilabel_metrics(df, "predicted", "actual").first()
    third = 1 / 3
    expected = dict(precision=0.75, recall=0.75, f1=0.75, accuracy=2 * third, micro_precision=2 * third,
                    micro_recall=2 * third, micro_f1=2 * third, hamming_loss=third, subset_accuracy=0.5)
    for k, v in expected.items():
        assert math.isclose(got[k], v, abs_tol=1e-6), k


def test_survival_quantile_ratio_is_constant(spark, sf001):
    rows = jobs.session_survival_regression(spark, sf001).collect()
    assert rows
    ratios = [r.q60 / r.q30 for r in rows]
    assert max(ratios) - min(ratios) < 1e-9 * max(ratios)
    assert all(r.duration >= 1 and r.censor in (0.0, 1.0) for r in rows)
