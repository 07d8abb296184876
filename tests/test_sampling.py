"""Sampling: sizes within bounds, reproducibility, partition independence and hot copies."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kestrel.operators import sampling
from kestrel.plans import pageviews


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fraction_sample_size_and_repeatability(spark, sf001):
    full = pageviews.page_views(spark, sf001)
    n = full.count()
    a = pageviews.page_view_sample(spark, sf001)
    rows = _rows(a)
    assert abs(len(rows) - 0.1 * n) <= 5 * math.sqrt(0.1 * n) + 5
    again = sampling.sample_fraction(full.repartition(7), 0.1, pageviews.DEFAULT_SEED, replace=True)
    assert _rows(again) == rows
    source = {tuple(r) for r in full.collect()}
    assert all(r in source for r in {tuple(x) for x in a.collect()})


def test_hot_copies_are_drawn_independently(spark):
    # One value repeated 30,000 times next to 60,000 distinct values.
    hot = spark.range(30000).select(F.lit("hot").alias("v"))
    cold = spark.range(60000).select(F.col("id").cast("string").alias("v"))
    df = hot.unionByName(cold)
    n = 90000
    with_repl = sampling.sample_fraction(df, 0.1, 7, replace=True)
    got = with_repl.groupBy((F.col("v") == "hot").alias("h")).count().collect()
    counts = {r.h: r["count"] for r in got}
    assert abs(counts[True] - 3000) <= 5 * math.sqrt(3000) + 5
    assert abs(counts[False] - 6000) <= 5 * math.sqrt(6000) + 5
    without = sampling.sample_fraction(df, 0.1, 7, replace=False).count()
    assert abs(without - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 5


def test_exact_sample(spark, sf001):
    full = pageviews.page_views(spark, sf001)
    s = pageviews.page_view_exact_sample(spark, sf001)
    rows = [tuple(r) for r in s.collect()]
    assert len(rows) == 1000
    from collections import Counter

    have = Counter(tuple(r) for r in full.collect())
    for row, k in Counter(rows).items():
        assert have[row] >= k
    assert _rows(sampling.sample_exact(full.repartition(5), 1000, pageviews.DEFAULT_SEED)) == sorted(rows, key=repr)
    small = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    assert sorted(r.v for r in sampling.sample_exact(small, 10, 1).collect()) == ["a", "a", "b"]


def test_exact_sample_hot_group_is_uniform(spark):
    # 2,000 copies of one value and 2,000 distinct values: about half the picks are the hot value.
    hot = spark.range(2000).select(F.lit("hot").alias("v"))
    cold = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    picked = sampling.sample_exact(hot.unionByName(cold), 400, 3)
    rows = [r.v for r in picked.collect()]
    assert len(rows) == 400
    share = sum(1 for v in rows if v == "hot")
    assert abs(share - 200) <= 5 * math.sqrt(100) + 5


def test_stratified(spark, sf001):
    full = pageviews.page_views(spark, sf001)
    strat = F.when(F.col("end_user_id").rlike(r"\S"), "known").otherwise("anonymous")
    sizes = {r.s: r["count"] for r in full.groupBy(F.coalesce(strat, F.lit("anonymous")).alias("s")).count().collect()}
    got = pageviews.stratified_visitor_sample(spark, sf001)
    out = {r.stratum: r["count"] for r in got.groupBy("stratum").count().collect()}
    for name, f in (("known", 0.5), ("anonymous", 0.05)):
        n = sizes.get(name, 0)
        assert abs(out.get(name, 0) - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 5


def test_key_shares(spark, sf001):
    res = pageviews.sample_key_shares(spark, sf001).collect()
    full = pageviews.page_views(spark, sf001)
    total = full.count()
    exact = {r.session_id: r["count"] for r in full.groupBy("session_id").count().collect()}
    assert {r.session_id: r.n for r in res} == exact
    assert abs(sum(r.share for r in res) - 1.0) < 1e-9
    for r in res:
        assert abs(r.share - r.n / total) < 1e-12
        assert abs(r.sample_n - 0.1 * r.n) <= 5 * math.sqrt(0.1 * r.n) + 5


def test_split_is_a_partition(spark):
    df = spark.createDataFrame([(i % 50, "x") for i in range(5000)], "k int, s string")
    split = sampling.split_by_weights(df, {"train": 0.7, "test": 0.3}, 11)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == 5000
    assert abs(counts["train"] - 3500) <= 5 * math.sqrt(0.21 * 5000) + 5
    per_key = {r.k: r["count"] for r in split.groupBy("k").count().collect()}
    assert all(v == 100 for v in per_key.values())
