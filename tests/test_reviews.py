"""Review text jobs against reference SQL, plus properties of the learned models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import text
from kestrel.plans import reference_sql
from kestrel.plans import reviews as jobs
from tests.oracle import assert_same

JOBS = {
    "word_count": jobs.word_count,
    "top_words": jobs.top_words,
    "review_tokens": jobs.review_tokens,
    "review_word_tokens": jobs.review_word_tokens,
    "review_bigrams": jobs.review_bigrams,
    "review_tf_idf": jobs.review_tf_idf,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


def test_golden_tokenisers(spark):
    df = spark.createDataFrame([(1, "A  b,c "), (2, "très")], "review_id long, text string")
    tok = {r.review_id: r.tokens for r in text.tokenize(df).collect()}
    assert tok[1] == ["a", "", "b,c"]
    words = {r.review_id: r.tokens for r in text.regex_tokenize(df).collect()}
    assert words == {1: ["a", "b", "c"], 2: ["tr", "s"]}
    counts = {r.word: r["count"] for r in text.word_count(spark.createDataFrame([("a  b ",)], "text string")).collect()}
    assert counts == {"a": 1, "b": 1, "": 2}


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_tf_matches_brute_force(spark, sf0001):
    got = {(r.review_id, r.bucket): r.tf for r in jobs.review_hashed_tf(spark, sf0001).collect()}
    expected: dict = {}
    for r in jobs.review_tokens(spark, sf0001).collect():
        for t in r.tokens:
            key = (r.review_id, _murmur3_32(t.encode("utf-8")) % 20)
            expected[key] = expected.get(key, 0.0) + 1.0
    assert got == expected


def test_stop_words_removed(spark, sf0001):
    from pyspark.ml.feature import StopWordsRemover

    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(stop) == 181
    before = {r.review_id: r.tokens for r in jobs.review_tokens(spark, sf0001).collect()}
    after = {r.review_id: r.tokens for r in jobs.review_tokens_no_stopwords(spark, sf0001).collect()}
    for rid, toks in before.items():
        assert after[rid] == [t for t in toks if t.lower() not in stop]


def test_doc_vectors_are_finite(spark, sf0001):
    rows = jobs.review_doc_vectors(spark, sf0001).collect()
    assert rows and all(len(r.vector) == 3 and all(math.isfinite(v) for v in r.vector) for r in rows)


def test_synonyms_ordered(spark, sf0001):
    rows = jobs.review_word_synonyms(spark, sf0001).collect()
    sims = [r.similarity for r in sorted(rows, key=lambda r: r.rank)]
    assert all(-1.0 - 1e-9 <= s <= 1.0 + 1e-9 for s in sims)
    assert sims == sorted(sims, reverse=True)
    assert "good" not in {r.word for r in rows}


def test_text_classifier_learns(spark, sf001):
    scored = jobs.review_text_classifier(spark, sf001)
    labels = jobs.reviews(spark, sf001).select("review_id", "label").where(F.col("label").isNotNull())
    joined = scored.join(labels, "review_id")
    acc = joined.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_naive_bayes_beats_majority(spark, sf001):
    r = jobs.review_naive_bayes(spark, sf001).first()
    assert r.test_accuracy >= r.majority_share + 0.05


def test_cross_validation_grid(spark, sf001):
    rows = jobs.review_cross_validation(spark, sf001).collect()
    assert len(rows) == 6 and sum(r.best for r in rows) == 1
    assert all(0.0 <= r.avg_auc <= 1.0 for r in rows)
    best = [r for r in rows if r.best][0]
    assert best.avg_auc == max(r.avg_auc for r in rows)
