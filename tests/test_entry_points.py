"""Job entry points read paths, write their results and agree with the in-memory jobs."""

from __future__ import annotations

import os

from kestrel.plans import links, reviews, svm, users, weblog
from kestrel.sources.tables import table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_traffic_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    weblog.run_daily_traffic(spark, table_path(sf0001, "track_log"), out)
    assert _rows(spark.read.parquet(out)) == _rows(weblog.daily_traffic(spark, sf0001))


def test_daily_traffic_job_on_text_files(spark, sf0001, scratch_dir):
    text = os.path.join(scratch_dir, "lines")
    weblog.track_lines(spark, sf0001).write.option("lineSep", "\n").text(text)
    out = os.path.join(scratch_dir, "daily")
    weblog.run_daily_traffic(spark, text, out)
    got = _rows(spark.read.parquet(out))
    assert got == _rows(weblog.daily_traffic(spark, sf0001))


def test_word_count_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "words")
    reviews.run_word_count(spark, table_path(sf0001, "reviews"), out)
    assert _rows(spark.read.parquet(out)) == _rows(reviews.word_count(spark, sf0001))


def test_top_sessions_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    weblog.run_top_sessions(spark, table_path(sf0001, "page_views"), 10, out)
    assert [tuple(r) for r in spark.read.parquet(out).orderBy("total", ascending=False).collect()][:1] == [
        tuple(r) for r in weblog.top_sessions(spark, sf0001).collect()
    ][:1]


def test_svm_parse_job_quarantines(spark, sf0001, scratch_dir):
    out, bad = os.path.join(scratch_dir, "parsed"), os.path.join(scratch_dir, "bad")
    svm.run_svm_parse(spark, table_path(sf0001, "svm_lines"), out, bad)
    assert _rows(spark.read.parquet(out)) == _rows(svm.svm_parse(spark, sf0001))
    total = svm.svm_lines(spark, sf0001).count()
    skipped = svm.svm_lines(spark, sf0001).where("trim(line) = '' OR trim(line) LIKE '#%'").count()
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() + skipped == total


def test_pagerank_kmeans_and_descent_jobs(spark, sf0001, scratch_dir):
    lines = os.path.join(scratch_dir, "links")
    spark.read.parquet(table_path(sf0001, "link_lines")).write.text(lines)
    ranks = os.path.join(scratch_dir, "ranks")
    links.run_pagerank(spark, lines, 10, ranks)
    got = {r.page: round(r.rank, 9) for r in spark.read.parquet(ranks).collect()}
    assert got == {r.page: round(r.rank, 9) for r in links.pagerank(spark, sf0001).collect()}

    svm_text = os.path.join(scratch_dir, "svm")
    svm.svm_lines(spark, sf0001).write.text(svm_text)
    centres = os.path.join(scratch_dir, "centres")
    svm.run_kmeans_lloyd(spark, svm_text, 5, 1e-4, centres)
    assert _rows(spark.read.parquet(centres)) == _rows(svm.kmeans_lloyd(spark, sf0001))
    weights = os.path.join(scratch_dir, "weights")
    svm.run_logistic_gradient_descent(spark, svm_text, 10, weights)
    assert _rows(spark.read.parquet(weights)) == _rows(svm.logistic_gradient_descent(spark, sf0001))


def test_latest_cells_job(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "cells")
    users.run_latest_cells(spark, table_path(sf0001, "cells"), out, buckets=4)
    assert _rows(spark.read.parquet(out)) == _rows(users.latest_cells(spark, sf0001))
