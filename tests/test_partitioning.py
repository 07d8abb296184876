"""The same result whatever the input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import graph, keyed, relational, text
from kestrel.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_cells_repartitioned(spark, sf001):
    cells = read_table(spark, sf001, "cells")
    assert _rows(keyed.latest_versions(cells)) == _rows(keyed.latest_versions(cells.repartition(11, "value")))


def test_positions_repartitioned(spark, sf001):
    numbers = read_table(spark, sf001, "site_users").select(F.explode("favorite_numbers").alias("n"))
    a = _rows(relational.sort_with_positions(numbers, "n"))
    b = _rows(relational.sort_with_positions(numbers.repartition(7), "n"))
    assert a == b
    assert sorted(p for p, _ in a) == list(range(1, len(a) + 1))


def test_word_count_repartitioned(spark, sf001):
    reviews = read_table(spark, sf001, "reviews").select("text")
    assert _rows(text.word_count(reviews)) == _rows(text.word_count(reviews.repartition(5)))


def test_pagerank_repartitioned(spark, sf001):
    lines = read_table(spark, sf001, "link_lines")
    a = {r.page: round(r.rank, 9) for r in graph.pagerank(graph.parse_edges(lines), 5).collect()}
    b = {r.page: round(r.rank, 9) for r in graph.pagerank(graph.parse_edges(lines.repartition(9)), 5).collect()}
    assert a == b
