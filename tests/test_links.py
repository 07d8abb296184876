"""Link-graph jobs against reference SQL and the PageRank golden case."""

from __future__ import annotations

import pytest

from kestrel.operators import graph
from kestrel.plans import links as jobs
from kestrel.plans import reference_sql
from tests.oracle import assert_same

JOBS = {
    "link_edges": jobs.link_edges,
    "undirected_links": jobs.undirected_links,
    "pagerank": jobs.pagerank,
    "page_click_depth": jobs.page_click_depth,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)


def test_pagerank_golden_case(spark):
    lines = ["a b", "a b", "a c", "b c", "c a", "c e", "d a", "  x", "solo"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.page: round(r.rank, 6) for r in graph.pagerank(graph.parse_edges(df), 2).collect()}
    assert got == {"a": 0.755625, "b": 0.755625, "e": 0.755625, "c": 1.244375}


def _depths(spark, edges):
    table = spark.createDataFrame(edges, "src string, dst string")
    return {r.page: r.depth for r in graph.click_depths(table, "/").collect()}


def test_click_depth_golden_case(spark):
    edges = [("/", "a"), ("a", "b"), ("/", "b"), ("b", "c"), ("d", "a"), ("c", "/")]
    assert _depths(spark, edges) == {"/": 0, "a": 1, "b": 1, "c": 2, "d": None}


def test_click_depth_of_a_long_chain_and_without_the_start_page(spark):
    pages = ["/", *map(str, range(1, 51))]
    assert _depths(spark, list(zip(pages, pages[1:]))) == {page: i for i, page in enumerate(pages)}
    assert _depths(spark, [("a", "a"), ("a", "b")]) == {"a": None, "b": None}


def test_closure_of_a_chain_longer_than_the_layers_kept(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)], "src int, dst int")
    got = {tuple(r) for r in graph.transitive_closure(chain).collect()}
    assert got == {(a, b) for a in range(21) for b in range(a + 1, 21)}
