"""Page-link graph jobs over ``link_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import graph
from kestrel.sources import formats
from kestrel.sources.tables import read_table


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed ``(src, dst)`` edges, one per line with at least two tokens."""
    return graph.parse_edges(read_table(spark, data_dir, "link_lines").select("line"))


def undirected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every linked page pair in both directions, once."""
    return graph.undirected(link_edges(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Unnormalised PageRank after ``iterations`` rounds."""
    ranks = graph.pagerank(link_edges(spark, data_dir), iterations)
    return ranks.select("page", "rank")


def page_click_depth(spark: SparkSession, data_dir: str, start: str = "/") -> DataFrame:
    """Fewest clicks from the start page to every page; null where no path leads."""
    return graph.click_depths(link_edges(spark, data_dir), start)


def run_pagerank(spark: SparkSession, input_path: str, iterations: int, output_path: str) -> None:
    """Job entry point: link lines (text files) to a Parquet ``(page, rank)`` table."""
    edges = graph.parse_edges(formats.read_lines(spark, input_path))
    graph.pagerank(edges, iterations).write.mode("overwrite").parquet(output_path)
