"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import TASK_ROWS, saved


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The component of every vertex in `links` (a, b): id and component, its smallest vertex.

    Alternates two steps until nothing changes: link every larger neighbour of a
    vertex to the smallest vertex around it, then do the same for its smaller
    neighbours. What is left are stars around the smallest vertices. A vertex
    linked with itself only is not returned. Each step runs in as many tasks as the
    links need, so a small graph writes few shuffle files.
    """
    links, state = saved(_distinct_links(links)), None
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if not count or state == (count, total):
            break
        state = (count, total)
        tasks = 1 + count // TASK_ROWS
        links = links.coalesce(tasks)
        both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        around = links.select(F.inline(both_ways))
        lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _distinct_links(larger.coalesce(tasks)).coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(_distinct_links(smaller.coalesce(tasks)).coalesce(tasks))
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
