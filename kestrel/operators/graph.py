"""Graph jobs over edge tables ``(src, dst)``: edge parsing, PageRank, click depths, transitive closure.

The iterative jobs keep the loop state as DataFrames and cut the lineage with
``checkpoint()`` every round, so the plan stays one round deep and a lost
executor recomputes at most one round from the checkpoint files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import split_whitespace
from kestrel.session import checkpoint_root


def parse_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """First two white-space separated tokens of each line as ``(src, dst)``."""
    pieces = split_whitespace(col)
    parsed = lines.select(pieces.alias("_p")).where(F.size("_p") >= 2)
    return parsed.select(F.col("_p")[0].alias("src"), F.col("_p")[1].alias("dst"))


def read_edges(spark, path: str) -> DataFrame:
    """Edges from text files of ``src dst`` lines."""
    return parse_edges(spark.read.text(path).withColumnRenamed("value", "line"))


def undirected(edges: DataFrame) -> DataFrame:
    """Every pair in both directions, once."""
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select("src", "dst").unionByName(reverse).distinct()


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Unnormalised PageRank over distinct edges, ``(page, rank)``.

    Every page with an out-link starts at 1.0. Each round a ranked page sends
    ``rank / outdegree`` along each out-link, and the new rank of every page
    that received something is ``(1 - damping) + damping * received``. Pages
    receiving nothing drop out; rank held by pages without out-links is lost.

    The link table is joined with the out-degrees once and persisted. How it is
    partitioned is left to adaptive execution, which splits the links of a page
    that has very many. The contribution sum is a partial
    aggregate, so hub pages with many in-links are combined per task first.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "dst").distinct()
    out_degree = links.groupBy("src").agg(F.count("*").alias("deg"))
    adjacency = links.join(out_degree, "src").persist()
    ranks = out_degree.select(F.col("src").alias("page"), F.lit(1.0).alias("rank"))
    try:
        for _ in range(iterations):
            contributions = adjacency.join(
                ranks.withColumnRenamed("page", "src"), "src"
            ).select(F.col("dst").alias("page"), (F.col("rank") / F.col("deg")).alias("c"))
            ranks = (
                contributions.groupBy("page")
                .agg(F.sum("c").alias("received"))
                .select("page", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"))
                .checkpoint(eager=True)
            )
        return ranks
    finally:
        adjacency.unpersist()


class _Layers:
    """Rows found round by round. A round writes only its own rows, not those known before.

    Layers are merged into one after every ``most`` rounds, so that the plan of a
    long search stays short.
    """

    def __init__(self, first: DataFrame, most: int = 12):
        self.rows = first
        self._layers = 1
        self._most = most

    def add(self, fresh: DataFrame) -> None:
        self.rows = self.rows.unionByName(fresh)
        self._layers += 1
        if self._layers > self._most:
            self.rows = self.rows.checkpoint(eager=True)
            self._layers = 1


def click_depths(edges: DataFrame, start: str) -> DataFrame:
    """Fewest edges from ``start`` to every page of the graph, ``(page, depth)``.

    Breadth-first search: each round follows the links of the pages found in the
    round before and keeps those that are new, so the state is one row per page,
    whatever the number of paths. Pages that can't be reached have a null depth.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint(eager=True)
    pages = links.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    frontier = pages.where(F.col("page") == start).withColumn("depth", F.lit(0)).checkpoint(eager=True)
    reached = _Layers(frontier)
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        linked = links.join(frontier, F.col("src") == F.col("page")).select(F.col("dst").alias("page")).distinct()
        frontier = linked.join(reached.rows, "page", "left_anti").withColumn("depth", F.lit(depth)).checkpoint(eager=True)
        reached.add(frontier)
    return pages.join(reached.rows, "page", "left")


def transitive_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every distinct ``(src, dst)`` joined by a path of one or more edges.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge, removes pairs already known with an anti-join,
    and stops when a round adds nothing. ``(x, x)`` appears only on a cycle.
    """
    checkpoint_root(edges.sparkSession)
    base = edges.select("src", "dst").distinct().checkpoint(eager=True)
    step = base.select(F.col("src").alias("mid"), F.col("dst").alias("next"))
    known = _Layers(base)
    frontier = base
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            break
        extended = (
            frontier.join(step, frontier["dst"] == step["mid"])
            .select(frontier["src"].alias("src"), step["next"].alias("dst"))
            .distinct()
        )
        fresh = extended.join(known.rows, ["src", "dst"], "left_anti").checkpoint(eager=True)
        if fresh.isEmpty():
            break
        known.add(fresh)
        frontier = fresh
    return known.rows
