"""Audit how filters of a corpus interact: what each removes under every order of applying them.

Documents are counted by the set of filters that they fail. For each part of the
corpus these counts form a decision diagram with one level per filter. Swapping
two neighbouring levels gives the diagram of the next order, and the path on
which every filter passes has the steps of that order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import text_or_empty

SPACES = " \t\n\x0b\x0c\r"


def default_filters() -> dict[str, Column]:
    """Failure conditions by letter, over the columns text, n_words and n_distinct of a document."""
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    return {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * capitals > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Documents of each part by the filters they fail: part, failed, documents, good and toxic.

    `part` is the source, empty if null. Bit i of `failed` stands for filter i of
    `filters`, and the bit after the last for copies: a document fails it if one
    with a smaller doc_id has the same text. Equal texts of one part are counted
    together before the first of them is looked up, so a text that many documents
    share is a few rows by then.
    """
    words = F.split(F.btrim(F.col("text"), F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    blank = F.btrim(F.col("text"), F.lit(SPACES)) == ""
    counted = (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_or_empty().alias("text"))
        .withColumn("words", F.when(~blank, words).otherwise(F.array().cast("array<string>")))
        .withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
    )
    failed = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    unmarked = {"good": False, "toxic": False}
    rows = counted.select("doc_id", "part", F.sha2("text", 256).alias("digest"), failed.alias("failed")).join(marks, "doc_id", "left").fillna(unmarked)
    groups = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first_id"), "part", "good", "toxic"))
    firsts = (F.col("place") == 1).cast("long")
    copies = F.col("failed").bitwiseOR(F.lit(1 << len(filters)))
    kinds = F.array(
        F.struct(F.col("failed").alias("failed"), firsts.alias("n")), F.struct(copies.alias("failed"), (F.col("n") - firsts).alias("n"))
    )
    split = groups.withColumn("place", place).select("part", "good", "toxic", F.inline(kinds))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") * F.col("good").cast("long")).alias("good"),
        F.sum(F.col("n") * F.col("toxic").cast("long")).alias("toxic"),
    )


class Diagram:
    """A decision diagram over filters whose leaves are counts. Equal nodes are shared.

    A node is a number; `children` has the nodes for passing and failing the filter
    of its level, and `totals` the counts of all documents that come through it.
    """

    def __init__(self, levels: int, counts: Mapping[int, tuple[int, ...]], width: int):
        self.children: list[tuple[int, int] | None] = []
        self.totals: list[tuple[int, ...]] = []
        self._known: dict[tuple, int] = {}
        layer = [self._add(None, counts.get(failed, (0,) * width)) for failed in range(1 << levels)]
        while len(layer) > 1:
            # The halves differ in the highest bit left, so the last filter is just above the leaves and the first one at the root.
            half = len(layer) // 2
            layer = [self._join(a, b) for a, b in zip(layer[:half], layer[half:], strict=True)]
        self.root = layer[0]

    def _add(self, children: tuple[int, int] | None, total: tuple[int, ...]) -> int:
        key = (children, None if children else total)
        if key not in self._known:
            self._known[key] = len(self.totals)
            self.children.append(children)
            self.totals.append(total)
        return self._known[key]

    def _join(self, passed: int, failed: int) -> int:
        return self._add((passed, failed), tuple(a + b for a, b in zip(self.totals[passed], self.totals[failed], strict=True)))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the one below it."""
        done: dict[int, int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.children[node]
                if depth < level:
                    done[node] = self._join(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    (both, second), (first, neither) = self.children[passed], self.children[failed]
                    done[node] = self._join(self._join(both, first), self._join(second, neither))
            return done[node]

        self.root = rebuilt(self.root, 0)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Counts kept and removed by each filter, from the first level down."""
        node = self.root
        while self.children[node]:
            node, failed = self.children[node]
            yield self.totals[node], self.totals[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions to swap with the next one, in turn, to pass through every order of n things once."""
    if n < 2:
        return
    for i, swap in enumerate([*neighbour_swaps(n - 1), None]):
        yield from range(n - 1) if i % 2 else range(n - 2, -1, -1)
        if swap is not None:
            yield swap if i % 2 else swap + 1


def _orders(diagram: Diagram, names: Sequence[str]) -> Iterator[tuple[str, list]]:
    """Every order of the filters with its steps."""
    order = list(names)
    yield "".join(order), list(diagram.steps())
    for at in neighbour_swaps(len(names)):
        diagram.swap(at)
        order[at : at + 2] = reversed(order[at : at + 2])
        yield "".join(order), list(diagram.steps())


AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def audit_orders(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """What each filter removes at each step of every order, from the counts of `count_failures`.

    `names` has one letter per bit of `failed`. A part has one row per set of
    failed filters at most, however many documents it holds.
    """

    def audit(part: pa.Table) -> pa.Table:
        sums = zip(*(part[c].to_pylist() for c in ("documents", "good", "toxic")), strict=True)
        diagram = Diagram(len(names), dict(zip(part["failed"].to_pylist(), sums, strict=True)), 3)
        orders = list(_orders(diagram, names))
        shapley, failing, alone = dict.fromkeys(names, 0), {}, {}
        for order, steps in orders:
            for name, (_, removed) in zip(order, steps, strict=True):
                shapley[name] += removed[0]
            # A filter removes all that fail it if it comes first, and only what no other removes if it comes last.
            failing[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
        rows = [
            (order, i + 1, kept[0], removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2], shapley[name])
            for order, steps in orders
            for i, (name, (kept, removed)) in enumerate(zip(order, steps, strict=True))
        ]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.string(), pa.int32(), *[pa.int64()] * 7], strict=True)]
        fields = [f.split()[0] for f in AUDIT_SCHEMA.split(", ")]
        return pa.table([pa.array([part["part"][0].as_py()] * len(rows), pa.string()), *columns], names=fields)

    return counts.groupBy("part").applyInArrow(audit, AUDIT_SCHEMA)


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """Apply filters in every order, part by part of the corpus, and report what each step removes.

    `filters` maps letters to failure conditions, see `default_filters`; one that is
    null doesn't fail. One more filter, named `copies`, removes texts that a document
    with a smaller doc_id has. Keep them few: a part has n! * n rows for n filters.

    Returns part (the source; null becomes empty), filter_order, step (from 1),
    kept and removed (documents after and at this step), redundant (failing this
    filter, but removed before), unique_fails (failing this one only), good_lost
    and toxic_lost (removed here, by label) and shapley (removed by this filter,
    summed over all orders).

    A null text counts as empty. Rows that repeat a doc_id and its text are copies
    of the first one; a row without a doc_id is a copy of any other with its text.
    If labels repeat a doc_id, the larger mark counts; other columns are ignored.
    An empty table gives an empty result.
    """
    filters = default_filters() if filters is None else filters
    return audit_orders(count_failures(docs, labels, filters), [*filters, copies])
