"""Group near copies with a chosen-path set-similarity join.

Documents are sets of word shingles. A tree of nodes branches them by selected
minwise tokens: two documents go on together as often as their sets are alike.
Nodes with little left to compare are compared exhaustively, others branch on,
and independent trees repeat the search so that hardly a similar pair is missed
by all. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connect
from kestrel.llm.labelled import quoted_fields
from kestrel.llm.tables import packed, saved, task_count
from kestrel.llm.tokens import byte_table, mix, rolling_hashes, runs_within, text_chunks, word_hashes

#: Minwise tokens of a document.
SIGNATURE = 64
#: Pairs that agree on fewer of them are not compared in full. A pair at a
#: similarity of 0.75 agrees on 48 of 64 on average, and on fewer than 28 once in 40 million times.
MIN_AGREEMENT = 28
#: Rare shingles of a document that tell whether a pair has met before.
HEAD = 64


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of every text, text by text, and where each text's start.

    Words are lower-cased (A-Z). A text with fewer words than `size` is one shingle.
    """
    words, first = word_hashes(texts, byte_table(lower=True))
    starts = np.flatnonzero(runs_within(first, size))
    shingles, owner = mix(rolling_hashes(words, size))[starts], np.searchsorted(first, starts, "right") - 1
    for short in range(1, size):
        texts_at = np.flatnonzero(np.diff(first) == short)
        if len(texts_at):
            whole = mix(rolling_hashes(words, short)[first[texts_at]] + np.uint64(short))
            shingles, owner = np.r_[shingles, whole], np.r_[owner, texts_at]
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, size: int, seed: int = 29) -> DataFrame:
    """Each document's number of shingles, 128 bits that identify its set, and its minwise tokens."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, first = shingle_sets(chunk.column("text"), size)
            counts = np.diff(first)
            filled = np.flatnonzero(counts)
            tokens = np.zeros((len(counts), SIGNATURE), np.int32)
            marks = np.zeros((2, len(counts)), np.uint64)
            if len(filled):
                heads = first[:-1][filled]
                for i, factor in enumerate(factors):
                    tokens[filled, i] = np.minimum.reduceat(((shingles * factor) >> np.uint64(32)).astype(np.uint32), heads).view(np.int32)
                marks[0, filled] = np.add.reduceat(mix(shingles + np.uint64(1)), heads)
                marks[1, filled] = np.add.reduceat(mix(shingles + np.uint64(2)), heads)
            columns = [
                chunk.column("doc_id"),
                pa.array(counts.astype(np.int64)),
                *(pa.array(m.view(np.int64)) for m in marks),
                pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * SIGNATURE), pa.array(tokens.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_1", "set_2", "tokens"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_1 long, set_2 long, tokens array<int>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Every document's shingles: id and shingles, with the columns besides doc_id and text."""
    others = docs.drop("doc_id", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, first = shingle_sets(chunk.column("text"), size)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            columns = [chunk.column("doc_id"), sets, *map(chunk.column, names)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "shingles", *names])

    names = others.columns
    return docs.mapInArrow(build, ", ".join(["id long, shingles array<long>", *filter(None, [quoted_fields(others)])]))


def _alike(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Sizes and minwise tokens rule out most others."""

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    agreement = F.aggregate(F.zip_with("tokens_a", "tokens_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    likely = (
        pairs.join(side("a", "n", "tokens"), "a")
        .join(side("b", "n", "tokens", "shingles"), "b")
        .where(_alike(smaller, smaller, larger, percent))
        .where(agreement >= MIN_AGREEMENT)
        .select("a", "b", "n_b", "shingles_b")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    full = likely.join(side("a", "n", "shingles"), "a")
    return full.where(_alike(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _branch(members: DataFrame, tokens: DataFrame, coordinates: list[Column]) -> DataFrame:
    """Members of the next nodes: each node picks minwise tokens, and equal values stay together."""
    child = [F.xxhash64("node", c, F.get("tokens", c)) for c in coordinates]
    return members.join(tokens, "id").select(F.explode(F.array(*child)).alias("node"), "id")


def _shared(members: DataFrame) -> DataFrame:
    """Members of nodes that hold two documents or more, with the node's pivot."""
    pivot = F.min(F.struct(F.xxhash64("node", "id").alias("draw"), "id"))["id"]
    nodes = members.groupBy("node").agg(F.count("*").alias("size"), pivot.alias("pivot")).where("size > 1")
    return packed(members.join(nodes, "node").select("node", "id", "pivot"))


def _crossing(members: DataFrame, key: str, room: Column | None = None) -> DataFrame:
    """Pairs of members with an equal key in different components, each once.

    `room` may rule out pairs by columns of one member and those of the other, whose
    names end in _other.

    Per key, members of the most frequent component meet only the others, so a
    large group that is connected already costs one comparison a member.
    """
    groups = members.groupBy(key, "component").agg(F.count("*").alias("n"))
    keys = groups.groupBy(key).agg(F.max_by("component", F.struct("n", "component")).alias("most"), F.count("*").alias("parts")).where("parts > 1")
    open_members = members.join(keys, key)
    extra = [] if room is None else [F.col(c).alias(f"{c}_other") for c in ("n", "left", "head")]
    others = open_members.where("component != most").select(key, F.col("id").alias("other"), F.col("component").alias("apart"), *extra)
    pairs = open_members.join(others, key).where("component != apart")
    if room is not None:
        pairs = pairs.where(room)
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each member, as many as two similar sets can't both be without.

    Shingles found in one component only count as the rarest: members of different
    components don't share them, so they are counted but not returned. `left` is how many
    shingles of the member are as common as this one or more, and `head` has the
    first of those returned.
    """
    shingles = members.join(sets.select("id", "n", "shingles"), "id").select("id", "component", "n", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("documents"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = shingles.join(counts.where("low < high").select("shingle", "documents"), "shingle")
    ordered = Window.partitionBy("id").orderBy("documents", "shingle")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = shared.withColumns({"place": F.row_number().over(ordered), "all": F.count("*").over(whole)})
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = placed.withColumn("rank", F.col("n") - F.col("all") + F.col("place")).where(F.col("rank") <= needed)
    # Places up to HEAD keep the list short, however long the text.
    head = F.collect_list(F.when(F.col("place") <= HEAD, F.col("shingle"))).over(whole)
    return rare.select("id", "component", "shingle", "n", (F.col("n") - F.col("rank") + 1).alias("left"), head.alias("head"))


def similar_links(docs: DataFrame, sets: DataFrame, size: int, percent: int, trees: int, node_pairs: int, max_depth: int) -> DataFrame:
    """Links that connect all similar sets: every similar pair is linked, directly or by others.

    `sets` has id, n and tokens of distinct sets. In each node, all members are
    compared with one pivot, which joins most of a tight group at a cost of one
    comparison a member. Members in different components are then compared with each
    other if that takes at most `node_pairs` comparisons; larger nodes branch on.
    What is still together at `max_depth` are large groups of half-similar sets,
    which branching hardly parts. An exact rule settles them: similar sets
    share one of their rarest shingles.
    """
    roots = [F.xxhash64(F.lit(i), F.get("tokens", F.lit(i))) for i in range(trees)]
    members = _shared(sets.select(F.explode(F.array(*roots)).alias("node"), "id"))
    wanted = sets.join(members.select("id").distinct(), "id")
    known = full_sets(docs.join(wanted.withColumnRenamed("id", "doc_id"), "doc_id"), size)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = known.repartition(parts, "id").persist(StorageLevel.DISK_ONLY)
    # Joins use the partitioning of a cached table only once it is filled.
    known.count()
    links = None
    for depth in range(max_depth + 1):
        tasks = task_count(members)
        star = members.where("id != pivot").select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
        found = confirmed(star.coalesce(tasks), known, percent)
        component = packed(connect(found if links is None else links.unionAll(found)))
        links = component.select(F.col("id").alias("a"), F.col("component").alias("b"))
        placed = members.join(component, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component")).coalesce(tasks)
        groups = placed.groupBy("node", "component").agg(F.count("*").alias("n")).coalesce(tasks)
        crossing = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
        open_nodes = groups.groupBy("node").agg(crossing.alias("crossing")).where("crossing > 0").coalesce(tasks)
        mixed = packed(placed.join(open_nodes, "node").coalesce(tasks))
        few = mixed.where(F.col("crossing") <= node_pairs).select("node", "id", "component")
        many = mixed.where(F.col("crossing") > node_pairs).select("node", "id", "component")
        pairs = _crossing(few, "node")
        if depth == max_depth:
            rare = saved(_rare_shingles(many.select("id", "component").distinct(), known, percent))
            # Two sets have at most `left` shingles in common from the first shared one on.
            room = _alike(F.least("left", "left_other"), F.col("n"), F.col("n_other"), percent)
            # They meet at the first they share, not again at every other.
            met = F.get(F.array_intersect("head", "head_other"), F.lit(0))
            room = room & (F.coalesce(met, F.col("shingle")) == F.col("shingle"))
            pairs = pairs.unionAll(_crossing(rare, "shingle", room)).distinct()
        links = packed(links.unionAll(confirmed(pairs, known, percent)))
        if depth == max_depth or many.isEmpty():
            break
        picks = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(SIGNATURE)).cast("int") for i in range(2)]
        members = _shared(_branch(many, known.select("id", "tokens"), picks).distinct())
    known.unpersist()
    return links


def find_near_copies(
    docs: DataFrame, shingle: int = 5, percent: int = 75, trees: int = 12, node_pairs: int = 500, max_depth: int = 2
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of `percent` or more of their shingle sets.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (doc_id equals
    component_id). A text that is null or has no word has an empty set and is
    linked with nothing; one with fewer words than a shingle is one shingle.
    Rows that repeat a doc_id share a component, also if their texts differ. A row
    without a doc_id belongs to the component of an equal set, links nothing else,
    and is kept only if there is none. An empty table gives an empty result.

    Equal sets are one member of the search, however many documents have them. A
    pair at a similarity of exactly 0.75 is in one node at the root of a tree three
    times out of four, so twelve trees miss it once in 17 million times. In nodes
    with more than `node_pairs` open pairs it can also part while they branch, and
    is then missed about once in a million times.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(signatures(rows, shingle))
    identity = ["n_shingles", "set_1", "set_2"]
    sets = saved(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*identity)
        .agg(F.min(F.struct("doc_id", "tokens")).alias("first"))
        .select(*identity, F.col("first.doc_id").alias("id"), "first.tokens")
    )
    links = similar_links(rows, sets.select("id", F.col("n_shingles").alias("n"), "tokens"), shingle, percent, trees, node_pairs, max_depth)
    component = packed(connect(links))
    placed = sets.join(component, "id", "left").select(*identity, F.coalesce("component", "id").alias("component_id"))
    nearest = F.coalesce("component_id", "doc_id")
    return signed.join(placed, identity, "left").select(
        "doc_id", "n_shingles", nearest.alias("component_id"), F.col("doc_id").eqNullSafe(nearest).alias("kept")
    )
