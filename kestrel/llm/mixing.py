"""Mix sources to target weights along a low-discrepancy schedule of equal token blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import BUCKET_ROWS, WORD, numbered, running_starts, saved
from kestrel.llm.tokens import byte_table, text_bytes, text_chunks, word_spans

#: Fraction of the golden ratio: its multiples fill the unit interval most evenly.
GOLDEN = (math.sqrt(5) - 1) / 2
SLOTS_PER_ROUND = 1 << 16


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2
) -> dict[str | None, float]:
    """Split `share` of all words over the sources by weight.

    Sources take the weights in code-point order, repeating them, null last. A
    target stops at `max_repeats` times the source's size, and the excess is
    shared again by weight until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(order):
        unit = left / sum(weight[s] for s in order if s not in targets)
        full = [s for s in order if s not in targets and weight[s] * unit > max_repeats * sizes[s]]
        for s in full or [s for s in order if s not in targets]:
            targets[s] = float(max_repeats * sizes[s]) if full else weight[s] * unit
            left -= targets[s]
    return targets


def schedule_slots(spark, n_slots: int, shares: Sequence[float]) -> DataFrame:
    """Slots of the mix in training order: slot, source_no and rank among the source's slots.

    Slot i takes the source whose span of the cumulative shares holds the
    fractional part of i times the golden ratio, so each source comes up at
    even distances and close to its share in every stretch of the schedule.
    """
    chosen = [i for i, share in enumerate(shares) if share > 0]
    total = sum(shares)
    edges = [0.0]
    for i in chosen:
        edges.append(edges[-1] + shares[i] / total)
    edges = [*edges[:-1], 1.0, 2.0]
    low, high = F.col("slot") % SLOTS_PER_ROUND, F.floor(F.col("slot") / SLOTS_PER_ROUND)
    # Two small products keep the fraction exact for very large slot numbers.
    point = low * F.lit(GOLDEN) + high * F.lit(SLOTS_PER_ROUND * GOLDEN % 1)
    slots = spark.range(n_slots).select(F.col("id").alias("slot")).withColumn("point", point - F.floor(point)).withColumn("round", high)
    picked = Bucketizer(splits=edges, inputCol="point", outputCol="pick").transform(slots)
    numbered = picked.select("slot", "round", F.array(*map(F.lit, chosen))[F.col("pick").cast("int")].alias("source_no"), F.lit(1).alias("one"))
    return running_starts(numbered, "source_no", "round", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    seed: int = 17,
    row: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Plan a training mix; returns (documents, pieces).

    `documents` has one row per input row: row (a number of this run), doc_id,
    source, size (words), source_size and target (words the mix should take from
    the source). `pieces` is the mix itself: slot (training order), position (words
    of the slot before this piece), row, doc_id, first_word and n_words, the part of
    the document that the slot takes. `row` names a column that numbers the rows
    already. `mix_texts` gives the pieces with their texts.

    Each source's documents are put in an order shuffled by `seed` and cut into
    blocks of `block_words` words; its k-th slot takes its k-th block, starting
    over for another pass, at most `max_repeats` passes in all. Reruns agree. A
    null text has size 0 and a null source is a source of its own. Rows that
    repeat are separate documents. An empty table gives two empty results. Only
    one number per source is held by the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    sized = saved(docs.select("doc_id", "source", size.alias("size"), number.alias("row")))
    totals = {r["source"]: (r["size"], r["rows"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, weights, share, max_repeats) if totals else {}
    names = sorted(targets, key=lambda s: (s is None, s or ""))
    catalogue = spark.createDataFrame(
        [(i, s, totals[s][0], targets[s], 1 + totals[s][1] // BUCKET_ROWS) for i, s in enumerate(names)],
        "source_no int, name string, source_size long, target double, buckets long",
    )
    known = sized.join(F.broadcast(catalogue), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    documents = known.select("row", "doc_id", "source", "size", "source_size", "target")
    if not sum(targets.values()):
        none = F.lit(0).cast("long")
        return documents, documents.select(none.alias("slot"), none.alias("position"), "row", "doc_id", none.alias("first_word"), none.alias("n_words")).limit(0)

    draw = F.xxhash64("doc_id", "size", F.lit(seed))
    shuffled = known.where("size > 0").withColumn("draw", draw).withColumn("bucket", F.pmod(F.xxhash64("draw"), F.col("buckets")))
    laid = running_starts(shuffled, "source_no", "bucket", ["draw", "doc_id", "row"], "size", "start")
    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1)))
    block = F.lit(block_words)
    blocks = (
        laid.withColumn("pass", passes)
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .where(F.col("start") < F.col("target") + 64 * block)
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
        .withColumn("from", F.greatest("start", F.col("rank") * block))
        .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("rank") + 1) * block))
        .withColumn("position", F.col("from") - F.col("rank") * block)
        .select("source_no", "rank", "position", "row", "doc_id", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    )
    slots = schedule_slots(spark, math.ceil(sum(targets.values()) / block_words), [targets[s] for s in names])
    return documents, slots.join(blocks, ["source_no", "rank"]).select("slot", "position", "row", "doc_id", "first_word", "n_words")


def mix_texts(docs: DataFrame, **settings) -> DataFrame:
    """The training mix with its texts: slot, position, doc_id, first_word, n_words and text.

    The pieces of a slot, in order of position, are its block. Each keeps the white
    space after its words, and a document's first piece also what comes before them,
    so all pieces of a document make up its text. `settings` are those of `mix_sources`.
    """
    rows = numbered(docs.select("doc_id", "source", "text"))
    numbers = ["slot", "position", "first_word", "n_words"]
    cuts = mix_sources(rows, row="row", **settings)[1].groupBy("row").agg(F.collect_list(F.struct(*numbers)).alias("cuts"))
    table = byte_table()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts, lists = chunk.column("text"), chunk.column("cuts")
            data, offsets = text_bytes(texts)
            _, starts, _, first = word_spans(texts, table)
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            columns = dict(zip(numbers, lists.flatten().flatten()))
            begin = first[owner] + columns["first_word"].to_numpy()
            end = begin + columns["n_words"].to_numpy()
            starts = np.append(starts, len(data))
            left = np.where(begin == first[owner], offsets[owner], starts[begin])
            right = np.where(end == first[owner + 1], offsets[owner + 1], starts[end])
            whole = data.tobytes()
            pieces = pa.array([whole[a:b] for a, b in zip(left.tolist(), right.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [columns["slot"], columns["position"], chunk.column("doc_id").take(pa.array(owner)), columns["first_word"], columns["n_words"], pieces],
                names=["slot", "position", "doc_id", "first_word", "n_words", "text"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("row", "doc_id", "text").join(cuts, "row").select("doc_id", "text", "cuts").mapInArrow(
        cut, f"slot long, position long, doc_id {kind}, first_word long, n_words long, text string"
    )


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each document with `taken`, the words that the mix takes from it, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
