"""Exact duplicate removal with counting quotient filters and byte verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import saved, text_or_empty

#: Fingerprints that one merged filter block holds on average.
BLOCK_FINGERPRINTS = 1 << 16

FILTER_SCHEMA = "block long, remainders binary, counts binary"


def _sum_runs(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with their counts added up."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    heads = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    return values[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def partition_filters(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """A counting quotient filter for each partition of a column of 64-bit fingerprints.

    The highest `quotient_bits` bits of a fingerprint are its quotient and choose
    the block; the rest is its remainder. A block is a row with its remainders in
    order and how often each occurred, so nothing of a fingerprint is lost.
    """
    shift = 64 - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            values, counts = _sum_runs(values, np.ones(len(values), np.int64))
            blocks = (values >> np.uint64(shift)).astype(np.int64) if quotient_bits else np.zeros(len(values), np.int64)
            remainders = values & np.uint64((1 << shift) - 1)
            heads = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else np.zeros(0, int)
            spans = list(zip(heads, np.r_[heads[1:], len(blocks)], strict=True)) if len(heads) else []
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(blocks[heads]),
                    pa.array([remainders[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
                ],
                names=["block", "remainders", "counts"],
            )

    return fingerprints.mapInArrow(build, FILTER_SCHEMA)


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the partitions' filters block by block; return fingerprints that occur more than once."""
    shift = 64 - quotient_bits

    def merge(table: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
        values, counts = _sum_runs(remainders, counts)
        block = table["block"][0].as_py()
        repeated = values[counts > 1] | np.uint64(block << shift if quotient_bits else 0)
        return pa.table({"fingerprint": repeated.view(np.int64)})

    return filters.groupBy("block").applyInArrow(merge, "fingerprint long")


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical, byte by byte.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    equal texts), group_size (rows with that text), kept (doc_id equals keep_id)
    and text_sha256. A null text counts as empty. Rows that repeat a doc_id and
    its text count as members of their group, and all repeats of the kept doc_id
    are marked kept. A null doc_id never wins over another; a group without any
    doc_id keeps all its rows. An empty table gives an empty result.

    Only texts whose fingerprint is counted more than once are compared; a text
    that a large share of the rows hold is combined within each task first.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    quotient_bits = max(0, (rows.count() // BLOCK_FINGERPRINTS).bit_length())
    filters = partition_filters(rows.select(F.xxhash64("text")), quotient_bits)
    repeated = saved(repeated_fingerprints(filters, quotient_bits))
    groups = saved(
        rows.withColumn("fingerprint", F.xxhash64("text"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    hashed = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
