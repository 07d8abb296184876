"""Remove word passages that occurred before, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import text_or_empty
from kestrel.llm.tokens import byte_table, mix, rolling_hashes, runs_within, text_chunks, word_hashes

#: Bytes of text whose windows one bucket holds on average.
BUCKET_BYTES = 12 << 20
#: Text bytes whose windows are compared before they are sent.
LOCAL_BYTES = 8 << 20
#: Windows that one bucket may hold; more are split by the windows' own hashes.
BUCKET_WINDOWS = 4 << 20

#: Runs of neighbouring windows: where each starts, its length, and every window's hash.
#: In rows of kind "seen" the windows are known to be repeats and have no hashes.
RUN_SCHEMA = "bucket long, seen boolean, doc_ids binary, starts binary, lengths binary, hashes binary"
REPEAT_SCHEMA = "doc_id long, start int, length int"


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of `size` values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :])


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Heads and lengths of the stretches in which every key stays the same."""
    change = np.ones(len(keys[0]), bool)
    change[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    heads = np.flatnonzero(change)
    return heads, np.diff(np.r_[heads, len(change)])


def _expand(heads: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of the stretches, in their order."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(heads - (ends - lengths), lengths)


def _repeats(hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mask of the windows whose hash also occurs at a smaller (doc_id, start)."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    twin = np.zeros(len(order) + 1, bool)
    twin[1:-1] = same
    shared = order[twin[1:] | twin[:-1]]
    shared = shared[np.lexsort((starts[shared], doc_ids[shared], hashes[shared]))]
    later = np.zeros(len(hashes), bool)
    # Equal positions are one place that the table lists twice: neither repeats the other.
    keys = hashes[shared]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(shared) else np.zeros(0, int)
    first = np.repeat(shared[heads], np.diff(np.r_[heads, len(shared)]))
    later[shared] = (doc_ids[shared] != doc_ids[first]) | (starts[shared] != starts[first])
    return later


def _windows(chunk: pa.RecordBatch, table: np.ndarray, window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Every window of a chunk: its text, first word in that text, hash and bucket.

    The smallest hash of the shorter runs of words inside a window picks its
    bucket, so equal windows get the same one, and neighbours mostly share it.
    """
    words, first = word_hashes(chunk.column("text"), table)
    inside = np.flatnonzero(runs_within(first, window))
    if not len(inside):
        return (inside,) * 4
    inner = max(1, 2 * window // 5)
    owner = np.searchsorted(first, inside, "right") - 1
    anchor = sliding_minimum(mix(rolling_hashes(words, inner)), window - inner + 1)[inside]
    hashes = mix(rolling_hashes(words, window))[inside]
    return owner, (inside - first[owner]).astype(np.int32), hashes, (mix(anchor) % np.uint64(buckets)).astype(np.int64)


def crowded_buckets(docs: DataFrame, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets with more than `BUCKET_WINDOWS` windows, ascending, and in how many parts to split each.

    A passage that a large share of all documents hold, each with other words around it,
    draws windows of all of them into few buckets. A window counts once a chunk. There
    is at most one such bucket for every `BUCKET_WINDOWS` words of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table()
        for chunk in text_chunks(batches, limit=LOCAL_BYTES):
            _, _, hashes, bucket = _windows(chunk, table, window, buckets)
            held = np.unique(bucket[np.unique(hashes, return_index=True)[1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in held], names=["bucket", "windows"])

    counts = docs.select("text").mapInArrow(count, "bucket long, windows long").groupBy("bucket").agg(F.sum("windows").alias("windows"))
    crowded = counts.where(F.col("windows") > BUCKET_WINDOWS).orderBy("bucket").toArrow()
    return crowded["bucket"].to_numpy(), 1 + 2 * crowded["windows"].to_numpy() // BUCKET_WINDOWS


def window_runs(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Hash every window of `window` words and deal the windows into buckets.

    Equal windows meet in one bucket, and positions are written once per run of
    neighbours in the same one. Crowded buckets are split further, by the hash of
    the whole window. A window that repeats within the chunk is only reported as
    seen: however common a passage is, a chunk sends it once.
    """
    crowded, parts = crowded_buckets(docs, window, buckets)
    split = docs.sparkSession.sparkContext.broadcast((crowded, parts, buckets + np.cumsum(parts) - parts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table()
        crowded, parts, new = split.value
        for number, chunk in enumerate(text_chunks(batches, limit=LOCAL_BYTES)):
            owner, starts, hashes, bucket = _windows(chunk, table, window, buckets)
            if not len(owner):
                continue
            doc_ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)[owner]
            later = _repeats(hashes, doc_ids, starts)
            if len(crowded):
                at = np.minimum(np.searchsorted(crowded, bucket), len(crowded) - 1)
                bucket = np.where(crowded[at] == bucket, new[at] + (hashes % parts[at].astype(np.uint64)).astype(np.int64), bucket)
            # Seen windows pass through any bucket; the chunk's number spreads them.
            bucket[later] = (number * 7919 + int(doc_ids[0])) % buckets
            place = np.arange(len(owner)) - starts
            heads, lengths = _runs(bucket, later, owner, place)
            order = np.lexsort((heads, later[heads], bucket[heads]))
            heads, lengths = heads[order], lengths[order]
            groups = np.r_[_runs(bucket[heads], later[heads])[0], len(heads)]
            columns: list[list] = [[] for _ in range(6)]
            for a, b in zip(groups[:-1], groups[1:], strict=True):
                own, seen = heads[a:b], bool(later[heads[a]])
                values = b"" if seen else hashes[_expand(own, lengths[a:b])].tobytes()
                row = (bucket[own[0]], seen, doc_ids[own].tobytes(), starts[own].tobytes(), lengths[a:b].astype(np.int32).tobytes(), values)
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 4]
            names = ["bucket", "seen", "doc_ids", "starts", "lengths", "hashes"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(deal, RUN_SCHEMA)


def repeated_windows(runs: DataFrame) -> DataFrame:
    """Count the windows of each bucket by hash; return runs of those that occurred before."""

    def count(table: pa.Table) -> pa.Table:
        def read(name: str, kind: type, rows: pa.Table) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name].to_pylist()), kind)

        def positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return read("doc_ids", np.int64, rows), read("starts", np.int32, rows), read("lengths", np.int32, rows)

        known = positions(table.filter(table["seen"]))
        fresh = table.filter(pa.compute.invert(table["seen"]))
        doc_ids, starts, lengths = positions(fresh)
        every = np.repeat(doc_ids, lengths)
        at = _expand(starts.astype(np.int64), lengths).astype(np.int32)
        later = _repeats(read("hashes", np.uint64, fresh), every, at)
        every, at = every[later], at[later]
        heads, sizes = _runs(every, at - np.arange(len(at))) if len(at) else (np.zeros(0, int), np.zeros(0, int))
        found = [np.r_[every[heads], known[0]], np.r_[at[heads], known[1]], np.r_[sizes, known[2]].astype(np.int32)]
        return pa.table(found, names=["doc_id", "start", "length"])

    return runs.groupBy("bucket").applyInArrow(count, REPEAT_SCHEMA)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a window of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    document; windows are judged on the input, not on what is left. Returns
    doc_id, text (the words that stay, joined by one space), n_words (before)
    and n_removed, one row per input row. A text that is null, empty or shorter
    than a window loses nothing. Rows that repeat a doc_id and its text stand
    for one document; different texts under one doc_id are judged as
    one place each, so the doc_id should be a key. Rows without a doc_id are
    neither compared nor changed. An empty table gives an empty result.

    Every window is compared by a 64-bit Rabin-Karp hash within a bucket that a
    second hash picks. Overlapping windows merge into maximal intervals before
    any word is removed.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = window_runs(rows.where("doc_id is not null"), window, 1 + size // BUCKET_BYTES)
    repeats = repeated_windows(runs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("runs"), strict=True):
                words = text.encode().split()
                counts.append(len(words))
                if own.is_valid:
                    spans = own.values.flatten()
                    edges = np.zeros(len(words) + 1, np.int64)
                    begin = spans[0].to_numpy()
                    np.add.at(edges, np.minimum(begin, len(words)), 1)
                    np.add.at(edges, np.minimum(begin + spans[1].to_numpy() + window - 1, len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    return rows.join(repeats, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
