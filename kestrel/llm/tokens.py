"""Vectorised word hashing over Arrow text columns, shared by the corpus operators.

Every function takes a whole column of texts at once and works on its bytes with
numpy, so the cost is a few operations per word instead of a Python object each.
A null text counts as a text without words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
#: Text bytes handled at once; a longer text is handled alone, whole.
CHUNK_BYTES = 4 << 20

_ODD_1, _ODD_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15


def byte_table(lower: bool = False, separators: bytes = SEPARATORS) -> np.ndarray:
    """For each byte, the byte it counts as; 0 separates words. `lower` folds A-Z only."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 1
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(33))
    values *= _ODD_1
    values ^= values >> np.uint64(33)
    values *= _ODD_2
    values ^= values >> np.uint64(33)
    return values


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text starts in them, ending with their length."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes (8 spare ones at the end), starts and ends of all words, and each text's first word."""
    data, offsets = text_bytes(texts)
    folded = np.zeros(len(data) + 8, np.uint8)
    folded[: len(data)] = table[data]
    inside = folded[: len(data) + 1] != 0
    change = inside[1:] != inside[:-1]
    first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    first[1:] = change & inside[1:]
    last[1:] = change & inside[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = inside[edges]
    inner = offsets[(offsets > 0) & (offsets <= len(data))]
    last[inner] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return folded, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and each text's first word, ending with the count."""
    folded, starts, ends, first = word_spans(texts, table)
    return span_hashes(folded, starts, ends), first


def span_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; `folded` needs 8 spare bytes at its end."""
    eight = np.ndarray((len(folded) - 7,), "<u8", folded, strides=(1,))
    keep = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    left = ends - starts
    hashes = mix(eight[starts] & keep[np.minimum(left, 8)])
    at = np.flatnonzero(left > 8)
    step = 8
    while len(at):
        part = eight[starts[at] + step] & keep[np.minimum(left[at] - step, 8)]
        hashes[at] = mix(hashes[at] * np.uint64(_BASE) + part + np.uint64(step))
        step += 8
        at = at[left[at] > step]
    return hashes


def rolling_hashes(values: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of every run of `size` values, by doubling run lengths."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    done, result, power, block = 0, None, base, values
    length = 1
    while length <= size:
        if size & length:
            # `result` covers `done` values; append the block that follows them.
            part = block[done:]
            result = block if result is None else result[: len(part)] * np.uint64(power) + part
            done += length
        block = block[:-length] * np.uint64(power) + block[length:] if len(block) > length else block[:0]
        power = power * power % (1 << 64)
        length *= 2
    return result[: len(values) - size + 1]


def runs_within(first: np.ndarray, size: int) -> np.ndarray:
    """Mask of the runs of `size` words that lie in one text, for each start of a run."""
    total = int(first[-1])
    if total < size:
        return np.zeros(0, bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return owner[: total - size + 1] == owner[size - 1 :]
