"""Find documents that hold benchmark items, whole or with their passages reordered."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import running_starts, saved
from kestrel.llm.tokens import SEPARATORS, byte_table, rolling_hashes, runs_within, text_chunks, word_hashes

#: Text bytes of the benchmark items that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20
#: Bits that pick a place in the quick table of seeds.
QUICK_BITS = 22

LEAK_SCHEMA = "doc_id {0}, item_id {1}, coverage double, n_tokens int, n_tiles int"


def _token_table() -> np.ndarray:
    """Tokens are runs of letters and digits, A-Z in lower case."""
    return byte_table(lower=True, separators=SEPARATORS + string.punctuation.encode())


def _free_runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `size` free tokens start, and their hashes."""
    taken = np.r_[0, np.cumsum(~free)]
    starts = np.flatnonzero(taken[size:] == taken[:-size]) if len(words) >= size else np.zeros(0, int)
    return starts, rolling_hashes(words, size)[starts]


def tile(item: np.ndarray, text: np.ndarray, free: np.ndarray, seed: int) -> tuple[int, int]:
    """Greedy string tiling of an item with the `free` tokens of a text.

    Marks the longest match of tokens that no tile holds yet, again and again, until
    no match of `seed` tokens is left; of equally long ones, the first in the
    item, then the first in the text. Returns the item's tokens in tiles and the number
    of tiles. Matches are looked for by length, with running Karp-Rabin hashes, so
    memory follows the tokens even where both sides repeat one word.
    """
    own, free = np.ones(len(item), bool), free.copy()
    tiles, longest = 0, len(item)

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts, hashes = _free_runs(item, own, size)
        places, known = _free_runs(text, free, size)
        both = np.isin(hashes, known)
        return starts[both], hashes[both], places, known

    while longest >= seed:
        low, high, matches = seed, longest, shared(longest)
        if not len(matches[0]):
            # A match holds shorter ones, so the greatest length is found by halving.
            high, matches = longest - 1, None
            while low <= high:
                middle = (low + high + 1) // 2
                found = shared(middle)
                if len(found[0]):
                    low, matches = middle + 1, found
                    longest = middle
                else:
                    high = middle - 1
            if matches is None:
                break
        starts, hashes, places, known = matches
        order = np.argsort(known, kind="stable")
        places, known = places[order], known[order]
        end = 0
        for start, value in zip(starts.tolist(), hashes, strict=True):
            if start < end:
                continue
            at, last = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
            while at < last:
                taken = np.flatnonzero(~free[places[at] : places[at] + longest])
                if not len(taken):
                    end = start + longest
                    own[start:end] = free[places[at] : places[at] + longest] = False
                    tiles += 1
                    break
                at += np.searchsorted(places[at:last], places[at] + taken[-1] + 1)
        longest -= 1
    return int((~own).sum()), tiles


class _Seeds:
    """Seeds of a block of items that share one seed length, sorted by hash."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.quick = np.zeros(1 << QUICK_BITS, bool)
        self.quick[self.hashes >> np.uint64(64 - QUICK_BITS)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that are seeds of some item."""
        at = np.flatnonzero(self.quick[hashes >> np.uint64(64 - QUICK_BITS)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        return at[self.hashes[place] == hashes[at]]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that hold one of the distinct `hashes`, and in how many places."""
        low = np.searchsorted(self.hashes, hashes, "left")
        count = np.searchsorted(self.hashes, hashes, "right") - low
        ends = np.cumsum(count)
        return np.unique(self.items[np.repeat(low - ends + count, count) + np.arange(ends[-1])], return_counts=True)


@dataclass(frozen=True)
class _Items:
    """Hashed tokens of a block of items, where each item's start, and their seeds by length."""

    words: np.ndarray
    first: np.ndarray
    seeds: dict[int, _Seeds]

    @classmethod
    def of(cls, texts: pa.Array, min_tile: int) -> _Items:
        words, first = word_hashes(texts, _token_table())
        sizes, seeds = np.diff(first), {}
        for seed in sorted({min(min_tile, int(n)) for n in sizes if n}):
            starts = np.flatnonzero(runs_within(first, seed))
            items = np.searchsorted(first, starts, "right") - 1
            own = np.minimum(sizes[items], min_tile) == seed
            seeds[seed] = _Seeds(rolling_hashes(words, seed)[starts[own]], items[own])
        return cls(words, first, seeds)

    def held_by(self, text: np.ndarray, places: np.ndarray, hashes: np.ndarray, seed: int, min_coverage: float) -> Iterator[tuple]:
        """Items of which a text holds enough, from the places and hashes of its known seeds."""
        items, counts = self.seeds[seed].matches(np.unique(hashes))
        sizes = np.diff(self.first)[items]
        # A place with a known seed covers no more than the seed.
        for item, size in zip(*(x[counts * seed >= min_coverage * sizes].tolist() for x in (items, sizes)), strict=True):
            own = self.words[self.first[item] : self.first[item] + size]
            at = places[np.isin(hashes, rolling_hashes(own, seed))]
            edges = np.zeros(len(text) + 2, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + seed, -1)
            free = np.cumsum(edges)[:-1] > 0
            # One token after each stretch stays, to keep stretches apart.
            near = np.flatnonzero(free[:-1] | np.r_[False, free[:-2]])
            covered, tiles = tile(own, text[near], free[near], seed)
            if covered >= min_coverage * size:
                yield item, covered / size, size, tiles


def _leaks(docs: DataFrame, items: pa.Table, schema: str, min_tile: int, min_coverage: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Items.of(items["text"].combine_chunks(), min_tile)
        table = _token_table()
        for chunk in text_chunks(batches):
            words, first = word_hashes(chunk.column("text"), table)
            rows, found = [], []
            for seed, seeds in block.seeds.items():
                starts = np.flatnonzero(runs_within(first, seed))
                hashes = rolling_hashes(words, seed)[starts]
                known = seeds.known(hashes)
                starts, hashes = starts[known], hashes[known]
                # One text at a time, so that memory is bounded by a text and a block of items.
                bounds = np.searchsorted(starts, first)
                for text in np.flatnonzero(np.diff(bounds)).tolist():
                    own = slice(bounds[text], bounds[text + 1])
                    tokens = words[first[text] : first[text + 1]]
                    for leak in block.held_by(tokens, starts[own] - first[text], hashes[own], seed, min_coverage):
                        rows.append(text)
                        found.append(leak)
            item_at, *rest = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id").take(pa.array(rows, pa.int64())),
                    items["item_id"].combine_chunks().take(pa.array(item_at, pa.int64())),
                    *(pa.array(list(x), k) for x, k in zip(rest, (pa.float64(), pa.int32(), pa.int32()), strict=True)),
                ],
                names=["doc_id", "item_id", "coverage", "n_tokens", "n_tiles"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Greedy string tiling covers the item with the longest stretches of tokens
    that it shares with the document, `min_tile` tokens or more each, in any
    order and without overlap. A pair is a leak if tiles cover at least
    `min_coverage` of the item's tokens. Returns doc_id, item_id, coverage,
    n_tokens (of the item) and n_tiles, for leaks only.

    Tokens are runs of letters and digits, A-Z in lower case. An item with fewer
    tokens than `min_tile` must occur whole. Null or empty texts and items have
    no leaks. Repeated documents or items give a row each; null ids are carried
    along. Either table may be empty.

    The benchmark is searched for in blocks of bounded size, each in a pass of
    its own over all documents, so documents are never shuffled and a benchmark
    of any size fits.
    """
    sized = benchmark.select("item_id", "text", F.octet_length("text").alias("bytes")).where("bytes > 0")
    spread = sized.select("*", F.lit(0).alias("all"), F.pmod(F.xxhash64("item_id", "text"), F.lit(64)).alias("bucket"))
    blocks = saved(running_starts(spread, "all", "bucket", ["item_id", "text"], "bytes", "start").withColumn("block", F.floor(F.col("start") / BLOCK_BYTES)))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = LEAK_SCHEMA.format(*kinds)
    result = None
    numbers = sorted(blocks.select("block").distinct().collect())
    for (block,) in numbers:
        items = blocks.where(F.col("block") == block).select("item_id", "text").toArrow()
        part = _leaks(docs, items, schema, min_tile, min_coverage)
        if len(numbers) > 1:
            # Written now, so that the driver holds one block at a time.
            part = saved(part)
        result = part if result is None else result.unionAll(part)
    return result if result is not None else docs.sparkSession.createDataFrame([], schema)
