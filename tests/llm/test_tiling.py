"""Greedy tiling of benchmark items against a plain version, on tokens made up for these tests."""

from __future__ import annotations

import random
import resource

import numpy as np

from kestrel.llm import decontamination


def _plain(item: list, text: list, seed: int) -> tuple[int, int]:
    own, free, tiles = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                k = 0
                while i + k < len(item) and j + k < len(text) and item[i + k] == text[j + k] and own[i + k] and free[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < seed:
            return own.count(False), tiles
        own[i : i + size] = free[j : j + size] = [False] * size
        tiles += 1


def test_tiling_matches_plain_version():
    rng = random.Random(4)
    for _ in range(400):
        kinds, seed = rng.choice([1, 2, 3, 8]), rng.choice([1, 2, 3, 5])
        item = [rng.randrange(kinds) for _ in range(rng.randrange(seed, 22))]
        text = [rng.randrange(kinds) for _ in range(rng.randrange(30))]
        hashed = [np.array(x, np.uint64) * np.uint64(0x9E3779B97F4A7C15) for x in (item, text)]
        assert decontamination.tile(*hashed, np.ones(len(text), bool), seed) == _plain(item, text, seed)


def test_very_repetitive_texts_take_little_memory():
    text, item = np.full(1_000_000, 5, np.uint64), np.full(500, 5, np.uint64)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert decontamination.tile(item, text, np.ones(len(text), bool), 5) == (500, 1)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500_000


def test_leaks_in_repetitive_and_reordered_texts(spark):
    rng = random.Random(9)
    tokens = [f"t{rng.randrange(10**9)}" for _ in range(30)]
    items = [(1, "very " * 500), (2, " ".join(tokens)), (3, " ".join(tokens[:6] + ["other"] * 30))]
    texts = [(1, "so " + "very " * 300_000), (2, " ".join([*tokens[20:], "x", *tokens[:20]])), (3, "very " * 100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found} == {(1, 1, 1.0, 1), (2, 2, 1.0, 2)}
