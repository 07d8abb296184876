"""Rating jobs: reference SQL, and the factorisation's quality law."""

from __future__ import annotations

import pytest
from kestrel.plans import reference_sql


def test_top_items_over_several_blocks(spark, monkeypatch):
    import numpy as np

    from kestrel.operators import recommend

    monkeypatch.setattr(recommend, "BLOCK", 7)
    monkeypatch.setattr(recommend, "SCORES", 20)
    rng = np.random.default_rng(1)
    # Few distinct factors, so that many scores tie.
    users, items = rng.integers(-1, 2, (10, 2)).astype(float), rng.integers(-1, 2, (30, 2)).astype(float)
    # The first user has rated all items, the second all but two.
    rated = {(1, i) for i in range(1, 31)} | {(2, i) for i in range(1, 29)} | {(5, 3), (5, 9)}
    sides = [
        spark.createDataFrame([(i + 1, v.tolist()) for i, v in enumerate(side)], f"{name} int, features array<float>")
        for side, name in ((users, "user"), (items, "item"))
    ]
    got = recommend.top_items(*sides, spark.createDataFrame(sorted(rated), "user int, item int"), 4).collect()
    want = set()
    for u in range(1, 11):
        order = sorted((-float(users[u - 1] @ items[i - 1]), i) for i in range(1, 31) if (u, i) not in rated)
        want |= {(u, i, -s, place) for place, (s, i) in enumerate(order[:4], 1)}
    assert {tuple(r) for r in got} == want


def test_liked_pairs_of_a_busy_user_are_split_over_tasks(spark, monkeypatch):
    from collections import Counter
    from itertools import permutations

    from kestrel.operators import recommend

    monkeypatch.setattr(recommend, "PAIRS", 20)
    liked = {1: range(1, 31), 2: range(5, 12), 3: [2, 9], 4: [40]}
    rows = [(u, p) for u, products in liked.items() for p in products]
    got = recommend.also_liked(spark.createDataFrame([*rows, *rows[:9], (None, 3), (None, 4)], "user_id long, product_id long"), 3)
    # The 30 products of the first user alone make 435 pairs.
    assert "hashpartitioning(user_id#" in (plan := got._jdf.queryExecution().toString()) and ", slice#" in plan
    common = Counter(pair for products in liked.values() for pair in permutations(products, 2))
    want = set()
    for product in range(1, 31):
        best = sorted((-n, other) for (one, other), n in common.items() if one == product)[:3]
        want |= {(product, place, other, -n) for place, (n, other) in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in got.collect()} == want


def test_best_places_equal_those_of_all_scores():
    import numpy as np

    from kestrel.operators import recommend

    rng = np.random.default_rng(3)
    users = rng.normal(size=(20, 10)).astype(np.float32)
    # Every item has a near copy, whose score differs in its last digits only or not at all.
    items = np.repeat(rng.normal(size=(700, 10)), 2, axis=0).astype(np.float32)
    items[1::2] = np.nextafter(items[1::2], np.float32(9))
    seen = rng.integers(0, 20, 300), rng.integers(0, 1400, 300)
    scores = np.zeros((20, 1400), np.float32)
    for x, y in zip(users.T, items.T, strict=True):
        scores += x[:, None] * y[None, :]
    scores[seen] = -np.inf
    want = [(u, i, scores[u, i]) for u in range(20) for i in np.lexsort((np.arange(1400), -scores[u]))[:10]]
    longest = np.linalg.norm(items, axis=1).max()
    assert list(zip(*recommend._top_places(users, items, longest, seen, 10), strict=True)) == want


def test_ranking_measures_of_a_short_list(spark):
    from math import log2

    from kestrel.operators.recommend import ranking_measures

    listed = spark.createDataFrame([(7, 1), (8, 2), (9, 3)], "product_id long, place int")
    liked = spark.createDataFrame([(1, 8), (1, 9), (1, 8), (1, 5), (2, 6)], "user_id long, product_id long")
    got = ranking_measures(liked, listed, 10).first()
    gain = (1 / log2(3) + 1 / log2(4)) / (1 + 1 / log2(3) + 1 / log2(4))
    assert [round(x, 9) for x in got] == [2, 0, round(1 / 3, 9), 0.2, round((1 / 2 + 2 / 3) / 3 / 2, 9), round(gain / 2, 9)]
    assert tuple(ranking_measures(liked.limit(0), listed, 10).first()) == (0, 0, 0, 0, 0, 0)
