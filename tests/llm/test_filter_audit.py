"""The filter audit against applying the filters one after the other, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.llm import audit

DOCS = "doc_id long, text string, source string, part string, failed int, digest string, n long"
LABELS = "doc_id long, quality int, toxic int, text string"


def removed_in_order(parts, names):
    """Every step of every order: part, order, step, kept, removed, redundant, unique fails, good and toxic lost, Shapley sum."""
    rows, sums = {}, Counter()
    for part, docs in parts.items():
        for order in itertools.permutations(names):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                sums[part, name] += len(gone)
                failing = sum(name in d[0] for d in docs)
                alone = sum(d[0] == {name} for d in docs)
                lost = [sum(d[i] for d in gone) for i in (1, 2)]
                rows[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, *lost)
    return {key: (*row, sums[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " $", "word " * 300, "LOUD " * 10, None, "", " \t", long.upper(), "a|b", long, "word " * 300]
    return [(i, t, ["web", None, "books"][i % 3], "x", 7, "d", 1) for i, t in enumerate(texts * 2)] + [(None, long, "web", "x", 7, "d", 1)]


def test_audit_matches_filtering_in_every_order(spark, rows):
    marks = [(i, i % 2, int(i % 5 == 0), "t") for i in range(0, 20, 2)] + [(3, None, None, "t"), (5, 1, 0, "t"), (5, 0, 1, "t")]
    good, toxic = {i for i, q, *_ in marks if q == 1}, {i for i, _, t, _ in marks if t == 1}
    parts, seen = {}, set()
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": text in seen,
        }
        seen.add(text)
        parts.setdefault(source or "", []).append(({k for k, v in fails.items() if v}, doc_id in good, doc_id in toxic))
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = audit.audit_filters(docs, spark.createDataFrame(marks, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == removed_in_order(parts, "ABCDE")
    assert len(got) == 3 * 120 * 5


def test_audit_takes_other_filters_and_empty_tables(spark, rows):
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    got = audit.audit_filters(docs, labels, {"L": F.nullif(F.length("text"), F.lit(0)) > 100}, copies="R").collect()
    assert {r.filter_order for r in got} == {"LR", "RL"}
    assert audit.audit_filters(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("n", range(6))
def test_neighbour_swaps_pass_through_every_order_once(n):
    order, seen = list(range(n)), [tuple(range(n))]
    for at in audit.neighbour_swaps(n):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(itertools.permutations(range(n)))
