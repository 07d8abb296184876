"""Staff reports against reference SQL, and the closure's golden case."""

from __future__ import annotations

import pytest

from kestrel.operators import graph
from kestrel.plans import reference_sql


def test_closure_golden_case(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (2, 3)], "src long, dst long")
    got = sorted(tuple(r) for r in graph.transitive_closure(edges).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
