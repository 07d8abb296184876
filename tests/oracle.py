"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value, digits: int = 6):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if hasattr(value, "toArray"):
        return tuple(normalise(float(v), digits) for v in value.toArray())
    return value


def rows_of(records, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows; return the row count."""
    con = duckdb_over(data_dir)
    expected_rel = con.sql(sql)
    expected_cols = [c.lower() for c in expected_rel.columns]
    expected = rows_of(expected_rel.fetchall(), digits)
    actual_cols = [c.lower() for c in spark_df.columns]
    assert actual_cols == expected_cols, (actual_cols, expected_cols)
    actual = rows_of([tuple(r) for r in spark_df.collect()], digits)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(actual)
