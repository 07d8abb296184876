"""User and cell jobs against reference SQL, plus golden cases of the keyed operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import keyed, relational
from kestrel.plans import reference_sql
from kestrel.plans import users as jobs
from tests.oracle import assert_same

JOBS = {
    "user_profile_scan": jobs.user_profile_scan,
    "user_upsert": jobs.user_upsert,
    "latest_cells": jobs.latest_cells,
    "user_cells_flatten": jobs.user_cells_flatten,
    "sort_numbers": jobs.sort_numbers,
    "cell_puts": jobs.cell_puts,
    "distinct_favorite_numbers": jobs.distinct_favorite_numbers,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)


def test_latest_version_ties(spark):
    cells = spark.createDataFrame(
        [("r", "f", "", 2, None), ("r", "f", "", 2, "b"), ("r", "f", "", 1, "z"), ("r", "f", "q", 5, None)],
        "row_key string, family string, qualifier string, version long, value string",
    )
    got = sorted(tuple(r) for r in keyed.latest_versions(cells).collect())
    assert got == [("r", "f", "", 2, "b"), ("r", "f", "q", 5, None)]


def test_upsert_is_idempotent(spark, sf0001, scratch_dir):
    import os

    from kestrel.sources.tables import table_path

    first = os.path.join(scratch_dir, "merged1")
    second = os.path.join(scratch_dir, "merged2")
    users = table_path(sf0001, "site_users")
    updates = table_path(sf0001, "user_updates")
    jobs.run_user_upsert(spark, users, updates, first)
    jobs.run_user_upsert(spark, first, updates, second)
    a = sorted(map(tuple, spark.read.parquet(first).collect()), key=repr)
    b = sorted(map(tuple, spark.read.parquet(second).collect()), key=repr)
    assert a == b


def test_positions_spread_hot_value(spark):
    # 10,000 copies of one value between a few others.
    hot = spark.range(10000).select(F.lit(5).alias("n"))
    other = spark.createDataFrame([(1,), (9,), (5,), (-3,)], "n int")
    got = relational.sort_with_positions(hot.unionByName(other), "n").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 10005))
    values = [r.n for r in got]
    assert values == sorted(values) and values[0] == -3 and values[-1] == 9


def test_put_cells_newest_wins(spark):
    schema = "row_key string, family string, qualifier string, version long, value string"
    cells = spark.createDataFrame([("r1", "info", "a", 1, "old"), ("r1", "info", "b", 5, "keep")], schema)
    puts = spark.createDataFrame([("r1", "info", "a", 2, "new"), ("r1", "info", "b", 4, "stale"), ("r2", "info", "a", 1, None)], schema)
    got = sorted(tuple(r) for r in keyed.put_cells(cells, puts).collect())
    assert got == [("r1", "info", "a", 2, "new"), ("r1", "info", "b", 5, "keep"), ("r2", "info", "a", 1, None)]


def test_catalog_table_reader(spark, sf0001):
    from kestrel.sources import files, tables

    tables.register_tables(spark, sf0001, "site_users")
    assert files.read_catalog_table(spark, "site_users").count() == tables.read_table(spark, sf0001, "site_users").count()


def test_putting_the_same_names_again_alters_nothing(spark, sf001, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    jobs.run_cell_puts(spark, f"{sf001}/cells.parquet", f"{sf001}/user_updates.parquet", once)
    jobs.run_cell_puts(spark, once, f"{sf001}/user_updates.parquet", twice)
    first, second = spark.read.parquet(once), spark.read.parquet(twice)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
