"""Names as of a moment, against reference SQL and a search through all changes."""

from __future__ import annotations

import datetime as dt
import random

from kestrel.plans import pageviews, reference_sql
from tests.oracle import assert_same


def test_matches_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        for name in ("page_view_user_names", "traffic_subtotals"):
            assert_same(getattr(pageviews, name)(spark, folder), reference_sql(name), folder)


def test_names_match_a_search_through_all_updates(spark):
    rng, zero = random.Random(9), dt.datetime(2026, 3, 1, 23, 30)
    users = [(u, f"first{u}", None) for u in range(3)]
    updates = [
        # User 1 has most changes, many of them at the same second; user 7 is new.
        (i, rng.choice([1, 1, 1, 2, 7]), rng.choice([None, f"f{i}"]), f"l{i}", zero + dt.timedelta(seconds=rng.randrange(0, 9000, 90)))
        for i in range(120)
    ]
    views = []
    for i in range(400):
        at = zero + dt.timedelta(seconds=rng.randrange(-600, 10_000, 30))
        user = rng.choice(["1", "1", "1", "2", "7", "8", "01", "", None])
        views.append((at.strftime(rng.choice(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d"])), f"/{i}", "s", user))
    views += [(None, "/none", "s", "1"), ("2026-02-30 10:00:00", "/none", "s", "1")]

    def name(text, user):
        try:
            at = dt.datetime.fromisoformat(text) if text and "/" not in text else None
        except ValueError:
            at = None
        earlier = [] if at is None else [(u[4], u[0], u[2:4]) for u in updates if str(u[1]) == user and u[4] <= at]
        start = [u[1:] for u in users if at is not None and str(u[0]) == user]
        return max(earlier)[2] if earlier else start[0] if start else (None, None)

    got = pageviews.name_views(
        spark.createDataFrame(views, "track_time string, url string, session_id string, end_user_id string"),
        spark.createDataFrame(users, "user_id long, fname string, lname string"),
        spark.createDataFrame(updates * 2, "update_id long, user_id long, fname string, lname string, updated_at timestamp_ntz"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((*v, *name(v[0], v[3])) for v in views), key=repr)


def test_subtotals_tell_null_values_from_totals(spark):
    rows = [("2026-03-01 1", None, "/", "a"), ("2026-03-01 2", "-", "/", "a"), (None, "-", "/", None)]
    table = spark.createDataFrame(rows, "track_time string, city_id string, url string, session_id string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in pageviews.weblog.traffic_subtotals(table).collect()}
    assert got[False, False, False, None, None, None] == (3, 1)
    assert got[False, True, False, None, None, None] == (1, 1)
    assert got[True, False, False, None, None, None] == (1, 0)
    assert got[False, True, False, None, "-", None] == (2, 1)
    assert sum(n for n, _ in got.values()) == 8 * 3
