"""Visit reports against reference SQL, exact counts and small cases made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from kestrel.operators import visits as ops
from kestrel.plans import reference_sql
from kestrel.plans import visits as jobs
from tests.oracle import assert_same, duckdb_over

JOBS = {"visit_summary": jobs.visit_summary, "concurrent_visits": jobs.concurrent_visits, "visitor_retention": jobs.visitor_retention}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    assert assert_same(JOBS[name](spark, sf001), reference_sql(name), sf001) > 10
    assert_same(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)


def _line(session: str, url: str, time: str, order: str = "") -> str:
    fields = [""] * 25
    fields[1], fields[10], fields[16], fields[17] = url, session, order, time
    return "\t".join(fields)


def test_visit_with_ties_and_unusable_lines(spark):
    day = "2026-03-29 "
    lines = [
        _line("s", "/b", day + "02:59:30"),
        _line("s", "/a", day + "02:59:30"),
        _line("s", "/a", day + "03:10:00", "o1"),
        _line("s", "/c", day + "03:10:00", "o1"),
        _line("s", "/c", day + "03:10:00", " "),
        _line("s", "/z", "2026-02-30 10:00:00"),
        _line("s", "/z", day + "3:11:00"),
        _line("s", "/z", day + "03:11:00 "),
        _line("s", " ", day + "04:00:00"),
        _line(" ", "/z", day + "04:00:00"),
        "",
    ]
    views = ops.parse_views(spark.createDataFrame([(x,) for x in lines], "line string"))
    start, end = dt.datetime(2026, 3, 29, 2, 59, 30), dt.datetime(2026, 3, 29, 3, 10)
    assert [tuple(r) for r in ops.summarise_visits(views).collect()] == [("s", start, end, 630, 5, 3, "/a", "/c", 1)]


def test_open_visits_match_counting_every_minute(spark):
    rng, zero = random.Random(2), dt.datetime(2026, 3, 1, 22)
    spans, minutes = [], Counter()
    for _ in range(300):
        start = zero + dt.timedelta(seconds=rng.randrange(20_000))
        end = start + dt.timedelta(seconds=rng.choice([0, 30, 600, 40_000]))
        spans.append((start, end))
        minute = start.replace(second=0)
        while minute <= end:
            minutes[minute] += 1
            minute += dt.timedelta(minutes=1)
    step = dt.timedelta(minutes=1)
    want = {m: n for m, n in minutes.items() if minutes[m - step] != n} | {m + step: 0 for m in list(minutes) if minutes[m + step] == 0}
    table = spark.createDataFrame(spans, "started timestamp_ntz, ended timestamp_ntz")
    got = sorted(tuple(r) for r in ops.concurrent_visits(table).collect())
    assert dict(got) == want and got[-1][1] == 0
    assert ops.concurrent_visits(table.limit(0)).count() == 0


def test_visitors_are_close_to_exact(spark, sf001, tmp_path):
    exact = """
        WITH f AS (SELECT string_split(line, chr(9)) AS f FROM track_log WHERE regexp_matches(line, '\\S')),
        seen AS (SELECT try_cast(substr(f[18], 1, 10) AS DATE) AS day, f[6] AS guid FROM f
                 WHERE len(f) > 20 AND regexp_full_match(substr(f[18], 1, 10), '\\d{4}-\\d{2}-\\d{2}')),
        spans AS (SELECT unnest(['day', 'week', 'month']) AS period, day, guid FROM seen WHERE day IS NOT NULL)
        SELECT period, CAST(date_trunc(period, day) AS DATE) AS first_day, count(DISTINCT guid) FROM spans GROUP BY 1, 2
    """
    want = {row[:2]: row[2] for row in duckdb_over(sf001).sql(exact).fetchall()}
    path = str(tmp_path / "sketches")
    got = {(r.period, r.first_day): r.visitors for r in jobs.visitors_by_period(spark, sf001, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in want.items())
    assert spark.read.parquet(path).count() == sum(period == "day" for period, _ in want)


def test_sketches_merge_and_keep_the_empty_visitor(spark):
    rows = [("2026-03-01", g) for g in ["", "a", "a"]] + [("2026-03-02", g) for g in ["", "b"]] + [("2026-02-30", "c"), ("x", "c")]
    sketches = ops.daily_visitor_sketches(spark.createDataFrame(rows, "day string, guid string"))
    got = {(r.period, str(r.first_day)): r.visitors for r in ops.visitors_by_period(sketches).collect()}
    days = {("day", "2026-03-01"): 2, ("day", "2026-03-02"): 2}
    assert got == days | {("week", "2026-02-23"): 2, ("week", "2026-03-02"): 2, ("month", "2026-03-01"): 3}
