"""Visits and hourly traffic as streams, stopped and resumed, against plain Python over all lines (made up here)."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from kestrel.streaming import sources, visits
from tests.test_streaming import Files

ZERO = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def arrivals():
    """Lines by file: some delayed, some too late, one dated far ahead, and a file without an hour in its name."""
    rng, files = random.Random(4), {}
    for hour in (0, 1, 1, 5, 30, 60, 61, 120, 200):
        arrived = ZERO + dt.timedelta(hours=hour)
        name = f"track/{arrived:%Y-%m-%d/%H}/log-{len(files):03d}.txt"
        files[name] = []
        for _ in range(40):
            delay = rng.choice([-40, 10, 10, 200, 48 * 60, 48 * 60 + 1, 4000])
            files[name].append((arrived - dt.timedelta(minutes=delay), rng.choice("abc "), rng.choice(["/x", "/y", "/z", " "])))
    files["track/2026-03-01/00/log-000.txt"].append((ZERO + dt.timedelta(days=300), "a", "/x"))
    files["track/other.txt"] = [(ZERO + dt.timedelta(hours=190), "d", "/x")]
    return files


def _line(at, guid, url):
    fields = [""] * 21
    fields[1], fields[5], fields[17] = url, guid, at.strftime("%Y-%m-%d %H:%M:%S")
    return "\t".join(fields)


def _is_late(name, at):
    return name != "track/other.txt" and at < dt.datetime.strptime(name[6:19], "%Y-%m-%d/%H") - dt.timedelta(hours=48)


@pytest.mark.parametrize("per_batch", [1, 4])
def test_streams_match_grouping_all_lines(spark, arrivals, scratch_dir, per_batch):
    files = Files(os.path.join(scratch_dir, "in"))
    paths = [os.path.join(scratch_dir, name) for name in ("hours", "late", "hours-ck", "visits", "visits-ck")]
    names = list(arrivals)
    for part in (names[:6], names[6:]):
        for name in part:
            files.add(name, [_line(*view) for view in arrivals[name]] + ["short", _line(ZERO, "a", "/x")[:-19]])
        lines = sources.stream_files(spark, files.root, per_batch)
        visits.hourly_traffic_stream(lines, *paths[:3]).awaitTermination()
        visits.visits_stream(lines, *paths[3:]).awaitTermination()

    hours, views = defaultdict(lambda: [0, set(), 0]), defaultdict(list)
    for name, rows in arrivals.items():
        for at, guid, url in rows:
            hour = hours[at.replace(minute=0)]
            if _is_late(name, at):
                hour[2] += 1
                continue
            hour[0] += url != " "
            hour[1].add(guid)
            if url != " " and guid != " ":
                views[guid].append((at, url))
    got = {r.hour: (r.views, r.visitors, r.late) for r in visits.read_hourly_traffic(spark, paths[0]).collect()}
    assert got == {h: (v, len(g), late) for h, (v, g, late) in hours.items()}
    aside = spark.read.parquet(paths[1])
    assert aside.count() == sum(late for *_, late in hours.values()) and "src_file" in aside.columns

    want = set()
    for guid, seen in views.items():
        groups = []
        for at, url in sorted(seen):
            if not groups or at > groups[-1][-1][0] + dt.timedelta(minutes=30):
                groups.append([])
            groups[-1].append((at, url))
        want |= {(guid, g[0][0], g[-1][0], len(g), len({u for _, u in g})) for g in groups}
    assert {tuple(r) for r in visits.read_visits(spark, paths[3]).collect()} == want


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("track/2026-03-01/00/log-000.txt", _line(ZERO, "a", "/x"))], "src_file string, line string")
    plan = visits.dated_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_odd_lines_have_no_time(spark):
    odd = [None, "", " ", "short", "\t" * 20, _line(ZERO, "a", "/x")[:-3], _line(ZERO, "a", "/x").replace("2026-03-01", "2026-02-30")]
    lines = spark.createDataFrame([("track/2026-03-01/00/log-000.txt", line) for line in odd] + [(None, _line(ZERO, "a", "/x"))], "src_file string, line string")
    dated = visits.dated_lines(lines).select("line", "at", "arrived", "late").collect()
    assert [r.line for r in dated if r.at is not None] == [_line(ZERO, "a", "/x")]
    assert len(dated) == len(odd) + 1 and not any(r.late for r in dated) and dated[-1].arrived is None


@pytest.mark.parametrize("restarts", [False, True])
def test_batches_without_valid_lines_and_restarts_forget_the_same_visits(spark, scratch_dir, restarts):
    files = Files(os.path.join(scratch_dir, "in"))
    out, checkpoint = (os.path.join(scratch_dir, name) for name in ("out", "ck"))
    hours = {0: "short", 1: "view", 120: "view", 121: "short", 122: "view", 123: "short"}
    for hour, kind in hours.items():
        at = ZERO + dt.timedelta(hours=hour)
        files.add(f"track/{at:%Y-%m-%d/%H}/log-000.txt", [_line(at, "a", "/x") if kind == "view" else "short"])
        if restarts or hour == 123:
            visits.visits_stream(sources.stream_files(spark, files.root, 1), out, checkpoint).awaitTermination()
    starts = {r.started for r in visits.read_visits(spark, out).collect()}
    assert starts == {ZERO + dt.timedelta(hours=hour) for hour, kind in hours.items() if kind == "view"}
    assert spark.read.parquet(os.path.join(checkpoint, "kept", "1")).count() == 2


def test_orders_find_the_view_before_them(spark, scratch_dir):
    rng, files = random.Random(6), {}
    for i, hour in enumerate((0, 0, 1, 2, 2, 40, 41, 110, 111)):
        arrived = ZERO + dt.timedelta(hours=hour)
        delays = [rng.choice([-50, -20, 5, 30, 70, 49 * 60]) for _ in range(40)]
        files[f"track/{arrived:%Y-%m-%d/%H}/log-{i:03d}.txt"] = [
            (arrived - dt.timedelta(minutes=delay), rng.choice("st"), rng.choice(["/x", "/y", "/z"]), rng.choice(["", "", "", " ", f"o{i // 2}", "o9"]))
            for delay in delays
        ]
    folder = Files(os.path.join(scratch_dir, "in"))
    out, checkpoint = (os.path.join(scratch_dir, name) for name in ("out", "ck"))
    names = list(files)
    for part in (names[:5], names[5:]):
        for name in part:
            folder.add(name, [_order_line(*view) for view in files[name]])
        visits.order_views_stream(sources.stream_files(spark, folder.root, 2), out, checkpoint).awaitTermination()
    views, orders = defaultdict(set), {}
    for name, rows in files.items():
        for at, session, url, code in rows:
            if not _is_late(name, at):
                views[session].add((at, url))
                if code.strip():
                    orders[session, code] = min(at, orders.get((session, code), at))
    want = set()
    for (session, code), at in orders.items():
        before = [v for v in views[session] if at - dt.timedelta(hours=1) <= v[0] < at]
        latest = max((v[0] for v in before), default=None)
        want.add((session, code, at, latest, min((u for t, u in before if t == latest), default=None)))
    assert {tuple(r) for r in visits.read_order_views(spark, out).collect()} == want
    assert any(r[4] for r in want) and any(r[4] is None for r in want)


def test_only_orders_keep_the_view_before_them(spark, scratch_dir):
    files = Files(os.path.join(scratch_dir, "in"))
    out, checkpoint = (os.path.join(scratch_dir, name) for name in ("out", "ck"))
    seen = [(ZERO + dt.timedelta(minutes=i), url, code) for i, (url, code) in enumerate([("/x", ""), ("/y", ""), ("/z", "o"), ("/x", "")])]
    files.add("track/2026-03-01/00/log-000.txt", [_order_line(at, "s", url, code) for at, url, code in seen])
    visits.order_views_stream(sources.stream_files(spark, files.root), out, checkpoint).awaitTermination()
    kept = spark.read.parquet(os.path.join(checkpoint, "kept", "0")).orderBy("at").collect()
    assert [r.before and r.before.url for r in kept] == [None, None, "/y", None]
    assert [tuple(r) for r in visits.read_order_views(spark, out).collect()] == [("s", "o", seen[2][0], seen[1][0], "/y")]


def _order_line(at, session, url, code):
    fields = _line(at, "g", url).split("\t")
    fields[10], fields[16] = session, code
    return "\t".join(fields)


def _kept_after_days(spark, scratch_dir, start):
    """Rows kept by a stream that got a line, one five days later and one an hour after that, in batches of their own."""
    files = Files(os.path.join(scratch_dir, "in"))
    for hour in (0, 120, 121):
        at = ZERO + dt.timedelta(hours=hour)
        files.add(f"track/{at:%Y-%m-%d/%H}/log-000.txt", [_order_line(at, f"s{hour}", "/x", "o")])
    start(sources.stream_files(spark, files.root, 1), os.path.join(scratch_dir, "ck")).awaitTermination()
    return spark.read.parquet(os.path.join(scratch_dir, "ck", "kept", "0"))


def test_hourly_traffic_forgets_visitors_of_closed_hours(spark, scratch_dir):
    out, late = (os.path.join(scratch_dir, name) for name in ("out", "late"))
    kept = _kept_after_days(spark, scratch_dir, lambda lines, ck: visits.hourly_traffic_stream(lines, out, late, ck))
    assert kept.select("hour").distinct().count() == kept.count() == 2


def test_visits_that_no_view_can_reach_are_forgotten(spark, scratch_dir):
    kept = _kept_after_days(spark, scratch_dir, lambda lines, ck: visits.visits_stream(lines, os.path.join(scratch_dir, "out"), ck))
    assert [r.views for r in kept.collect()] == [1, 1]


def test_orders_that_no_view_can_match_are_forgotten(spark, scratch_dir):
    kept = _kept_after_days(spark, scratch_dir, lambda lines, ck: visits.order_views_stream(lines, os.path.join(scratch_dir, "out"), ck))
    assert {r.session for r in kept.collect()} == {"s120", "s121"}
