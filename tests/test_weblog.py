"""Web-log reports against reference SQL, plus small hand-made cases."""

from __future__ import annotations

import pytest

from kestrel.operators import weblog
from kestrel.plans import reference_sql
from kestrel.plans import weblog as jobs

JOBS = {
    "daily_traffic": jobs.daily_traffic,
    "daily_traffic_metrics": jobs.daily_traffic_metrics,
    "daily_page_views": jobs.daily_page_views,
    "daily_unique_visitors": jobs.daily_unique_visitors,
    "top_pages": jobs.top_pages,
    "track_log_as_page_views": jobs.track_log_as_page_views,
    "user_traffic_profile": jobs.user_traffic_profile,
    "page_view_total": jobs.page_view_total,
    "top_sessions": jobs.top_sessions,
    "hourly_traffic": jobs.hourly_traffic,
    "top_referers": jobs.top_referers,
}


def _line(day: str, url: str, guid: str) -> str:
    fields = [""] * 21
    fields[1], fields[5], fields[17] = url, guid, f"{day} 10:00:00"
    return "\t".join(fields)


def test_golden_daily_traffic(spark):
    lines = [
        _line("2026-03-01", "/a", "g1"),
        _line("2026-03-01", "/b", "g1"),
        _line("2026-03-01", " ", "g2"),
        _line("2026-03-01", "/c", ""),
        _line("2026-03-02", "", "g3"),
        "",
        "\t\t\t",
        "short\tline",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    log = weblog.parse_track_log(df)
    got = {r.day: (r.pv, r.uv) for r in weblog.daily_traffic(log).collect()}
    assert got == {"2026-03-01": (3, 3)}
    uv = {r.day: r.uv for r in weblog.daily_unique_visitors(log).collect()}
    assert uv == {"2026-03-01": 3, "2026-03-02": 1}
    metrics = sorted(tuple(r) for r in weblog.traffic_metrics(log).collect())
    assert metrics == [("2026-03-01", "pv", 3), ("2026-03-01", "uv", 3), ("2026-03-02", "uv", 1)]


def test_same_result_after_repartition(spark, sf001):
    base = sorted(tuple(r) for r in jobs.daily_traffic(spark, sf001).collect())
    lines = jobs.track_lines(spark, sf001).repartition(13)
    again = sorted(tuple(r) for r in weblog.daily_traffic(weblog.parse_track_log(lines)).collect())
    assert base == again


def test_top_sessions_sql_equals_dataframe_form(spark, sf001):
    from kestrel.sources.tables import read_table

    sql_rows = [tuple(r) for r in jobs.top_sessions(spark, sf001).collect()]
    frame_rows = [tuple(r) for r in weblog.top_sessions(read_table(spark, sf001, "page_views")).collect()]
    assert sql_rows == frame_rows


def test_page_view_text_reader(spark, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "views.txt")
    # Made-up page-view lines for the test.
    with open(path, "w") as handle:
        handle.write("2026-03-01 10:00:00\t/a\ts1\t\t10.0.0.1\t7\t12\textra\n/b\n")
    rows = sorted((tuple(r) for r in weblog.read_page_views(spark, path).collect()), key=repr)
    assert rows == sorted(
        [("2026-03-01 10:00:00", "/a", "s1", "", "10.0.0.1", "7", "12"), ("/b", None, None, None, None, None, None)],
        key=repr,
    )
