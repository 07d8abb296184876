"""Order scores of visitors: histories, the held-out check, and what scores may depend on. Small logs are made up for these tests."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.operators import propensity
from kestrel.plans import visits as jobs
from kestrel.plans.weblog import track_lines
from tests.oracle import assert_same

CUT = "2026-03-16 00:00:00"
ORDERED = r"""
    WITH f AS (SELECT string_split(line, chr(9)) AS f FROM track_log WHERE regexp_matches(line, '\S')),
    seen AS (SELECT f[6] AS visitor, f[17] AS code, try_cast(f[18] AS TIMESTAMP) AS moment FROM f
             WHERE len(f) > 20 AND regexp_full_match(f[18], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND regexp_matches(f[6], '\S'))
    SELECT visitor, coalesce(bool_or(moment >= TIMESTAMP '2026-03-16' AND regexp_matches(code, '\S')), false) AS ordered
    FROM seen WHERE moment IS NOT NULL GROUP BY visitor HAVING min(moment) < TIMESTAMP '2026-03-16'
"""


def _line(visitor: str, time: str, url: str = "/", order: str = "", user: str = "") -> str:
    fields = [""] * 25
    fields[1], fields[5], fields[16], fields[17], fields[18] = url, visitor, order, time, user
    return "\t".join(fields)


def test_history_ends_at_the_cut(spark):
    lines = [
        _line("a", "2026-03-01 10:00:00", "http://x/cart", user="7"),
        _line("a", "2026-03-01 10:00:00", "http://x/cartoon"),
        _line("a", "2026-03-15 23:59:59", order="o1"),
        _line("a", CUT, order=" "),
        _line("b", "2026-03-14 00:00:00"),
        _line("b", CUT, "http://x/cart", order="o2", user="8"),
        _line("new", CUT, order="o3"),
        _line(" ", "2026-03-01 10:00:00"),
        _line("c", "2026-02-30 10:00:00"),
        "",
    ]
    log = propensity.parse_visitor_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {r.visitor: tuple(r)[1:] for r in propensity.visitor_histories(log, CUT).collect()}
    assert got == {"a": (3, 2, 1, 1, 1, 15, 1, False), "b": (1, 1, 0, 0, 0, 2, 2, True)}


def test_scores_rank_unseen_visitors(spark, sf001, tmp_path):
    large = os.path.join(os.path.dirname(sf001), "sf0.1")
    path = str(tmp_path / "model")
    scored = jobs.visitor_order_scores(spark, large, path)
    assert_same(scored.select("visitor", "ordered"), ORDERED, large)
    report = spark.read.parquet(path + "/held_out").first()
    share = report.visitors / scored.count()
    assert report.visitors > 1000 and 0.25 < share < 0.35 and report.area_under_roc >= 0.6
    # The saved model scores the same histories alike.
    histories = propensity.visitor_histories(propensity.parse_visitor_lines(track_lines(spark, large)), CUT)
    again = propensity.score_visitors(histories, PipelineModel.load(path)).select("visitor", F.col("score").alias("again"))
    assert scored.join(again, "visitor").where("score = again and score between 0 and 1").count() == scored.count()


def test_later_lines_of_held_out_visitors_change_no_score(spark, sf001, tmp_path):
    lines = track_lines(spark, sf001)
    scores = {r.visitor: r for r in jobs.score_orders(lines, str(tmp_path / "a"), CUT).collect()}
    held = [v for v, r in scores.items() if r.held_out]
    fields = F.split("line", "\t")
    theirs = F.get(fields, F.lit(5)).isin(held) & (F.get(fields, F.lit(17)) >= CUT)
    more = spark.createDataFrame([(_line(v, "2026-03-20 10:00:00", order="made up"),) for v in held], "line string")
    changed = lines.where(~F.coalesce(theirs, F.lit(False))).unionAll(more).repartition(5)
    other = {r.visitor: r for r in jobs.score_orders(changed, str(tmp_path / "b"), CUT).collect()}
    assert {v: r.score for v, r in scores.items()} == {v: r.score for v, r in other.items()}
    assert all(other[v].ordered for v in held) and not all(scores[v].ordered for v in held)


def test_odd_and_missing_rows(spark, odd_dir, tmp_path):
    assert_same(jobs.visitor_order_scores(spark, odd_dir).select("visitor", "ordered"), ORDERED, odd_dir)
    assert jobs.score_orders(spark.createDataFrame([], "line string"), str(tmp_path / "none"), CUT).count() == 0
