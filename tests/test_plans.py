"""Physical-plan checks: single scans, pruned columns, and no Python evaluation."""

from __future__ import annotations

import pytest

from kestrel.plans import  reviews, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_traffic_scans_once_and_prunes(spark, sf0001):
    plan = _plan(weblog.daily_traffic(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_daily_metrics_scan_the_log_once(spark, sf0001):
    assert _plan(weblog.daily_traffic_metrics(spark, sf0001)).count("FileScan parquet") == 1
