"""Web-log traffic: page views (PV) and unique visitors (UV) from raw tracker lines.

A tracker line is tab-separated with no quoting. A line is valid when it holds a
non-whitespace character and has more than 20 fields. Fields keep their exact
text: empty strings are never turned into null, so the empty guid is a visitor.

Both PV and UV come from one scan. UV is an exact distinct count done as two
aggregations: first by ``(day, guid)`` with a map-side combine, which collapses
a hot visitor (a monitoring robot can own a tenth of all lines) before the
shuffle, then by ``day``. That also avoids Spark's Expand-based rewrite that a
``count_distinct`` next to another aggregate would need.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.text import has_text, has_text_or_false, split_keep_empty

# Zero-based tab-field positions of the tracker line.
TRACK_LOG_LAYOUT: Mapping[str, int] = {
    "record_id": 0,
    "url": 1,
    "referer": 2,
    "keyword": 3,
    "type": 4,
    "guid": 5,
    "session_id": 10,
    "ip": 13,
    "order_code": 16,
    "track_time": 17,
    "end_user_id": 18,
}

# Fields of the page-view text layout, in file order.
PAGE_VIEW_FIELDS = ("track_time", "url", "session_id", "referer", "ip", "end_user_id", "city_id")


def tab_fields(line: str | Column) -> Column:
    return split_keep_empty(line, "\t")


def parse_track_log(
    lines: DataFrame,
    line_col: str = "line",
    layout: Mapping[str, int] = TRACK_LOG_LAYOUT,
    min_fields: int = 21,
    keep: tuple[str, ...] = ("url", "guid"),
) -> DataFrame:
    """Valid tracker lines as ``(day, <keep fields>)``.

    ``day`` is the first ten characters of the track-time field, taken as is.
    Other input columns are dropped; positions come from ``layout``.
    """
    fields = tab_fields(line_col)
    valid = has_text_or_false(line_col) & (F.size(fields) >= min_fields)
    parsed = lines.select(fields.alias("_f"), valid.alias("_ok")).where("_ok")
    cols = [F.substring(F.get("_f", layout["track_time"]), 1, 10).alias("day")]
    cols += [F.get("_f", layout[name]).alias(name) for name in keep]
    return parsed.select(*cols)


def _visitor_day_counts(log: DataFrame) -> DataFrame:
    """One row per (day, guid) with that visitor's page views of the day."""
    return log.groupBy("day", "guid").agg(F.count_if(has_text("url")).alias("pv"))


def daily_traffic(log: DataFrame) -> DataFrame:
    """``(day, pv, uv)`` for days with page views, from parsed lines (``day, url, guid``)."""
    per_visitor = _visitor_day_counts(log)
    daily = per_visitor.groupBy("day").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.count("*").alias("uv")
    )
    return daily.where(F.col("pv") > 0)


def hourly_traffic(log: DataFrame) -> DataFrame:
    """``(day, hour, pv, uv)`` per hour with page views, from parsed lines holding ``track_time``.

    ``hour`` is characters 12-13 of the track time, as text; the same
    two-step exact distinct count as :func:`daily_traffic`.
    """
    hourly = log.select("day", F.substring("track_time", 12, 2).alias("hour"), "url", "guid")
    per_visitor = hourly.groupBy("day", "hour", "guid").agg(F.count_if(has_text("url")).alias("pv"))
    per_hour = per_visitor.groupBy("day", "hour").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.count("*").alias("uv")
    )
    return per_hour.where(F.col("pv") > 0)


def top_referers(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referring pages (exact referrer url) with most page views; blank referrers left out."""
    from kestrel.operators.relational import top_k_ranked

    counts = (
        log.where(has_text("url") & has_text("referer"))
        .groupBy("referer")
        .agg(F.count("*").alias("pv"))
    )
    return top_k_ranked(counts, k, [F.desc("pv"), F.asc("referer")], ["referer", "pv"])


def daily_page_views(log: DataFrame) -> DataFrame:
    """``(day, pv)``: valid lines per day whose url is not blank."""
    return (
        log.where(has_text("url"))
        .groupBy("day")
        .agg(F.count("*").alias("pv"))
    )


def daily_unique_visitors(log: DataFrame) -> DataFrame:
    """``(day, uv)``: exact distinct guids per day, blank urls and empty guid included."""
    return log.select("day", "guid").distinct().groupBy("day").agg(F.count("*").alias("uv"))


def traffic_metrics(log: DataFrame) -> DataFrame:
    """Long form ``(day, metric, value)``: the PV rows and the UV rows, from one pass over the log."""
    per_visitor = _visitor_day_counts(log)
    daily = per_visitor.groupBy("day").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.count("*").alias("uv")
    )
    metrics = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ("pv", "uv")]
    return daily.select("day", F.inline(F.array(*metrics))).where("value > 0")


def top_pages(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` urls with most page views; ties by url in code-point order.

    Counting is a partial/final aggregate; the ranking is a top-k
    (``TakeOrderedAndProject``) so only ``k`` rows per partition move.
    """
    counts = log.where(has_text("url")).groupBy("url").agg(F.count("*").alias("pv"))
    top = counts.orderBy(F.desc("pv"), F.asc("url")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("pv"), F.asc("url")))
    return top.select(rank.cast("int").alias("rank"), "url", "pv")


def user_traffic_profile(log: DataFrame, users: DataFrame) -> DataFrame:
    """Per registered user: page views and active days, with the user's names.

    ``log`` holds ``day, url, end_user_id``. The per-user aggregate happens
    before the join, so the join sees one row per user on each side.
    """
    from kestrel.functions.text import to_long_if_integer

    keyed = log.select("day", "url", to_long_if_integer("end_user_id").alias("user_id")).where(
        F.col("user_id").isNotNull()
    )
    per_day = keyed.groupBy("user_id", "day").agg(F.count_if(has_text("url")).alias("pv"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("pv").cast("bigint").alias("pv"), F.count("*").alias("days")
    )
    return per_user.join(users.select("user_id", "fname", "lname"), "user_id", "inner").select(
        "user_id", "fname", "lname", "pv", "days"
    )


def lines_as_page_views(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line as the seven page-view text fields; missing fields are null."""
    fields = tab_fields(line_col)
    return lines.select(*[F.get(fields, i).alias(name) for i, name in enumerate(PAGE_VIEW_FIELDS)])


def read_page_views(spark, path: str) -> DataFrame:
    """Tab-separated page-view text files as the seven named text columns."""
    return lines_as_page_views(spark.read.text(path).withColumnRenamed("value", "line"))


def top_sessions(views: DataFrame, k: int = 10) -> DataFrame:
    """Sessions with most rows, ties by session id with null last (DataFrame form)."""
    counts = views.groupBy("session_id").agg(F.count("*").alias("total"))
    return counts.orderBy(F.desc("total"), F.asc_nulls_last("session_id")).limit(k)


def traffic_subtotals(views: DataFrame) -> DataFrame:
    """Page views and exact distinct sessions by day, city and url, with all subtotals and the total.

    ``by_day``, ``by_city`` and ``by_url`` tell which columns a row is grouped by: the
    others are null, as a value of a group may be too. Rows are first combined to one
    per day, city, url and session, so the eight ways of grouping multiply that
    shorter table only, and a session that owns many rows is small by then. An
    empty table gives no row.
    """
    keys = {"day": "by_day", "city_id": "by_city", "url": "by_url"}
    sessions = views.select(F.substring("track_time", 1, 10).alias("day"), "city_id", "url", "session_id")
    counted = sessions.groupBy(*keys, "session_id").agg(F.count("*").alias("n"))
    subsets = [[k for i, k in enumerate(keys) if bits >> i & 1] for bits in range(1 << len(keys))]
    grouped = [(F.grouping(k) == 0).alias(flag) for k, flag in keys.items()]
    per_session = counted.groupingSets([[*s, "session_id"] for s in subsets], *keys, "session_id").agg(F.sum("n").alias("n"), *grouped)
    groups = per_session.groupBy(*keys.values(), *keys).agg(F.sum("n").alias("views"), F.count("session_id").alias("sessions"))
    return groups.select(*keys.values(), *keys, "views", "sessions")
