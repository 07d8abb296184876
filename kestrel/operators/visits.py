"""Visits to the shop from raw tracker lines: summaries, visits open at a time, and visitors by period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions.text import has_text, to_day, to_moment
from kestrel.operators.weblog import parse_track_log


def parse_views(lines: DataFrame) -> DataFrame:
    """Dated page views of a session, ``(session, url, order_code, at)``, from raw tracker lines.

    Lines that are not valid, without a session or url, or whose time is not a
    real date and time are left out.
    """
    log = parse_track_log(lines, keep=("session_id", "url", "order_code", "track_time"))
    views = log.where(has_text("session_id") & has_text("url")).select(
        F.col("session_id").alias("session"), "url", "order_code", to_moment("track_time").alias("at")
    )
    return views.where(F.col("at").isNotNull())


def summarise_visits(views: DataFrame) -> DataFrame:
    """One row per session: its time span, views, distinct pages and orders, first and last page.

    Each view is counted under its page and, if it has one, under its order code.
    These counts are combined before the sessions are put together, so no task
    keeps the pages of a session in memory, however long it is.
    """
    page = F.struct(F.lit(True).alias("is_page"), F.col("url").alias("value"))
    order = F.when(has_text("order_code"), F.struct(F.lit(False).alias("is_page"), F.col("order_code").alias("value")))
    items = views.select("session", "at", F.inline(F.array_compact(F.array(page, order))))
    counted = items.groupBy("session", "is_page", "value").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("n")
    )
    visits = counted.groupBy("session").agg(
        F.min("first_at").alias("started"),
        F.max("last_at").alias("ended"),
        F.sum(F.when(F.col("is_page"), F.col("n"))).alias("views"),
        F.count_if("is_page").alias("pages"),
        F.min(F.when(F.col("is_page"), F.struct("first_at", "value")))["value"].alias("entry_url"),
        F.max(F.when(F.col("is_page"), F.struct("last_at", "value")))["value"].alias("exit_url"),
        F.count_if(~F.col("is_page")).alias("orders"),
    )
    seconds = (F.col("ended") - F.col("started")).cast("interval second").cast("bigint")
    return visits.select("session", "started", "ended", seconds.alias("seconds"), "views", "pages", "entry_url", "exit_url", "orders")


def _whole_minute(moment: str) -> Column:
    return F.col(moment) - F.make_dt_interval(secs=F.second(moment))


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """How many visits ``(started, ended)`` are open, one row per minute in which the number changes.

    A sweep over time: visits add one in their first minute and take it back after
    their last. Changes are summed per minute, then added up within each hour, on
    top of the sum of the hours before, so only one row per hour meets in one task.
    """
    opened = F.struct(_whole_minute("started").alias("minute"), F.lit(1).alias("change"))
    closed = F.struct((_whole_minute("ended") + F.make_dt_interval(mins=F.lit(1))).alias("minute"), F.lit(-1).alias("change"))
    changes = visits.select(F.inline(F.array(opened, closed))).groupBy("minute").agg(F.sum("change").alias("change")).where("change != 0")
    hourly = changes.withColumn("hour", F.col("minute") - F.make_dt_interval(mins=F.minute("minute")))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        hourly.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("minute"))
    return hourly.withColumn("within", within).join(before, "hour").select("minute", (F.col("before") + F.col("within")).alias("visits"))


def daily_visitor_sketches(log: DataFrame, precision: int = 14) -> DataFrame:
    """A sketch of each day's visitors, ``(day, visitors)``, from parsed lines ``(day, guid)``.

    Sketches have a fixed size of about ``2 ** precision`` bytes and can be merged, so any
    longer period's visitors can be told from them. Visitors are hashed first, because
    a sketch ignores empty texts.
    """
    dated = log.select(to_day("day").alias("day"), F.xxhash64("guid").alias("visitor")).where(F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.hll_sketch_agg("visitor", precision).alias("visitors"))


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Approximate distinct visitors per day, week (from Monday) and month, from daily sketches alone."""
    starts = {"day": F.col("day"), "week": F.trunc("day", "week"), "month": F.trunc("day", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), first.alias("first_day")) for name, first in starts.items()])
    merged = sketches.select("visitors", F.inline(periods)).groupBy("period", "first_day").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("period", "first_day", F.hll_sketch_estimate("visitors").alias("visitors"))


def visitor_retention(log: DataFrame) -> DataFrame:
    """How many of each week's new visitors come back later, from parsed lines ``(day, guid)``.

    Returns ``(first_week, weeks_later, visitors, share)``; weeks start on Monday. A visitor is
    reduced to the set of weeks they came in before anything is shuffled.
    """
    dated = log.select("guid", F.trunc(to_day("day"), "week").alias("week")).where(has_text("guid") & F.col("week").isNotNull())
    visitors = dated.groupBy("guid").agg(F.min("week").alias("first_week"), F.collect_set("week").alias("weeks"))
    later = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    returns = visitors.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", later).agg(F.count("*").alias("visitors"))
    new = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_week"))
    return returns.withColumn("share", F.col("visitors") / new)
