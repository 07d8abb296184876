"""Visits, orders and hourly traffic of an arriving track log; what nothing can change any more is forgotten.

Files are named ``track/yyyy-MM-dd/HH/...`` by the hour in which they arrive, and
come in that order. A line is late if its time is more than :data:`LATE_HOURS` before
its file's hour. What is forgotten follows the files' hours, not the lines' times, so a
wrong clock on a visitor's machine can't close an hour too early.

Rows that later lines may still change are kept as a table below the checkpoint. Each
batch merges them with its own lines in one query over all keys, so its cost follows
the number of lines, however many visitors or sessions they belong to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from kestrel.functions.text import has_text, has_text_or_false, to_moment
from kestrel.operators.weblog import TRACK_LOG_LAYOUT, tab_fields
from kestrel.session import join_path
from kestrel.streaming.jobs import per_batch

HOUR = 3600
LATE_HOURS = 48
#: Files of one hour may be spread over batches, so rows are kept for longer by more than that.
SPREAD_HOURS = 2
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _seconds(moment: str) -> Column:
    """Seconds since 1970 of a time without zone."""
    return (F.col(moment) - F.expr(EPOCH)).cast("interval second").cast("long")


def _moment(seconds: str) -> Column:
    return F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, {seconds})")


def dated_lines(lines: DataFrame) -> DataFrame:
    """Every line: src_file, line, some of its fields, ``at``, ``arrived`` (both in seconds) and ``late``.

    ``at`` is null unless the line is valid and has a real time. ``arrived`` is null, and
    the line never late, in files that are named otherwise.

    No line is left out here: Spark would evaluate a filter on the fields before them,
    and split the line again for each. The streams call this on their source and filter each batch.
    """
    parts = {name: F.get("_f", TRACK_LOG_LAYOUT[name]).alias(name) for name in ("url", "guid", "session_id", "order_code")}
    hour = F.regexp_extract("src_file", r"^track/([0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2})/", 1)
    valid = has_text_or_false("line") & (F.size("_f") > 20)
    timed = lines.select("src_file", "line", tab_fields("line").alias("_f")).select(
        "src_file",
        "line",
        *parts.values(),
        F.when(valid, to_moment(F.get("_f", TRACK_LOG_LAYOUT["track_time"]))).alias("moment"),
        to_moment(F.concat(F.translate(hour, "/", " "), F.lit(":00:00"))).alias("hour"),
    )
    seconds = timed.withColumns({"at": _seconds("moment"), "arrived": _seconds("hour")})
    late = F.coalesce(F.col("at") < F.col("arrived") - LATE_HOURS * HOUR, F.lit(False))
    return seconds.withColumn("late", late).drop("moment", "hour")


def _merge_kept(
    dated: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame], schema: str, until: Column, checkpoint: str,
    newest: dict[int, int | None],
) -> DataFrame:
    """The dated lines of a batch merged with the rows that earlier batches left open.

    ``merge`` gets both and returns rows of ``schema``, which has an ``arrived``. They are written
    for the next batch, which takes up those that a line arriving on time may still change:
    the last such line has the time ``until``. Two folders take turns, so a batch that
    is repeated after a failure finds what the one before it left.

    ``newest`` passes on the last arrival among the rows of a batch, noted as they are written. Only
    the first batch after a restart looks it up in the rows.
    """
    spark = dated.sparkSession
    now, last = (join_path(checkpoint, "kept", str(n % 2)) for n in (batch_id, batch_id - 1))
    if batch_id:
        kept = spark.read.schema(schema).parquet(last)
        arrived = newest.pop(batch_id - 1) if batch_id - 1 in newest else kept.agg(F.max("arrived")).first()[0]
        if arrived is not None:
            kept = kept.where(until >= arrived - (LATE_HOURS + SPREAD_HOURS) * HOUR)
    else:
        kept = spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")
    seen = Observation()
    merged = merge(dated.where("at is not null"), kept).observe(seen, F.max("arrived").alias("arrived"))
    merged.write.mode("overwrite").parquet(now)
    newest[batch_id] = seen.get["arrived"]
    return spark.read.schema(schema).parquet(now)


def hourly_traffic_stream(lines: DataFrame, output: str, late_output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Page views and distinct visitors per hour as lines arrive; late lines are set aside in ``late_output``.

    Every batch writes what it adds to its hours, and :func:`read_hourly_traffic` sums
    that. The visitors of an hour are kept until its last lines could have arrived.
    """
    hour = (F.col("at") - F.pmod("at", F.lit(HOUR))).alias("hour")
    newest = {}
    schema = "hour long, guid string, arrived long, known boolean, seen boolean, views long, late long"

    def merge(dated: DataFrame, kept: DataFrame) -> DataFrame:
        views = (~F.col("late") & has_text("url")).cast("long").alias("views")
        counted = dated.select(hour, "guid", "arrived", F.lit(False).alias("known"), (~F.col("late")).alias("seen"), views, F.col("late").cast("long").alias("late"))
        known = kept.where("seen").withColumns({"known": F.lit(True), "views": F.lit(0).cast("long"), "late": F.lit(0).cast("long")})
        highest, sums = ("arrived", "known", "seen"), ("views", "late")
        return counted.unionByName(known).groupBy("hour", "guid").agg(*[F.max(c).alias(c) for c in highest], *[F.sum(c).alias(c) for c in sums])

    def add_up(batch: DataFrame, batch_id: int) -> DataFrame:
        aside = batch.where("late").select(hour, "src_file", "line")
        aside.write.mode("overwrite").parquet(join_path(late_output, f"batch_id={batch_id}"))
        merged = _merge_kept(batch, batch_id, merge, schema, F.col("hour") + HOUR, checkpoint, newest)
        added = merged.groupBy("hour").agg(F.sum("views").alias("views"), F.count_if(F.col("seen") & ~F.col("known")).alias("visitors"), F.sum("late").alias("late"))
        return added.where("views + visitors + late > 0")

    return per_batch(dated_lines(lines).drop("session_id", "order_code"), add_up, output, checkpoint, **trigger)


def read_hourly_traffic(spark: SparkSession, output: str) -> DataFrame:
    """``(hour, views, visitors, late)`` over all batches written so far."""
    added = spark.read.schema("hour long, views long, visitors long, late long").parquet(output)
    sums = added.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("views", "visitors", "late")])
    return sums.select(_moment("hour").alias("hour"), "views", "visitors", "late")


def visits_stream(lines: DataFrame, output: str, checkpoint: str, pause: int = 1800, **trigger) -> StreamingQuery:
    """Group arriving views into visits: a visitor's views no more than ``pause`` seconds apart.

    Each batch writes the visits that it changed, and those that a delayed view
    joined to an earlier one with no views, for :func:`read_visits` to leave out. A visit
    is kept until no view that arrives on time can reach it.
    """
    newest = {}
    schema = "guid string, started long, ended long, views long, urls array<string>, arrived long, joined array<long>, changed boolean"

    def merge(dated: DataFrame, kept: DataFrame) -> DataFrame:
        views = dated.where(~F.col("late") & has_text("url") & has_text("guid"))
        # Views in one span of this length are of one visit; a robot's are combined here, before they are sorted.
        spans = views.groupBy("guid", F.floor(F.col("at") / (pause + 1)).alias("span")).agg(
            F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("views"),
            F.collect_set("url").alias("urls"), F.max("arrived").alias("arrived"),
        )
        parts = spans.drop("span").withColumn("was", F.lit(None).cast("long")).unionByName(kept.drop("joined", "changed").withColumn("was", F.col("started")))
        by_time = Window.partitionBy("guid").orderBy("started")
        reached = F.max("ended").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.when(F.col("started") <= reached + pause, 0).otherwise(1)
        return parts.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(by_time)).groupBy("guid", "visit").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("views").alias("views"),
            F.array_distinct(F.flatten(F.collect_list("urls"))).alias("urls"), F.max("arrived").alias("arrived"),
            F.collect_list("was").alias("joined"), F.max(F.col("was").isNull()).alias("changed"),
        ).drop("visit")

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        merged = _merge_kept(batch, batch_id, merge, schema, F.col("ended") + pause, checkpoint, newest).where("changed")
        none = F.lit(0).cast("long")
        now = F.struct("started", "ended", "views", F.size("urls").cast("long").alias("pages"))
        gone = F.transform(F.array_remove("joined", F.col("started")), lambda was: F.struct(was.alias("started"), was.alias("ended"), none.alias("views"), none.alias("pages")))
        return merged.withColumn("rows", F.concat(F.array(now), gone)).select(F.col("guid").alias("visitor"), F.inline("rows"))

    return per_batch(dated_lines(lines).select("guid", "url", "at", "arrived", "late"), changes, output, checkpoint, **trigger)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """``(visitor, started, ended, views, pages)``: every visit as the last batch that changed it left it."""
    changes = spark.read.schema("visitor string, started long, ended long, views long, pages long, batch_id long").parquet(output)
    latest = changes.groupBy("visitor", "started").agg(F.max(F.struct("batch_id", "ended", "views", "pages")).alias("last"))
    kept = latest.where("last.views > 0").select("visitor", "started", "last.*")
    return kept.select("visitor", _moment("started").alias("started"), _moment("ended").alias("ended"), "views", "pages")


def order_views_stream(lines: DataFrame, output: str, checkpoint: str, within: int = HOUR, **trigger) -> StreamingQuery:
    """For each order, the session's last view before it, at most ``within`` seconds earlier.

    Views and orders of a session may arrive in any order. Both are kept until no line
    that arrives on time can match them; each batch writes the orders whose time or
    view it may have changed, for :func:`read_order_views`.
    """
    newest = {}
    schema = "session string, at long, url string, codes array<string>, arrived long, fresh boolean, before struct<at: long, url: string, fresh: boolean>"

    def merge(dated: DataFrame, kept: DataFrame) -> DataFrame:
        views = dated.where(~F.col("late") & has_text("url") & has_text("session_id"))
        codes = F.when(has_text("order_code"), F.array("order_code")).alias("codes")
        new = views.select(F.col("session_id").alias("session"), "at", "url", codes, "arrived", F.lit(True).alias("fresh"))
        moments = new.unionByName(kept.drop("before").withColumn("fresh", F.lit(False))).groupBy("session", "at").agg(
            F.min("url").alias("url"), F.array_distinct(F.flatten(F.collect_list("codes"))).alias("codes"),
            F.max("arrived").alias("arrived"), F.max("fresh").alias("fresh"),
        )
        before = F.lag(F.struct("at", "url", "fresh")).over(Window.partitionBy("session").orderBy("at"))
        # Only an order's view is asked for; those before other views would store most urls twice.
        return moments.withColumn("before", F.when(F.size("codes") > 0, before))

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        merged = _merge_kept(batch, batch_id, merge, schema, F.col("at") + within, checkpoint, newest)
        view = F.when(F.col("before.at") >= F.col("at") - within, F.col("before"))
        changed = F.col("fresh") | F.coalesce("before.fresh", F.lit(False))
        orders = merged.withColumn("order", F.struct("at", view.alias("view"), changed.alias("changed")))
        first = orders.select("session", "order", F.explode("codes").alias("order_code")).groupBy("session", "order_code").agg(F.min("order").alias("order")).where("order.changed")
        return first.select("session", "order_code", F.col("order.at").alias("ordered_at"), F.col("order.view.at").alias("viewed_at"), "order.view.url")

    return per_batch(dated_lines(lines).select("session_id", "url", "order_code", "at", "arrived", "late"), changes, output, checkpoint, **trigger)


ORDER_SCHEMA = "session string, order_code string, ordered_at long, viewed_at long, url string"


def read_order_views(spark: SparkSession, output: str) -> DataFrame:
    """``(session, order_code, ordered_at, viewed_at, url)``: each order once, with its earliest time."""
    changes = spark.read.schema(f"{ORDER_SCHEMA}, batch_id long").parquet(output)
    # An order's time can only move back, so its earliest row counts, as the last batch left it.
    best = F.max(F.struct((-F.col("ordered_at")).alias("earliest"), "batch_id", "ordered_at", "viewed_at", "url")).alias("best")
    latest = changes.groupBy("session", "order_code").agg(best).select("session", "order_code", "best.*")
    return latest.select("session", "order_code", _moment("ordered_at").alias("ordered_at"), _moment("viewed_at").alias("viewed_at"), "url")
