"""Reports and samples over the ``page_views`` table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import has_text_or_false, to_moment
from kestrel.operators import sampling, weblog
from kestrel.operators.asof import values_at
from kestrel.sources.tables import read_table

DEFAULT_SEED = 42


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view table."""
    return read_table(spark, data_dir, "page_views")


def page_view_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day (first ten characters of the track time): page-view records, distinct
    sessions and distinct logged-in visitors, from one scan.

    Each record is emitted once as its session and once as its visitor; one
    aggregate by (day, kind, value) with a map-side combine dedups both, and a
    second by day counts them, so no per-distinct row copies are made.
    """
    views = page_views(spark, data_dir).where(F.col("track_time").isNotNull())
    day = F.substring("track_time", 1, 10)
    tagged = views.select(
        day.alias("day"),
        F.explode(
            F.array(
                F.struct(F.lit("s").alias("kind"), F.col("session_id").alias("value")),
                F.struct(F.lit("u").alias("kind"), F.col("end_user_id").alias("value")),
            )
        ).alias("t"),
    ).select("day", "t.kind", "t.value")
    distinct_values = tagged.groupBy("day", "kind", "value").agg(F.count("*").alias("n"))
    return distinct_values.groupBy("day").agg(
        F.sum(F.when(F.col("kind") == "s", F.col("n"))).cast("bigint").alias("views"),
        F.count_if((F.col("kind") == "s") & F.col("value").isNotNull()).alias("sessions"),
        F.count_if((F.col("kind") == "u") & has_text_or_false("value")).alias("visitors"),
    )


def page_view_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """About ``fraction`` of the page views, drawn with replacement."""
    return sampling.sample_fraction(page_views(spark, data_dir), fraction, seed, replace=True)


def page_view_exact_sample(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly ``n`` page views (or all of them) drawn without replacement."""
    return sampling.sample_exact(page_views(spark, data_dir), n, seed)


def stratified_visitor_sample(
    spark: SparkSession,
    data_dir: str,
    known: float = 0.5,
    anonymous: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Logged-in views kept with one probability, anonymous views with another."""
    stratum = F.when(has_text_or_false("end_user_id"), F.lit("known")).otherwise(F.lit("anonymous"))
    return sampling.sample_stratified(
        page_views(spark, data_dir), stratum, {"known": known, "anonymous": anonymous}, seed
    )


def sample_key_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rows and share of each session in the table and in a ``fraction`` sample."""
    return sampling.key_shares(page_views(spark, data_dir), "session_id", fraction, seed)


CATEGORY_CUTOFF_DAY = "2026-03-15"
TRACK_TIME_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _user_category_sets(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Per logged-in user: categories browsed up to ``cutoff`` (P) and after it (A).

    Sets are built with ``collect_set``, combined per task, and are bounded by
    the number of categories rather than by the user's page views.
    """
    views = page_views(spark, data_dir)
    category = F.regexp_extract("url", r"/list/([^?]*)", 1)
    day = F.substring("track_time", 1, 10)
    browsed = views.where(has_text_or_false("end_user_id") & F.col("url").contains("/list/")).select(
        "end_user_id", category.alias("category"), day.alias("day")
    )
    sets = browsed.groupBy("end_user_id").agg(
        F.collect_set(F.when(F.col("day") <= cutoff, F.col("category"))).alias("predicted"),
        F.collect_set(F.when(F.col("day") > cutoff, F.col("category"))).alias("actual"),
    )
    return sets.where(F.size("actual") > 0)


def category_multilabel_metrics(spark: SparkSession, data_dir: str, cutoff: str = CATEGORY_CUTOFF_DAY) -> DataFrame:
    """Multi-label measures of first-half categories against second-half categories."""
    from kestrel.operators import metrics

    return metrics.multilabel_metrics(_user_category_sets(spark, data_dir, cutoff), "predicted", "actual")


def category_per_label_metrics(spark: SparkSession, data_dir: str, cutoff: str = CATEGORY_CUTOFF_DAY) -> DataFrame:
    """Precision, recall and F1 of each category browsed in the second half of the month."""
    from kestrel.operators import metrics

    return metrics.per_label_metrics(_user_category_sets(spark, data_dir, cutoff), "predicted", "actual", "category")


def _epoch_seconds(text_col: str):
    """Seconds since 1970 of a valid ``yyyy-MM-dd HH:mm:ss`` text, read as wall-clock time
    (no time-zone shifts), else null."""
    t = F.col(text_col)
    valid = t.rlike(TRACK_TIME_FORMAT) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    seconds = (
        F.unix_date(F.to_date(F.substring(t, 1, 10))).cast("bigint") * 86400
        + F.substring(t, 12, 2).cast("bigint") * 3600
        + F.substring(t, 15, 2).cast("bigint") * 60
        + F.substring(t, 18, 2).cast("bigint")
    )
    return F.when(valid, seconds)


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: duration in seconds (+1), censor flag and two features."""
    timed_all = page_views(spark, data_dir).select(
        "session_id", "url", _epoch_seconds("track_time").alias("t")
    ).where(F.col("t").isNotNull())
    latest = timed_all.agg(F.max("t")).first()[0]
    timed = timed_all.where(F.col("session_id").isNotNull())
    per_session = timed.groupBy("session_id").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.count("*").alias("views"),
        F.count_distinct("url").alias("urls"),
    )
    return per_session.select(
        "session_id",
        (F.col("last") - F.col("first") + 1).cast("double").alias("duration"),
        F.when(F.col("last") >= F.lit(latest) - 3600, 0.0).otherwise(1.0).alias("censor"),
        F.col("views").cast("double").alias("views"),
        F.col("urls").cast("double").alias("urls"),
    )


def session_survival_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weibull accelerated-failure-time fit of session length; 30% and 60% quantiles per session."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import AFTSurvivalRegression

    from kestrel.functions.vectors import to_array

    lengths = session_lengths(spark, data_dir).persist()
    # The likelihood is fitted on durations in units of their mean: the maximum is the
    # same up to that factor, but the optimiser starts near it instead of e^14 away.
    unit = lengths.agg(F.avg("duration")).first()[0] or 1.0
    rows = VectorAssembler(inputCols=["views", "urls"], outputCol="features").transform(
        lengths.withColumn("scaled", F.col("duration") / F.lit(unit))
    )
    model = AFTSurvivalRegression(
        labelCol="scaled", censorCol="censor", quantileProbabilities=[0.3, 0.6], quantilesCol="q"
    ).fit(rows)
    lengths.unpersist()
    q = to_array("q")
    return model.transform(rows).select(
        "session_id",
        "duration",
        "censor",
        (q[0] * F.lit(unit)).alias("q30"),
        (q[1] * F.lit(unit)).alias("q60"),
    )


def session_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.2) -> DataFrame:
    """Sets of urls visited together in at least ``min_support`` of the session baskets.

    Baskets hold only urls that are frequent by themselves, since no other url is in
    a frequent set. That bounds the basket of a robot session by the few urls that
    can be frequent. Sessions without any of them stay as empty baskets and count.
    """
    from pyspark.ml.fpm import FPGrowth

    visits = (
        page_views(spark, data_dir)
        .where(F.col("session_id").isNotNull() & has_text_or_false("url"))
        .select("session_id", "url")
        .distinct()
    )
    sessions = visits.select("session_id").distinct().count()
    frequent = visits.groupBy("url").count().where(F.col("count") >= math.ceil(min_support * sessions))
    items = F.collect_set(F.when(F.col("count").isNotNull(), F.col("url")))
    baskets = visits.join(frequent, "url", "left").groupBy("session_id").agg(items.alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("count"))


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and sessions by day, city and page with all subtotals."""
    return weblog.traffic_subtotals(page_views(spark, data_dir))


def page_view_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page view with the name its user had at that moment."""
    return name_views(page_views(spark, data_dir), read_table(spark, data_dir, "site_users"), read_table(spark, data_dir, "user_updates"))


def name_views(views: DataFrame, users: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``fname`` and ``lname`` as of each view's time, from a feed of name changes.

    ``users`` has the names from before the first update. Updates of a user at the
    same moment count in the order of their ids. Names are looked up once per user
    and second; views without a user or a time take no part in any shuffle.
    """
    name = F.struct("fname", "lname").alias("name")
    user = F.col("user_id").cast("string").alias("end_user_id")
    start = users.select(user, F.lit(None).cast("timestamp_ntz").alias("at"), name)
    newest = updates.groupBy("user_id", "updated_at").agg(F.max_by(F.struct("fname", "lname"), "update_id").alias("name"))
    changes = start.unionByName(newest.select(user, F.col("updated_at").cast("timestamp_ntz").alias("at"), "name"))
    timed = views.select("track_time", "url", "session_id", "end_user_id", to_moment("track_time", " T").alias("at"))
    has_user = F.coalesce(F.col("end_user_id").rlike(r"^-?[0-9]+\z") & F.col("at").isNotNull(), F.lit(False))
    known = timed.where(has_user)
    names = values_at(known, changes, "end_user_id", "at", "name")
    named = known.join(names, ["end_user_id", "at"], "left")
    others = timed.where(~has_user).withColumn("name", F.lit(None).cast(changes.schema["name"].dataType))
    return named.unionByName(others).select("track_time", "url", "session_id", "end_user_id", "name.fname", "name.lname")
