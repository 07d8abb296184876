"""Visit reports over the raw ``track_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import propensity, visits
from kestrel.operators.weblog import parse_track_log
from kestrel.plans.weblog import track_lines
from kestrel.session import checkpoint_root, join_path, scratch_path


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, length, pages and orders of every visit."""
    return visits.summarise_visits(visits.parse_views(track_lines(spark, data_dir)))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of open visits, one row per minute in which it changes."""
    return visits.concurrent_visits(visit_summary(spark, data_dir))


def visitors_by_period(spark: SparkSession, data_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Unique visitors per day, week and month from daily sketches, which are stored under ``sketch_path``."""
    path = sketch_path or scratch_path(spark, "visitor-sketches")
    log = parse_track_log(track_lines(spark, data_dir), keep=("guid",))
    visits.daily_visitor_sketches(log).write.parquet(path)
    return visits.visitors_by_period(spark.read.parquet(path))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new visitors come back in the weeks after."""
    return visits.visitor_retention(parse_track_log(track_lines(spark, data_dir), keep=("guid",)))


def visitor_order_scores(spark: SparkSession, data_dir: str, model_path: str | None = None, cut: str = "2026-03-16 00:00:00") -> DataFrame:
    """How likely each visitor seen before ``cut`` is to order from then on, see :func:`score_orders`."""
    return score_orders(track_lines(spark, data_dir), model_path or scratch_path(spark, "order-model"), cut)


def score_orders(lines: DataFrame, model_path: str, cut: str, held_out: float = 0.3) -> DataFrame:
    """Learn from tracker lines who orders from ``cut`` on, and score every visitor seen before it.

    Returns ``(visitor, ordered, held_out, score)``. A share of the visitors, drawn by a hash
    of their id, is held out: the model never sees them. It is saved to ``model_path``,
    which must not exist yet, with a table ``held_out`` in it that says how well it ranks
    those visitors. If nobody is left to learn from, scores are 0.5 and nothing is saved.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    draw = F.pmod(F.xxhash64("visitor", F.lit("held out")), F.lit(1000))
    histories = propensity.visitor_histories(propensity.parse_visitor_lines(lines), cut).withColumn("held_out", draw < round(1000 * held_out))
    # Training samples rows by their place, so places must not depend on how the log was read.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    histories = histories.repartition(tasks, "visitor").sortWithinPartitions("visitor").checkpoint()
    known = histories.where("not held_out")
    if known.isEmpty():
        return histories.select("visitor", "ordered", "held_out", F.lit(0.5).alias("score"))
    model = propensity.fit_order_model(known)
    model.save(model_path)
    scored = propensity.score_visitors(histories, model).select("visitor", "ordered", "held_out", "score")
    propensity.held_out_report(scored).write.parquet(join_path(model_path, "held_out"))
    return scored
