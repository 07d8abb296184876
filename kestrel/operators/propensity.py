"""How likely visitors are to order soon, learnt from what earlier visitors did."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import has_text, has_text_or_false, to_moment
from kestrel.operators.metrics import binary_metrics
from kestrel.operators.models import binary_label, probability_of
from kestrel.operators.weblog import parse_track_log

#: What is known of a visitor; see `visitor_histories`.
FEATURES = ["views", "days", "orders", "basket_views", "signed_in", "first_seen", "last_seen"]
BASKET_PAGE = r"/cart\b"


def parse_visitor_lines(lines: DataFrame) -> DataFrame:
    """Dated lines of known visitors, ``(visitor, at, url, order_code, end_user_id)``, from raw tracker lines."""
    log = parse_track_log(lines, keep=("guid", "track_time", "url", "order_code", "end_user_id"))
    dated = log.where(has_text("guid")).select(
        F.col("guid").alias("visitor"), to_moment("track_time").alias("at"), "url", "order_code", "end_user_id"
    )
    return dated.where("at is not null")


def visitor_histories(log: DataFrame, until: str, basket_page: str = BASKET_PAGE) -> DataFrame:
    """Each visitor's behaviour before ``until``, and whether they ordered from then on.

    Counts lines (``views``), days, lines with an order and views of the basket; ``signed_in``
    counts lines with a user id, ``first_seen`` and ``last_seen`` are days before ``until``. Visitors
    without a line before ``until`` are left out. Lines are combined per day first, so a
    robot that owns a tenth of the log is a row a day when its history is put together.
    """
    cut = F.lit(until).cast("timestamp_ntz")
    ordered = has_text_or_false("order_code")
    daily = log.groupBy("visitor", F.to_date("at").alias("day"), (F.col("at") < cut).alias("past")).agg(
        F.count("*").alias("views"),
        F.count_if(ordered).alias("orders"),
        F.count_if(F.col("url").rlike(basket_page)).alias("basket_views"),
        F.count_if(has_text("end_user_id")).alias("signed_in"),
    )
    age = F.when(F.col("past"), F.date_diff(cut.cast("date"), "day"))
    sums = [F.sum(F.when(F.col("past"), F.col(c))).alias(c) for c in ("views", "orders", "basket_views", "signed_in")]
    histories = daily.groupBy("visitor").agg(
        *sums,
        F.count_if("past").alias("days"),
        F.max(age).alias("first_seen"),
        F.min(age).alias("last_seen"),
        F.coalesce(F.bool_or(~F.col("past") & (F.col("orders") > 0)), F.lit(False)).alias("ordered"),
    )
    return histories.where("days > 0").select("visitor", *FEATURES, "ordered")


def fit_order_model(histories: DataFrame, trees: int = 40, depth: int = 6, min_visitors: int = 20, seed: int = 7) -> PipelineModel:
    """A forest that tells from a history whether the visitor will order.

    Every tree sees all visitors and a choice of features at each split. Splits then
    depend on whole counts only, so the same histories give the same model, in
    whatever order tasks finish. No leaf holds fewer than ``min_visitors``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=min_visitors, bootstrap=False, featureSubsetStrategy="sqrt", seed=seed
    )
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=stages).fit(histories.select(*FEATURES, binary_label("ordered")))


def score_visitors(histories: DataFrame, model: PipelineModel) -> DataFrame:
    """The histories with ``score``, the probability that the visitor orders."""
    scored = model.transform(histories).withColumn("score", probability_of("probability", 1))
    return scored.select(*histories.columns, "score")


def held_out_report(scored: DataFrame) -> DataFrame:
    """One row on the held-out visitors: their number, how many ordered, and the areas under the ROC and precision-recall curves."""
    held = scored.where("held_out")
    counts = held.agg(F.count("*").alias("visitors"), F.count_if("ordered").alias("ordered"))
    return counts.crossJoin(binary_metrics(held, label="ordered"))
