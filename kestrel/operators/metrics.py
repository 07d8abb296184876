"""Evaluation measures over prediction tables.

Every measure is an aggregate: classification measures start from the
confusion counts ``groupBy(label, prediction).count()`` -- at most
classes² rows -- and regression measures are one pass of sums.
Ratios with a zero denominator are 0, as in Spark's own metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def per_class_counts(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``(class, n, tp, fp, fn, total)`` for every class that occurs as a label."""
    confusion = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count("*").alias("c"))
    by_label = confusion.groupBy("l").agg(
        F.sum("c").alias("n"), F.sum(F.when(F.col("l") == F.col("p"), F.col("c")).otherwise(0)).alias("tp")
    )
    by_pred = confusion.groupBy(F.col("p").alias("l")).agg(F.sum("c").alias("predicted"))
    joined = by_label.join(by_pred, "l", "left")
    everything = Window.partitionBy(F.lit(1))
    return joined.select(
        F.col("l").alias("class"),
        "n",
        "tp",
        (F.coalesce(F.col("predicted"), F.lit(0)) - F.col("tp")).alias("fp"),
        (F.col("n") - F.col("tp")).alias("fn"),
        F.sum("n").over(everything).alias("total"),
    )


def f_measure(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    den = F.lit(b2) * precision + recall
    return F.when(den == 0, F.lit(0.0)).otherwise((1 + b2) * precision * recall / den)


def per_class_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", beta: float = 1.0) -> DataFrame:
    counts = per_class_counts(df, prediction, label)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        F.col("class").cast("double").alias("class"),
        precision.alias("precision"),
        recall.alias("recall"),
        f_measure(precision, recall, beta).alias("f1"),
    )


def multiclass_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Accuracy, error and label-weighted precision, recall, F1, F0.5 and false-positive rate."""
    counts = per_class_counts(df, prediction, label)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    fpr = _ratio(F.col("fp"), F.col("total") - F.col("n"))
    w = F.col("n") / F.col("total")
    stats = counts.select(
        (w * precision).alias("wp"),
        (w * recall).alias("wr"),
        (w * f_measure(precision, recall, 1.0)).alias("wf1"),
        (w * f_measure(precision, recall, 0.5)).alias("wf05"),
        (w * fpr).alias("wfpr"),
        "tp",
        "n",
    )
    agg = stats.agg(
        (F.sum("tp") / F.sum("n")).alias("accuracy"),
        F.sum("wp").alias("weighted_precision"),
        F.sum("wr").alias("weighted_recall"),
        F.sum("wf1").alias("weighted_f1"),
        F.sum("wf05").alias("weighted_f05"),
        F.sum("wfpr").alias("weighted_fpr"),
    )
    return agg.select(
        "accuracy",
        (F.lit(1.0) - F.col("accuracy")).alias("error"),
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "weighted_f05",
        "weighted_fpr",
    )


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """MSE, RMSE, MAE, R² and explained variance ``mean((ŷ − mean(y))²)`` in one pass of sums.

    R² is null if all labels are equal.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    sums = df.agg(
        F.count("*").alias("n"),
        F.sum(y).alias("sy"),
        F.var_pop(y).alias("var"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(F.abs(y - p)).alias("sae"),
    )
    n = F.col("n").cast("double")
    m = F.col("sy") / n
    sst = n * F.col("var")
    mse = F.col("sse") / n
    return sums.select(
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        (F.lit(1.0) - F.try_divide("sse", sst)).alias("r2"),
        (F.col("spp") / n - F.lit(2.0) * m * F.col("sp") / n + m * m).alias("explained_variance"),
    )


def binary_metrics(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Areas under the ROC and precision-recall curves over every distinct score.

    Uses Spark's ``BinaryClassificationEvaluator`` without down-sampling
    (``numBins=0``); a missing class gives nulls.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = df.sparkSession
    prepared = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    classes = prepared.agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    ).first()
    schema = "area_under_roc double, area_under_pr double"
    if not classes["pos"] or not classes["neg"]:
        return spark.createDataFrame([(None, None)], schema)
    roc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(prepared)
    pr = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderPR", numBins=0
    ).evaluate(prepared)
    return spark.createDataFrame([(float(roc), float(pr))], schema)


def multilabel_metrics(df: DataFrame, predicted: str, actual: str) -> DataFrame:
    """Row-averaged, micro and set measures for predicted and actual label sets."""
    p, a = F.array_distinct(F.col(predicted)), F.array_distinct(F.col(actual))
    rows = df.select(
        F.size(p).alias("np"),
        F.size(a).alias("na"),
        F.size(F.array_intersect(p, a)).alias("ni"),
        F.size(F.array_union(p, a)).alias("nu"),
        (F.array_sort(p) == F.array_sort(a)).alias("same"),
    )
    labels = df.select(F.explode(F.array_distinct(F.col(actual))).alias("l")).distinct().count()
    agg = rows.agg(
        F.count("*").alias("rows"),
        F.avg(_ratio(F.col("ni"), F.col("np"))).alias("precision"),
        F.avg(_ratio(F.col("ni"), F.col("na"))).alias("recall"),
        F.avg(_ratio(2 * F.col("ni"), F.col("np") + F.col("na"))).alias("f1"),
        F.avg(_ratio(F.col("ni"), F.col("nu"))).alias("accuracy"),
        F.sum("ni").alias("si"),
        F.sum("np").alias("sp"),
        F.sum("na").alias("sa"),
        F.sum(F.col("np") + F.col("na") - 2 * F.col("ni")).alias("sym"),
        F.avg(F.col("same").cast("double")).alias("subset_accuracy"),
    )
    micro_p = _ratio(F.col("si"), F.col("sp"))
    micro_r = _ratio(F.col("si"), F.col("sa"))
    return agg.select(
        "precision",
        "recall",
        "f1",
        "accuracy",
        micro_p.alias("micro_precision"),
        micro_r.alias("micro_recall"),
        _ratio(2 * F.col("si"), F.col("sp") + F.col("sa")).alias("micro_f1"),
        _ratio(F.col("sym"), F.col("rows") * F.lit(labels)).alias("hamming_loss"),
        "subset_accuracy",
    )


def per_label_metrics(df: DataFrame, predicted: str, actual: str, label_name: str = "label") -> DataFrame:
    """Precision, recall and F1 of every label found in some actual set."""
    p, a = F.array_distinct(F.col(predicted)), F.array_distinct(F.col(actual))
    cells = df.select(
        F.explode(F.array_union(p, a)).alias(label_name),
        p.alias("_p"),
        a.alias("_a"),
    )
    counts = cells.groupBy(label_name).agg(
        F.count_if(F.array_contains("_p", F.col(label_name)) & F.array_contains("_a", F.col(label_name))).alias("tp"),
        F.count_if(F.array_contains("_p", F.col(label_name)) & ~F.array_contains("_a", F.col(label_name))).alias("fp"),
        F.count_if(~F.array_contains("_p", F.col(label_name)) & F.array_contains("_a", F.col(label_name))).alias("fn"),
    ).where((F.col("tp") + F.col("fn")) > 0)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        label_name,
        precision.alias("precision"),
        recall.alias("recall"),
        f_measure(precision, recall, 1.0).alias("f1"),
    )
