"""Jobs over labelled feature vectors stored as LIBSVM text lines (``svm_lines``).

Lines are parsed once per job into ``(label, size, indices, values)``. Models
train on sparse vectors, with ``pyspark.ml`` estimators on a reproducible hash
split, and report hold-out measures as one-row tables. Dense feature arrays are
derived only where they are the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import argmax_of, sparse_vector, squared_distance, to_array, to_vector, value_at
from kestrel.operators import features, iterative, metrics, models, sampling
from kestrel.session import scratch_path
from kestrel.sources import formats
from kestrel.sources.tables import read_table

SPLIT_SEED = 42
TREE_SEED = 42


def svm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw LIBSVM text lines."""
    return read_table(spark, data_dir, "svm_lines").select("line")


def svm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed LIBSVM rows; malformed lines are left out (see :func:`run_svm_parse`)."""
    parsed, _ = formats.parse_libsvm(svm_lines(spark, data_dir))
    return parsed


def svm_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIBSVM lines set aside as malformed, with their text (blank and comment lines are not malformed)."""
    _, malformed = formats.parse_libsvm(svm_lines(spark, data_dir))
    return malformed


def run_svm_parse(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> None:
    """Job entry point: parse LIBSVM text into a Parquet table, keeping malformed lines aside."""
    lines = (
        spark.read.parquet(input_path).select("line")
        if input_path.endswith(".parquet")
        else formats.read_lines(spark, input_path)
    )
    parsed, malformed = formats.parse_libsvm(lines)
    parsed.write.mode("overwrite").parquet(output_path)
    malformed.write.mode("overwrite").parquet(quarantine_path)


def dense_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Parsed rows with dense features ``x``, and the dimension count."""
    parsed, _, size = formats.parse_libsvm_sized(svm_lines(spark, data_dir))
    return formats.with_dense(parsed, "x"), size


def feature_vectors_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed rows with a vector column to Parquet and read them back."""
    stored = svm_parse(spark, data_dir).withColumn("features", sparse_vector("size", "indices", "values"))
    path = scratch_path(spark, "feature-vectors")
    stored.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return back.select("label", "size", "indices", "values")


def svm_feature_binarize(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Dense features turned into 0/1 by a strict threshold."""
    dense, _ = dense_rows(spark, data_dir)
    return features.binarize(dense, "x", "binary", threshold).select("label", "binary")


def svm_vector_index(spark: SparkSession, data_dir: str, max_categories: int = 10) -> DataFrame:
    """Dense features with low-cardinality dimensions recoded as category indexes."""
    dense, _ = dense_rows(spark, data_dir)
    indexed, categorical = features.index_vector(dense, "x", "indexed", max_categories)
    cats = F.array(*[F.lit(int(c)) for c in categorical]).cast("array<int>")
    return indexed.select("label", "indexed", cats.alias("categorical"))


def svm_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense features scaled to unit L1 norm and to unit maximum norm."""
    dense, _ = dense_rows(spark, data_dir)
    l1 = features.normalize(dense, "x", "l1", 1.0)
    both = features.normalize(l1, "x", "linf", float("inf"))
    return both.select("label", "l1", "linf")


def svm_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense features divided by each dimension's sample standard deviation."""
    dense, _ = dense_rows(spark, data_dir)
    return features.standardize(dense, "x", "scaled").select("label", "scaled")


def svm_scale_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense features multiplied by the weight ``d mod 3`` of their dimension."""
    dense, dim = dense_rows(spark, data_dir)
    weights = [float(d % 3) for d in range(dim)]
    return features.scale_elementwise(dense, "x", "weighted", weights).select("label", "weighted")


def svm_poly_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-2 polynomial expansion of the first two coordinates."""
    first_two = svm_parse(spark, data_dir).select("label", F.array(_coordinate(0), _coordinate(1)).alias("xy"))
    return features.expand_polynomial(first_two, "xy", "poly", 2).select("label", "poly")


def svm_pca(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Projection of the dense features on their top ``k`` principal components."""
    dense, _ = dense_rows(spark, data_dir)
    return features.pca(dense, "x", "pca", k).select("label", "pca")


def _coordinate(i: int) -> Column:
    return value_at("indices", "values", i)


def svm_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every dimension over all parsed rows."""
    return features.sparse_statistics(svm_parse(spark, data_dir)).select("dim", "mean")


def svm_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the label with each dimension; null on zero variance."""
    return features.sparse_statistics(svm_parse(spark, data_dir)).select("dim", "corr")


def train_test_split(spark: SparkSession, data_dir: str, train: float = 0.7, seed: int = SPLIT_SEED) -> DataFrame:
    """Every parsed row once, tagged ``train`` or ``test``."""
    return sampling.split_by_weights(svm_parse(spark, data_dir), {"train": train, "test": 1.0 - train}, seed)


def kmeans_lloyd(
    spark: SparkSession, data_dir: str, k: int = 5, tol: float = 1e-4, max_iter: int = 100
) -> DataFrame:
    """Lloyd's k-means from the ``k`` smallest distinct points."""
    dense, _ = dense_rows(spark, data_dir)
    points = dense.select("x")
    start = iterative.smallest_distinct_points(points, "x", k)
    centres, counts, _ = iterative.kmeans_lloyd(points, "x", start, tol, max_iter)
    return spark.createDataFrame(
        [(i, [float(v) for v in c], int(n)) for i, (c, n) in enumerate(zip(centres, counts))],
        "cluster int, center array<double>, points bigint",
    )


def run_kmeans_lloyd(spark: SparkSession, input_path: str, k: int, tol: float, output_path: str) -> None:
    """Job entry point: LIBSVM text in, centres out as Parquet."""
    parsed, _ = formats.read_libsvm(spark, input_path)
    points = formats.with_dense(parsed, "x").select("x")
    start = iterative.smallest_distinct_points(points, "x", k)
    centres, counts, _ = iterative.kmeans_lloyd(points, "x", start, tol)
    spark.createDataFrame(
        [(i, c, n) for i, (c, n) in enumerate(zip(centres, counts))],
        "cluster int, center array<double>, points bigint",
    ).write.mode("overwrite").parquet(output_path)


def logistic_gradient_descent(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Weights after ``iterations`` full-sum gradient steps of logistic loss from zero."""
    dense, dim = dense_rows(spark, data_dir)
    points = dense.select("x", F.when(F.col("label") > 0, 1.0).otherwise(-1.0).alias("y"))
    w = iterative.logistic_gradient_descent(points, "x", "y", dim, iterations)
    return spark.createDataFrame([(d, float(v)) for d, v in enumerate(w)], "dim int, weight double")


def run_logistic_gradient_descent(spark: SparkSession, input_path: str, iterations: int, output_path: str) -> None:
    """Job entry point: LIBSVM text in, ``(dim, weight)`` Parquet out."""
    parsed, _, dim = formats.parse_libsvm_sized(formats.read_lines(spark, input_path))
    dense = formats.with_dense(parsed, "x")
    points = dense.select("x", F.when(F.col("label") > 0, 1.0).otherwise(-1.0).alias("y"))
    w = iterative.logistic_gradient_descent(points, "x", "y", dim, iterations)
    spark.createDataFrame([(d, float(v)) for d, v in enumerate(w)], "dim int, weight double").write.mode(
        "overwrite"
    ).parquet(output_path)


def _first_coordinate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return svm_parse(spark, data_dir).select(_is_positive().alias("label"), _coordinate(0).alias("score"))


def svm_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve areas of the first coordinate as a score for the positive label."""
    return metrics.binary_metrics(_first_coordinate_scores(spark, data_dir), "score", "label")


def _largest(*dims: int) -> Column:
    """The three-class label or prediction: which of the coordinates is the largest."""
    return argmax_of([_coordinate(d) for d in dims]).cast("double")


def _three_class(parsed: DataFrame) -> DataFrame:
    return parsed.select(_largest(0, 1, 2).alias("label"), _largest(0, 1, 3).alias("prediction"))


def svm_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of a rule-based three-class prediction: the class is the largest of
    coordinates 0-2 and the prediction the largest of coordinates 0, 1 and 3."""
    return metrics.multiclass_metrics(_three_class(svm_parse(spark, data_dir)))


def svm_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the same rule-based three-class prediction."""
    return metrics.per_class_metrics(_three_class(svm_parse(spark, data_dir)))


def _report(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def _vec(parsed: DataFrame, label: Column) -> DataFrame:
    return parsed.select(label.alias("label"), sparse_vector("size", "indices", "values").alias("features"))


def svm_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear regression judged by hold-out RMSE."""
    from pyspark.ml.regression import LinearRegression

    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.7, SPLIT_SEED)
    train, test = _vec(train, F.col("label")), _vec(test, F.col("label"))
    estimator = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True)
    model, train_rows = models.fit_cached(estimator, train)
    rep = models.rmse_report(model.transform(test))
    nonzero = sum(1 for c in model.coefficients.toArray() if c != 0.0)
    return _report(
        spark,
        "train_rows bigint, test_rows bigint, test_rmse double, test_label_stddev double, nonzero int",
        (train_rows, rep["rows"], rep["rmse"], rep["stddev"], nonzero),
    )


def _is_positive() -> Column:
    return F.when(F.col("label") > 0, 1.0).otherwise(0.0)


def _binary(parsed: DataFrame) -> DataFrame:
    return _vec(parsed, _is_positive())


def _accuracy_table(spark: SparkSession, train_rows: int, rep: dict) -> DataFrame:
    return _report(
        spark,
        "train_rows bigint, test_rows bigint, test_accuracy double, majority_share double",
        (train_rows, rep["rows"], rep["accuracy"], rep["majority_share"]),
    )


def svm_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net logistic regression judged by hold-out accuracy."""
    from pyspark.ml.classification import LogisticRegression

    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.7, SPLIT_SEED)
    train, test = _binary(train), _binary(test)
    model, train_rows = models.fit_cached(LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8), train)
    return _accuracy_table(spark, train_rows, models.accuracy_report(model.transform(test)))


def svm_multinomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression of the three classes judged by hold-out accuracy."""
    from pyspark.ml.classification import LogisticRegression

    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.6, 11)
    train, test = _vec(train, _largest(0, 1, 2)), _vec(test, _largest(0, 1, 2))
    model, train_rows = models.fit_cached(LogisticRegression(family="multinomial", regParam=0.0, maxIter=100), train)
    return _accuracy_table(spark, train_rows, models.accuracy_report(model.transform(test)))


def svm_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 4-5-4-3 perceptron on the first four coordinates judged by hold-out accuracy."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.6, 1234)
    first_four = to_vector(F.array(*[_coordinate(d) for d in range(4)])).alias("features")
    train, test = (part.select(_largest(0, 1, 2).alias("label"), first_four) for part in (train, test))
    estimator = MultilayerPerceptronClassifier(layers=[4, 5, 4, 3], maxIter=100, blockSize=128, seed=1234)
    model, train_rows = models.fit_cached(estimator, train)
    return _accuracy_table(spark, train_rows, models.accuracy_report(model.transform(test)))


def tree_classifier_pipeline(max_depth: int = 5, max_bins: int = 32, max_categories: int = 4, kind: str = "tree"):
    """Label indexer, feature indexer (unseen values kept) and a Gini tree learner."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import (
        DecisionTreeClassifier,
        GBTClassifier,
        RandomForestClassifier,
    )
    from pyspark.ml.feature import StringIndexer, VectorIndexer

    if kind == "tree":
        learner = DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=TREE_SEED)
    elif kind == "forest":
        learner = RandomForestClassifier(numTrees=3, maxDepth=4, impurity="gini", featureSubsetStrategy="auto",
                                         maxBins=max_bins, seed=TREE_SEED)
    else:
        learner = GBTClassifier(maxIter=10, maxDepth=5, maxBins=max_bins, seed=TREE_SEED)
    learner.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="indexed_label"),
            VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=max_categories,
                          handleInvalid="keep"),
            learner,
        ]
    )


def _classifier_error(model, test: DataFrame) -> dict:
    predicted = model.transform(test)
    return models.accuracy_report(predicted, "indexed_label", "prediction")


def _tree_classification(spark: SparkSession, data_dir: str, kind: str):
    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.7, SPLIT_SEED)
    label = _is_positive() if kind == "boosted" else F.col("label")
    train, test = _vec(train, label), _vec(test, label)
    model, train_rows = models.fit_cached(tree_classifier_pipeline(kind=kind), train)
    rep = _classifier_error(model, test)
    return model, train_rows, rep


def svm_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree with indexed labels and features: hold-out error and tree text."""
    model, train_rows, rep = _tree_classification(spark, data_dir, "tree")
    tree_text = model.stages[-1].toDebugString
    return _report(
        spark,
        "train_rows bigint, test_rows bigint, test_error double, tree_text string",
        (train_rows, rep["rows"], 1.0 - rep["accuracy"], tree_text),
    )


def svm_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tree random forest judged by hold-out error."""
    _, train_rows, rep = _tree_classification(spark, data_dir, "forest")
    return _report(spark, "train_rows bigint, test_rows bigint, test_error double",
                   (train_rows, rep["rows"], 1.0 - rep["accuracy"]))


def svm_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (logistic loss) judged by hold-out error."""
    _, train_rows, rep = _tree_classification(spark, data_dir, "boosted")
    return _report(spark, "train_rows bigint, test_rows bigint, test_error double",
                   (train_rows, rep["rows"], 1.0 - rep["accuracy"]))


def tree_regressor_pipeline(kind: str = "tree", max_categories: int = 4):
    """Feature indexer and a variance tree learner (single, forest or boosted)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorIndexer
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor

    if kind == "tree":
        learner = DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=TREE_SEED)
    elif kind == "forest":
        learner = RandomForestRegressor(numTrees=3, maxDepth=4, impurity="variance",
                                        featureSubsetStrategy="auto", seed=TREE_SEED)
    else:
        learner = GBTRegressor(maxIter=10, maxDepth=5, lossType="squared", seed=TREE_SEED)
    learner.setFeaturesCol("indexed_features")
    return Pipeline(
        stages=[
            VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=max_categories,
                          handleInvalid="keep"),
            learner,
        ]
    )


def _tree_regression(spark: SparkSession, data_dir: str, kind: str):
    train, test = sampling.train_test(svm_parse(spark, data_dir), 0.7, SPLIT_SEED)
    train, test = _vec(train, F.col("label")), _vec(test, F.col("label"))
    model, train_rows = models.fit_cached(tree_regressor_pipeline(kind), train)
    rep = models.rmse_report(model.transform(test))
    return model, train_rows, rep, test


def _rmse_table(spark: SparkSession, train_rows: int, rep: dict) -> DataFrame:
    return _report(
        spark,
        "train_rows bigint, test_rows bigint, test_rmse double, test_label_stddev double",
        (train_rows, rep["rows"], rep["rmse"], rep["stddev"]),
    )


def svm_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance decision tree judged by hold-out RMSE."""
    _, n, rep, _ = _tree_regression(spark, data_dir, "tree")
    return _rmse_table(spark, n, rep)


def svm_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tree random forest regressor judged by hold-out RMSE."""
    _, n, rep, _ = _tree_regression(spark, data_dir, "forest")
    return _rmse_table(spark, n, rep)


def svm_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted regression trees (squared loss) judged by hold-out RMSE."""
    _, n, rep, _ = _tree_regression(spark, data_dir, "boosted")
    return _rmse_table(spark, n, rep)


def svm_isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of the label on the first coordinate."""
    from pyspark.ml.regression import IsotonicRegression

    points = svm_parse(spark, data_dir).select(_coordinate(0).alias("x"), F.col("label").cast("double").alias("label"))
    model = IsotonicRegression(isotonic=True, featuresCol="x", labelCol="label").fit(points)
    distinct_x = points.select("x").distinct()
    return model.transform(distinct_x).select(
        "x", F.col("prediction").alias("fitted")
    )


def svm_kmeans(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Spark k-means; the reported cost is recomputed over the returned centres."""
    from pyspark.ml.clustering import KMeans

    dense, _ = dense_rows(spark, data_dir)
    points = dense.select(sparse_vector("size", "indices", "values").alias("features"), "x").persist()
    model = KMeans(k=k, seed=seed).fit(points)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    nearest = iterative.nearest_centre("x", centres)
    cs = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    dist = F.array_min(F.transform(cs, lambda c: squared_distance(F.col("x"), c)))
    per = points.select(nearest.alias("cluster"), dist.alias("d"))
    counts = {r["cluster"]: r["n"] for r in per.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    cost = per.agg(F.sum("d")).first()[0] or 0.0
    points.unpersist()
    return spark.createDataFrame(
        [(i, c, int(counts.get(i, 0)), float(cost)) for i, c in enumerate(centres)],
        "cluster int, center array<double>, points bigint, cost double",
    )


def svm_gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Two-component Gaussian mixture: weights, means, covariances and hard counts."""
    from pyspark.ml.clustering import GaussianMixture

    points = _vec(svm_parse(spark, data_dir), F.col("label")).select("features").persist()
    model = GaussianMixture(k=k, tol=1e-3, maxIter=100, seed=0).fit(points)
    counts = {r["prediction"]: r["n"] for r in model.transform(points).groupBy("prediction").agg(
        F.count("*").alias("n")).collect()}
    gaussians = model.gaussians
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, gaussians)):
        cov = g.cov.toArray()
        rows.append((i, float(w), [float(v) for v in g.mean.toArray()],
                     [float(v) for v in cov.reshape(-1)], int(counts.get(i, 0))))
    points.unpersist()
    return spark.createDataFrame(
        rows, "component int, weight double, mean array<double>, covariance array<double>, points bigint"
    )


def logistic_param_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression fitted with per-fit overrides; probability written to ``myProbability``."""
    model = _fit_with_overrides(spark, data_dir)
    scored = model.transform(_binary(svm_parse(spark, data_dir)))
    return scored.select("label", to_array("myProbability")[1].alias("p1"), F.col("prediction").cast("double"))


def _fit_with_overrides(spark: SparkSession, data_dir: str):
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(maxIter=10, regParam=0.01)
    overrides = {lr.maxIter: 20, lr.thresholds: [0.45, 0.55], lr.probabilityCol: "myProbability"}
    return lr.fit(_binary(svm_parse(spark, data_dir)), overrides)


def logistic_param_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective iteration count, thresholds and probability column of the fitted model."""
    model = _fit_with_overrides(spark, data_dir)
    return spark.createDataFrame(
        [(int(model.getMaxIter()), [float(t) for t in model.getThresholds()], model.getProbabilityCol())],
        "max_iter int, thresholds array<double>, probability_col string",
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save several fitted models, load them back and count changed predictions."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.regression import IsotonicRegression

    from kestrel.plans import ratings as rating_jobs

    results = []

    def compare(name: str, model, loaded, rows: DataFrame, pred: str = "prediction"):
        # Both models score the same row in one pass: the first prediction is kept
        # and the model's working columns dropped before the reloaded model runs.
        inputs = rows.columns
        first = model.transform(rows).select(*inputs, F.col(pred).alias("_before"))
        both = loaded.transform(first).select(F.col("_before"), F.col(pred).alias("_after"))
        counts = both.agg(
            F.count("*").alias("n"), F.count_if(~F.col("_before").eqNullSafe(F.col("_after"))).alias("bad")
        ).first()
        results.append((name, int(counts["n"]), int(counts["bad"])))

    # All models read the same split, so lines are parsed and drawn once.
    train, test = (part.persist() for part in sampling.train_test(svm_parse(spark, data_dir), 0.7, SPLIT_SEED))
    test_vec, train_vec = _vec(test, F.col("label")), _vec(train, F.col("label"))

    tree = tree_classifier_pipeline(kind="tree").fit(train_vec)
    compare("tree_classifier", tree, models.save_and_load(tree, scratch_path(spark, "tree")), test_vec)
    forest = tree_regressor_pipeline("forest").fit(train_vec)
    compare("forest_regressor", forest, models.save_and_load(forest, scratch_path(spark, "forest")), test_vec)
    boosted = tree_regressor_pipeline("boosted").fit(train_vec)
    compare("boosted_regressor", boosted, models.save_and_load(boosted, scratch_path(spark, "boosted")), test_vec)

    non_negative = F.forall("values", lambda v: v >= 0)
    nb_train = _vec(train.where(non_negative), F.col("label"))
    nb_test = _vec(test.where(non_negative), F.col("label"))
    if not nb_train.isEmpty() and not nb_test.isEmpty():
        nb = NaiveBayes(smoothing=1.0).fit(nb_train)
        compare("naive_bayes", nb, models.save_and_load(nb, scratch_path(spark, "bayes")), nb_test)

    iso_points = test.select(_coordinate(0).alias("x"), F.col("label").cast("double").alias("label"))
    iso_train = train.select(_coordinate(0).alias("x"), F.col("label").cast("double").alias("label"))
    iso = IsotonicRegression(featuresCol="x").fit(iso_train)
    compare("isotonic_regression", iso, models.save_and_load(iso, scratch_path(spark, "isotonic")), iso_points)

    als_model, pairs, _, _ = rating_jobs.fit_als(rating_jobs.ratings(spark, data_dir))
    compare("als", als_model, models.save_and_load(als_model, scratch_path(spark, "als")), pairs)

    test.unpersist()
    train.unpersist()
    return spark.createDataFrame(results, "model string, rows bigint, mismatches bigint")
