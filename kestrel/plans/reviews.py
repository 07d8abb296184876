"""Text jobs over ``reviews``: word counts, tokens, term weights, word vectors and
spam classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.vectors import to_array
from kestrel.operators import models, sampling, text
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

SEED = 42


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table."""
    return read_table(spark, data_dir, "reviews")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split on newlines and single spaces, with their counts."""
    return text.word_count(reviews(spark, data_dir).select("text"))


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Job entry point: count the words of text files (or a Parquet ``text`` column)
    and write ``(word, count)`` as Parquet."""
    if input_path.endswith(".parquet"):
        lines = spark.read.parquet(input_path).select("text")
    else:
        lines = spark.read.text(input_path).withColumnRenamed("value", "text")
    text.word_count(lines).write.mode("overwrite").parquet(output_path)


def top_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words of the review texts."""
    return text.top_words(word_count(spark, data_dir), k)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review text split at every white-space character."""
    return text.tokenize(reviews(spark, data_dir).select("review_id", "text")).select("review_id", "tokens")


def review_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review text split into word tokens at every non-word character."""
    tokens = text.regex_tokenize(reviews(spark, data_dir).select("review_id", "text"))
    return tokens.select("review_id", "tokens")


def review_tokens_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens without English stop words, ignoring case."""
    filtered = text.remove_stop_words(review_tokens(spark, data_dir), "tokens", "kept")
    return filtered.select("review_id", F.col("kept").alias("tokens"))


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive token pairs of each review."""
    grams = text.ngrams(review_tokens(spark, data_dir), "tokens", "bigrams", 2)
    return grams.select("review_id", "bigrams")


def review_hashed_tf(spark: SparkSession, data_dir: str, num_features: int = 20) -> DataFrame:
    """Per review, token counts folded into hashed buckets, one row per non-empty bucket."""
    hashed = text.hashing_tf(review_tokens(spark, data_dir), "tokens", "tf", num_features)
    cells = hashed.select("review_id", F.posexplode(to_array("tf")).alias("bucket", "tf"))
    return cells.where(F.col("tf") > 0).select("review_id", F.col("bucket").cast("int"), "tf")


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-term TF-IDF weights of every review."""
    return text.exact_tf_idf(review_tokens(spark, data_dir), "review_id", "tokens")


# Word2Vec merges one vocabulary-sized model per partition on the driver after
# every pass, and the vectors depend on the number of partitions. It is therefore
# a parameter with a fixed default, not the number of cores.
WORD2VEC_PARTITIONS = 8


def review_doc_vectors(spark: SparkSession, data_dir: str, size: int = 3, partitions: int = WORD2VEC_PARTITIONS) -> DataFrame:
    """Mean learned word vector of each review (every token in the vocabulary)."""
    from pyspark.ml.feature import Word2Vec

    tokens = review_tokens(spark, data_dir)
    model = Word2Vec(vectorSize=size, minCount=0, inputCol="tokens", outputCol="vec", seed=SEED,
                     numPartitions=partitions).fit(tokens)
    return model.transform(tokens).select("review_id", to_array("vec").alias("vector"))


def review_word_synonyms(
    spark: SparkSession, data_dir: str, word: str = "good", k: int = 40, partitions: int = WORD2VEC_PARTITIONS
) -> DataFrame:
    """The ``k`` vocabulary words closest in cosine similarity to ``word``."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.sql.window import Window

    tokens = review_tokens(spark, data_dir)
    model = Word2Vec(vectorSize=100, minCount=5, inputCol="tokens", outputCol="vec", seed=SEED,
                     numPartitions=partitions).fit(tokens)
    vocabulary = model.getVectors()
    if vocabulary.where(F.col("word") == word).isEmpty():
        schema = "rank int, word string, similarity double"
        return spark.createDataFrame([], schema)
    near = model.findSynonyms(word, k)
    rank = F.row_number().over(Window.orderBy(F.desc("similarity"), F.asc("word"))).cast("int")
    return near.select(rank.alias("rank"), "word", F.col("similarity").cast("double"))


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a label and a text."""
    return reviews(spark, data_dir).where(F.col("label").isNotNull() & F.col("text").isNotNull())


def review_naive_bayes(spark: SparkSession, data_dir: str, buckets: int = 1000, model_path: str | None = None) -> DataFrame:
    """Multinomial naive Bayes on hashed word-token counts, judged on a 40% hold-out.

    The model is saved to ``model_path``, which must not exist yet; without one
    it goes to a fresh folder under the checkpoint folder.
    """
    from pyspark.ml.classification import NaiveBayes

    rows = labelled_reviews(spark, data_dir).select("review_id", "text", F.col("label").cast("double"))
    train_rows, test_rows = sampling.train_test(rows, 0.6, 0)

    def featurize(part: DataFrame) -> DataFrame:
        tokens = text.regex_tokenize(part)
        return text.hashing_tf(tokens, "tokens", "features", buckets).select("label", "features")

    train, test = featurize(train_rows), featurize(test_rows)
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    model.save(model_path or scratch_path(spark, "review-naive-bayes"))
    report = models.accuracy_report(model.transform(test))
    train_rows = train.count()
    return spark.createDataFrame(
        [(train_rows, report["rows"], report["accuracy"], report["majority_share"])],
        "train_rows bigint, test_rows bigint, test_accuracy double, majority_share double",
    )


def text_classifier_pipeline(num_features: int = 262144, reg: float = 0.001, max_iter: int = 10):
    """Tokens, hashed term counts and logistic regression as one staged estimator."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, Tokenizer

    return Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            LogisticRegression(maxIter=max_iter, regParam=reg),
        ]
    )


def review_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam probability and prediction for every review, from a pipeline fitted on labelled ones."""
    train = labelled_reviews(spark, data_dir).select("text", models.binary_label())
    model = text_classifier_pipeline().fit(train)
    scored = model.transform(reviews(spark, data_dir).where(F.col("text").isNotNull()).select("review_id", "text"))
    return scored.select(
        "review_id",
        models.probability_of("probability", 1).alias("probability"),
        F.col("prediction").cast("double"),
    )


def review_cross_validation(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Cross-validated grid over hash size and penalty by area under ROC; refits the best."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    rows = labelled_reviews(spark, data_dir).select("review_id", "text", models.binary_label())
    weights = {str(i): 1.0 for i in range(folds)}
    with_folds = sampling.split_by_weights(rows, weights, SEED, "fold").withColumn(
        "fold", F.col("fold").cast("int")
    )
    pipeline = text_classifier_pipeline()
    hashing, logistic = pipeline.getStages()[1], pipeline.getStages()[2]
    grid = (
        ParamGridBuilder()
        .addGrid(hashing.numFeatures, [10, 100, 1000])
        .addGrid(logistic.regParam, [0.1, 0.01])
        .build()
    )
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
        numFolds=folds,
        foldCol="fold",
        parallelism=min(len(grid), 4),
    )
    cached = with_folds.persist()
    fitted = cv.fit(cached)
    cached.unpersist()
    settings = [
        (int(pm[hashing.numFeatures]), float(pm[logistic.regParam]), float(metric))
        for pm, metric in zip(grid, fitted.avgMetrics)
    ]
    best = max(settings, key=lambda s: (s[2], -s[0], s[1]))
    out = [(n, r, a, (n, r, a) == best) for n, r, a in settings]
    schema = T.StructType(
        [
            T.StructField("num_features", T.IntegerType()),
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("avg_auc", T.DoubleType()),
            T.StructField("best", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(out, schema)

