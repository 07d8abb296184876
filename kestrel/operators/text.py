"""Text counting and tokenisation.

Word counts explode the text into words and aggregate with a map-side combine,
so a very common word (or the empty word) is collapsed per task before the
shuffle. Tokenisers are the ``pyspark.ml`` stages, which run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import top_k_ranked


def word_count(lines: DataFrame, col: str = "text") -> DataFrame:
    """``(word, count)`` splitting on every newline and every single space.

    Empty pieces are words, case is kept; null text gives no word.
    """
    words = lines.select(F.explode(F.split(F.col(col), "[\n ]", -1)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    return top_k_ranked(counts, k, [F.desc("count"), F.asc("word")], ["word", "count"])


def tokenize(df: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character (trailing empties dropped)."""
    from pyspark.ml.feature import Tokenizer

    return Tokenizer(inputCol=col, outputCol=out).transform(df.where(F.col(col).isNotNull()))


def regex_tokenize(
    df: DataFrame, col: str = "text", out: str = "tokens", pattern: str = r"\W", gaps: bool = True
) -> DataFrame:
    """Lower-case, then split on (or match) a Java regex; empty tokens are dropped."""
    from pyspark.ml.feature import RegexTokenizer

    stage = RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=gaps, minTokenLength=1)
    return stage.transform(df.where(F.col(col).isNotNull()))


def remove_stop_words(
    df: DataFrame, col: str = "tokens", out: str = "filtered", words: Sequence[str] | None = None
) -> DataFrame:
    """Drop stop words, ignoring case; the default list is Spark's English list."""
    from pyspark.ml.feature import StopWordsRemover

    stage = StopWordsRemover(inputCol=col, outputCol=out, caseSensitive=False)
    if words is not None:
        stage.setStopWords(list(words))
    return stage.transform(df)


def ngrams(df: DataFrame, col: str = "tokens", out: str = "ngrams", n: int = 2) -> DataFrame:
    from pyspark.ml.feature import NGram

    return NGram(n=n, inputCol=col, outputCol=out).transform(df)


def hashing_tf(
    df: DataFrame, col: str = "tokens", out: str = "tf", num_features: int = 20
) -> DataFrame:
    """Term counts folded into ``num_features`` buckets by 32-bit MurmurHash3 (seed 42)."""
    from pyspark.ml.feature import HashingTF

    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(df)


def exact_tf_idf(docs: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """Exact-term TF-IDF: ``tf * ln((N + 1) / (df + 1))`` with N the number of documents.

    Term frequencies are aggregated per (document, term); document
    frequencies per term. The two meet in one equi-join on the term, which
    adaptive execution splits when a common term makes one partition large.
    N is a single number brought to the driver.
    """
    n_docs = docs.count()
    terms = docs.select(id_col, F.explode(tokens_col).alias("term"))
    tf = terms.groupBy(id_col, "term").agg(F.count("*").cast("double").alias("tf"))
    doc_freq = tf.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1.0)))
    return tf.join(doc_freq, "term").select(
        id_col, "term", "tf", (F.col("tf") * idf).alias("tf_idf")
    )
