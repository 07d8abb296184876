"""Turn a raw document table into a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, sf_dir), works on all documents that its predecessor
kept and returns a DataFrame; the folder `sf_dir` has the tables `labels` and
`benchmark`. All stages but the last return the columns of `documents`.

    python corpus_pipeline.py <folder of tables> <output folder>
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, exact, mixing, near, quality
from kestrel.llm.tables import numbered
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.7


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents except those whose ids `find` returns, given their ids and texts.

    Where an id is missing or repeated, rows are numbered first and dropped by their
    number. Columns travel in one struct, so any names will do.
    """
    whole = docs.select(F.struct("*").alias("whole"))
    key = F.col("whole.doc_id").cast("long")
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        whole, key = numbered(whole), F.col("row")
    keyed = whole.select(key.alias("key"), "whole")
    dropped = find(keyed.select(F.col("key").alias("doc_id"), "whole.text")).select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(dropped, "key", "left_anti").select("whole.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, F.struct("*").alias("whole"))
    return scored.where(F.col("score") >= MIN_QUALITY).select("whole.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return _without(docs, lambda texts: exact.find_exact_copies(texts).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _without(docs, lambda texts: near.find_near_copies(texts).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return _without(docs, lambda texts: decontamination.find_leaks(texts, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: the texts that fill each slot, numbered in training order."""
    return mixing.mix_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
