"""Small sources, UDFs, distinct values, vector summaries and the queue stream."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from kestrel.operators import relational
from kestrel.sources import inline
from kestrel.streaming import jobs, sources


def test_range_and_records(spark):
    assert [r.id for r in inline.id_range(spark, 1, 5).collect()] == [1, 2, 3, 4]
    # Made-up people for the test.
    people = inline.from_records(spark, [("Ann", 30), ("Bo", 19)], "name string, age int")
    assert relational.filter_between(people, "age", 20, 40, ["name"]).collect()[0].name == "Ann"


def test_normal_table_moments(spark):
    df = inline.normal_table(spark, 20000, seed=3)
    row = df.agg(F.count("*").alias("n"), F.avg("value").alias("m"), F.var_samp("value").alias("v")).first()
    assert row.n == 20000 and abs(row.m) < 0.05 and abs(row.v - 1) < 0.05
    wide = inline.normal_table(spark, 100, cols=3, seed=1).first()
    assert len(wide["values"]) == 3


def test_distinct_values_of_arrays(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([2.0],), ([],)], "labels array<double>")
    assert sorted(r.labels for r in relational.distinct_values(df, ["labels"]).collect()) == [1.0, 2.0]


def test_queue_stream_counts_by_key(spark, scratch_dir):
    frames = [inline.id_range(spark, 1, 1001) for _ in range(3)]
    stream = sources.stream_queue(spark, frames, os.path.join(scratch_dir, "queue"))
    out = os.path.join(scratch_dir, "out")

    def count(batch, _):
        return batch.groupBy("frame", F.pmod("id", F.lit(10)).alias("k")).agg(F.count("*").alias("n"))

    jobs.per_batch(stream, count, out, os.path.join(scratch_dir, "ck")).awaitTermination()
    got = jobs.read_batches(spark, out).groupBy("frame", "k").agg(F.sum("n").alias("n")).collect()
    assert sorted((r.frame, r.k, r.n) for r in got) == [(f, k, 100) for f in range(3) for k in range(10)]


def test_word_counts_per_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    os.makedirs(root)
    for i, text in enumerate(["a b a", "a c"]):
        path = os.path.join(root, f"f{i}.txt")
        with open(path, "w") as handle:
            handle.write(text + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch_dir, "out")
    jobs.word_counts_per_batch(sources.stream_files(spark, root), out, os.path.join(scratch_dir, "ck")).awaitTermination()
    got = sorted((r.batch_id, r.word, r["count"]) for r in jobs.read_batches(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (1, "c", 1)]
