"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root, scratch_path

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a few numbers each that one task handles, see `packed`.
TASK_ROWS = 100_000
#: Members of one bucket of `running_starts`.
BUCKET_ROWS = 2_000


def saved(frame: DataFrame) -> DataFrame:
    """The same rows with their lineage cut, kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def numbered(frame: DataFrame) -> DataFrame:
    """The same rows with a number of their own in column `row`, written to the shared folder so that it stays."""
    path = scratch_path(frame.sparkSession, "rows")
    frame.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def packed(frame: DataFrame) -> DataFrame:
    """`saved` rows of a few numbers each, in as many tasks as their count needs.

    Steps on a small table then take no shuffle, or one with few files, however
    many shuffle partitions the session has for its large tables.
    """
    rows = saved(frame)
    return rows.coalesce(task_count(rows))


def task_count(rows: DataFrame) -> int:
    """How many tasks rows of a few numbers each need. `rows` is counted, so it should be saved."""
    return 1 + rows.count() // TASK_ROWS


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def running_starts(rows: DataFrame, group: str, bucket: str, order: list[str], size: str, start: str) -> DataFrame:
    """Add column `start`: the sum of `size` over the rows before this one in its group.

    Rows of a group are ordered by `bucket`, then by `order`. The sums are taken
    within buckets first and over bucket totals next, so a group that holds a
    large share of all rows is spread over as many tasks as it has buckets.
    """
    inner = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, bucket).agg(F.sum(size).alias("_total"))
    before = totals.select(
        F.col(group).alias("_group"), F.col(bucket).alias("_bucket"), F.coalesce(F.sum("_total").over(outer), F.lit(0)).alias("_before")
    )
    return (
        rows.withColumn("_inner", F.coalesce(F.sum(size).over(inner), F.lit(0)))
        .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
        .withColumn(start, F.col("_inner") + F.col("_before"))
        .drop("_group", "_bucket", "_before", "_inner")
    )
