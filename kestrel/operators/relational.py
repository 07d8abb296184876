"""Relational building blocks: filters, joins, counts, SQL over named frames, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_count(df: DataFrame) -> DataFrame:
    """Global ``COUNT(*)`` as ``total``: partial counts per task, one tiny final merge."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as session views under the given names."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Derived columns from SQL over ``__THIS__``, as a reusable pipeline stage."""
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(statement=statement).transform(df)


def filter_between(df: DataFrame, column: str, low, high, select: Sequence[str]) -> DataFrame:
    """Rows with ``low <= column <= high`` (nulls excluded), projected; pushed into the scan."""
    return df.where(F.col(column).between(low, high)).select(*select)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    select: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join of a fact table with a dimension table, projected.

    No strategy hint: Catalyst broadcasts the dimension when its statistics are
    under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution can
    switch at run time; otherwise it is a sort-merge join with skew splitting.
    """
    return fact.join(dim, on, how).select(*select)


def head(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, no full sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Set union by column name."""
    return left.unionByName(right).distinct()


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols``; a single array column is first exploded into its elements."""
    if len(cols) == 1 and dict(df.dtypes)[cols[0]].startswith("array"):
        return df.select(F.explode(cols[0]).alias(cols[0])).distinct()
    return df.select(*cols).distinct()


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, count, mean, stddev, min, max)`` per column, in one scan.

    Every statistic is computed in a single typed aggregate and then unpivoted,
    instead of ``describe``'s string output.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def top_k_ranked(
    counts: DataFrame, k: int, order: Sequence[Column], select: Sequence[str], rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank column.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so the ranking window only ever
    sees ``k`` rows.
    """
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias(rank_name), *select)


def sort_with_positions(values: DataFrame, col: str, max_buckets: int = 1 << 16) -> DataFrame:
    """Every value with its 1-based position in ascending order, duplicates kept.

    A global numbering without a single-task window over the data: equal
    values are counted (map-side combined); counts are summed per range bucket
    of the value, with the bucket width chosen from the value range so there
    are at most ``max_buckets`` buckets; a running sum over that small bucket
    table gives each bucket its offset, and a running sum inside each bucket
    gives each value its first position. Positions are then generated per
    value in blocks, so a value repeated a billion times is spread over many
    tasks.
    """
    from kestrel.operators.sampling import replicate

    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_c"))
    bounds = counts.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds["lo"] is None:
        return counts.select(F.lit(0).cast("bigint").alias("pos"), F.col(col)).where(F.lit(False))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    bits = max(0, (hi - lo).bit_length() - max_buckets.bit_length() + 1)
    offset_value = F.col(col).cast("decimal(38,0)") - F.lit(lo).cast("decimal(38,0)")
    bucketed = counts.withColumn("_b", F.floor(offset_value / F.lit(1 << bits)).cast("bigint"))
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    offsets = per_bucket.select(
        "_b",
        (F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bc")).alias(
            "_off"
        ),
    )
    within = bucketed.withColumn(
        "_start",
        F.sum("_c").over(Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, 0))
        - F.col("_c"),
    )
    starts = within.join(offsets, "_b").select(col, "_c", (F.col("_off") + F.col("_start")).alias("_first"))
    expanded = replicate(starts, F.col("_c"), "_j")
    return expanded.select((F.col("_first") + F.col("_j") + 1).alias("pos"), F.col(col))
