"""Tables made in the session: local records, integer ranges and random normal values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_records(spark: SparkSession, rows: Iterable, schema: T.StructType | str | list[str] | None = None) -> DataFrame:
    """A table from local rows (tuples, dicts or Rows) with an inferred or declared schema.

    Meant for small lookup tables and examples; large data belongs in files.
    """
    return spark.createDataFrame(list(rows), schema)


def id_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Integers in ``[start, end)`` as ``id``, generated in parallel."""
    return spark.range(start, end, 1, partitions)


def normal_table(spark: SparkSession, n: int = 10000, cols: int = 1, seed: int = 0,
                 partitions: int | None = None) -> DataFrame:
    """``n`` rows of independent standard-normal values: a ``value`` column for one
    column, else a ``values`` array of ``cols`` values. Generated on the executors."""
    base = spark.range(0, n, 1, partitions)
    if cols == 1:
        return base.select(F.randn(seed).alias("value"))
    return base.select(F.array(*[F.randn(seed + i) for i in range(cols)]).alias("values"))
