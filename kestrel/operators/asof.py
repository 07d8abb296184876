"""As-of joins: the value that held for a key at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def values_at(moments: DataFrame, changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Every distinct ``(key, at)`` of ``moments`` with the value of the latest change at or before it.

    ``changes`` has at most one row per key and moment; ``value`` is never null there
    (wrap columns that may be in a struct). A change without a moment holds from the
    beginning. Moments without any earlier change get a null value.

    No range join is needed: changes and moments are sorted together. They are dealt
    out by key and hour, with the last value of the hours before carried in, so a
    key that owns most of the rows is spread over as many tasks as it has hours.
    """
    hour = F.coalesce(F.substring(F.col(at).cast("string"), 1, 13), F.lit("")).alias("hour")
    asked = moments.select(key, at, F.lit(None).cast(changes.schema[value].dataType).alias(value), F.lit(True).alias("asked")).distinct()
    rows = changes.select(key, at, value, F.lit(False).alias("asked")).unionByName(asked).withColumn("hour", hour)
    change = F.when(~F.col("asked"), F.struct(at, value))
    blocks = rows.groupBy(key, "hour").agg(F.max(change)[value].alias("newest"))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(key, "hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy(key, "hour").orderBy(at, "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = rows.withColumn("latest", F.last(value, ignorenulls=True).over(so_far)).where("asked")
    return latest.join(carried, [key, "hour"]).select(key, at, F.coalesce("latest", "carried").alias(value))
