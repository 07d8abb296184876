"""Keyed-table maintenance: newest cell versions, upserts by key, packed and map-shaped rows.

Wide-column and key-value stores keep many versions per key. The newest
version is a ``max`` over a ``(version, value)`` struct per key -- a partial
aggregate, so a key with a huge version history is reduced inside each task
before the shuffle. Upserts reduce the feed to one winning row per key first
and then meet the base table in a single full outer join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import to_long_if_integer

CELL_KEY = ("row_key", "family", "qualifier")

# Field names of one packed cell record (a JSON object per line).
CELL_JSON_SCHEMA = T.StructType(
    [
        T.StructField("row", T.StringType()),
        T.StructField("columnFamily", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def latest_versions(
    cells: DataFrame, key: Sequence[str] = CELL_KEY, version: str = "version", value: str = "value"
) -> DataFrame:
    """The newest version of every key; ties on version go to the greatest value (null lowest)."""
    newest = cells.groupBy(*key).agg(F.max(F.struct(version, value)).alias("_m"))
    return newest.select(*key, F.col(f"_m.{version}").alias(version), F.col(f"_m.{value}").alias(value))


def put_cells(cells: DataFrame, puts: DataFrame, order: str | None = None) -> DataFrame:
    """Apply puts to a cell table: the newest version wins per cell.

    ``order`` names a column of ``puts`` that settles equal versions: a put then
    beats a stored cell, and the put with the greatest order beats other puts.
    """
    if order is None:
        return latest_versions(cells.unionByName(puts.select(*cells.columns)))
    stored = cells.withColumn(order, F.lit(None).cast(puts.schema[order].dataType))
    both = stored.unionByName(puts.select(*stored.columns))
    newest = both.groupBy(*CELL_KEY).agg(F.max(F.struct("version", order, "value")).alias("_m"))
    return newest.select(*CELL_KEY, "_m.version", "_m.value")


def explode_cells(packed: DataFrame, payload: str = "payload") -> DataFrame:
    """Newline-joined JSON cell records to one row per cell; empty lines give nothing."""
    lines = packed.select(F.explode(F.split(F.col(payload), "\n", -1)).alias("_l")).where(
        F.col("_l").rlike(r"\S")
    )
    parsed = lines.select(F.from_json("_l", CELL_JSON_SCHEMA).alias("c"))
    return parsed.select(
        F.col("c.row").alias("row_key"),
        F.col("c.columnFamily").alias("family"),
        F.col("c.qualifier").alias("qualifier"),
        F.col("c.timestamp").alias("version"),
        F.col("c.value").alias("value"),
    )


def flatten_keyed_rows(
    df: DataFrame, key_map: str, value_map: str, key_fields: Mapping[str, str], value_fields: Mapping[str, str]
) -> DataFrame:
    """Typed columns from a key map and a value map; missing entries become null.

    Integer fields are read only when their text is a decimal integer.
    """

    def typed(m: str, name: str, kind: str):
        raw = F.try_element_at(F.col(m), F.lit(name))
        if kind in ("bigint", "long", "int", "integer"):
            return to_long_if_integer(raw).cast(kind).alias(name)
        if kind == "string":
            return raw.alias(name)
        return raw.try_cast(kind).alias(name)

    cols = [typed(key_map, n, k) for n, k in key_fields.items()]
    cols += [typed(value_map, n, k) for n, k in value_fields.items()]
    return df.select(*cols)


def winning_updates(updates: DataFrame, key: str, order_by: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One update per key: the largest ``order_by`` tuple wins."""
    best = updates.groupBy(key).agg(F.max(F.struct(*order_by, *fields)).alias("_w"))
    return best.select(key, *[F.col(f"_w.{f}").alias(f) for f in fields])


def upsert_rows(
    base: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Set ``fields`` of existing keys from their winning update, insert unknown keys,
    keep every other column. Updated values replace stored ones even when null."""
    wins = winning_updates(updates, key, order_by, fields).withColumn("_hit", F.lit(True))
    joined = base.join(wins.select(key, "_hit", *[F.col(f).alias(f"_u_{f}") for f in fields]), key, "full")
    out = []
    for c in base.columns:
        if c == key:
            out.append(F.col(key))
        elif c in fields:
            out.append(F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def pivot_cells(
    latest: DataFrame, wanted: Mapping[str, tuple[str, str, str]], key: str = "row_key"
) -> DataFrame:
    """One row per key with one column per wanted ``(family, qualifier, type)`` cell.

    Done as a single group-by with conditional aggregates (no pivot discovery
    pass), combined inside each task before the shuffle on the key.
    """
    aggregates = []
    for name, (fam, qual, _) in wanted.items():
        cond = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggregates.append(F.max(F.when(cond, F.col("value"))).alias(name))
    grouped = latest.groupBy(key).agg(*aggregates)
    cols = [F.col(key)]
    for name, (_, _, kind) in wanted.items():
        cols.append(to_long_if_integer(name).alias(name) if kind == "bigint" else F.col(name))
    return grouped.select(*cols)
