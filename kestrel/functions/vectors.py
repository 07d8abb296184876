"""Array and vector expressions for feature vectors, dense and sparse.

Results keep vectors as ``array<double>`` so they can be stored, compared and
read by any engine; ``to_vector`` / ``to_array`` convert at the ``pyspark.ml``
boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_vector(c: str | Column) -> Column:
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(c)


def to_array(c: str | Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(c)


def dense_from_sparse(size: int | Column, indices: str | Column, values: str | Column) -> Column:
    """Dense ``array<double>`` of length ``size`` from 0-based ascending indices and values.

    The gaps between the indices are filled with zeros in one pass. Null if the
    indices are not ascending or leave the size: the optimiser may evaluate this on
    rows that a later filter drops, and they must not raise or grow.
    """
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    idx = F.col(indices) if isinstance(indices, str) else indices
    val = F.col(values) if isinstance(values, str) else values

    def with_gap(value, i):
        gap = F.get(idx, i) - F.coalesce(F.get(idx, i - 1), F.lit(-1)) - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(value))

    used = F.coalesce(F.array_max(idx), F.lit(-1)) + 1
    whole = F.concat(F.flatten(F.transform(val, with_gap)), F.array_repeat(F.lit(0.0), size_col - used))
    return F.when((used <= size_col) & (idx == F.array_sort(idx)), whole)


def sparse_vector(size: str | Column, indices: str | Column, values: str | Column) -> Column:
    """A sparse ``pyspark.ml`` vector from 0-based ascending indices and values.

    Spark has no function for this, but reads vectors from JSON in the JVM. The cost
    follows the values present, not the size.
    """
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import StructField, StructType

    size, indices, values = (F.col(c) if isinstance(c, str) else c for c in (size, indices, values))
    fields = F.struct(F.lit(0).alias("type"), size.alias("size"), indices.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]


def value_at(indices: str | Column, values: str | Column, i: int) -> Column:
    """Coordinate ``i`` (0-based) of a sparse vector, 0.0 when absent."""
    return F.coalesce(F.get(values, F.array_position(indices, i).cast("int") - 1), F.lit(0.0))


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def squared_distance(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def scale(a: str | Column, factor: Column) -> Column:
    return F.transform(a, lambda x: x * factor)


def argmax_of(values: list[Column]) -> Column:
    """Position in ``values`` of the largest, ties to the first."""
    all_values = F.array(*values)
    return F.array_position(all_values, F.array_max(all_values)).cast("int") - 1
