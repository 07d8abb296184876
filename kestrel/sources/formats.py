"""Parsers for line-oriented numeric formats: LIBSVM, labelled points, dense points,
rating lines and page-link lines.

All parsing is done with Spark SQL string and array functions, so it runs in
the JVM next to the scan; malformed lines are flagged rather than raising, so a
job can keep them aside with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import strip_whitespace
from kestrel.functions.vectors import dense_from_sparse


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


# A decimal number without capturing groups, for use inside larger patterns.
_NUM = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
# A whole well-formed LIBSVM line after trimming: a label, then index:value pairs.
# The repetition is possessive, so lines of any length match without recursion.
_LIBSVM_LINE = rf"^{_NUM}(?:\s+[0-9]+:{_NUM})*+$"


def libsvm_fields(line: str | Column = "line") -> list[Column]:
    """Columns ``status, label, indices, values`` for LIBSVM text lines.

    ``status`` is ``ok``, ``skip`` (blank or a ``#`` comment) or ``malformed``.
    Indices are returned 0-based; the file's are 1-based and must be strictly
    increasing positive integers.

    Each piece is one pass of a whole-line regex. Spark pushes the filter on
    ``status`` below the projection and inlines these expressions into it, so
    they are kept to a handful of regex scans per line.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    stripped = strip_whitespace(line_col)
    well_formed = stripped.rlike(_LIBSVM_LINE)
    raw_idx = F.transform(
        F.regexp_extract_all(stripped, F.lit(r"\s([0-9]+):"), 1), lambda i: i.try_cast("int")
    )
    raw_val = F.transform(
        F.regexp_extract_all(stripped, F.lit(rf":({_NUM})"), 1), lambda v: v.try_cast("double")
    )
    idx_ok = F.forall(raw_idx, lambda i: i.isNotNull() & (i > 0))
    increasing = raw_idx == F.array_sort(F.array_distinct(raw_idx))
    skip = (stripped == "") | stripped.startswith("#")
    status = (
        F.when(line_col.isNull() | skip, F.lit("skip"))
        .when(F.coalesce(well_formed & idx_ok & increasing, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return [
        status.alias("status"),
        F.regexp_extract(stripped, r"^(\S+)", 1).try_cast("double").alias("label"),
        F.transform(raw_idx, lambda i: i - 1).alias("indices"),
        raw_val.alias("values"),
    ]


def parse_libsvm(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split LIBSVM lines into parsed rows and malformed lines (see :func:`parse_libsvm_sized`)."""
    parsed, malformed, _ = parse_libsvm_sized(lines, line)
    return parsed, malformed


def parse_libsvm_sized(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame, int]:
    """Split LIBSVM lines into parsed rows, malformed lines and the dimension count.

    Parsed rows are ``(label, size, indices, values)``, where ``size`` is the
    largest 1-based index over all parsed rows. The size is one number found
    by a global aggregate; it is the only value that reaches the driver.
    """
    tagged = lines.select(F.col(line).alias("line"), *libsvm_fields(line))
    good = tagged.where(F.col("status") == "ok").select("label", "indices", "values")
    malformed = tagged.where(F.col("status") == "malformed").select("line")
    size = good.agg(F.max(F.array_max("indices"))).first()[0]
    size = 0 if size is None else int(size) + 1
    parsed = good.select("label", F.lit(size).alias("size"), "indices", "values")
    return parsed, malformed, size


def with_dense(parsed: DataFrame, out: str = "x") -> DataFrame:
    """Add the dense feature array (0 at absent indices) of parsed LIBSVM rows."""
    return parsed.withColumn(out, dense_from_sparse(F.col("size"), "indices", "values"))


def read_libsvm(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse LIBSVM text files: ``(parsed rows, malformed lines)``."""
    return parse_libsvm(read_lines(spark, path))


def parse_labeled_points(lines: DataFrame, line: str = "line", remap_negative: bool = False) -> DataFrame:
    """``label,x1 x2 ...`` or ``label x1 x2 ...`` to ``(label, features)``.

    Pieces are split on spaces and commas; with ``remap_negative`` a label of
    -1 becomes 0. Blank lines give no row.
    """
    pieces = F.split(strip_whitespace(F.col(line)), "[ ,]+", -1)
    rows = lines.where(F.col(line).rlike(r"\S")).select(pieces.alias("_p"))
    label = F.get("_p", 0).cast("double")
    if remap_negative:
        label = F.when(label == -1.0, F.lit(0.0)).otherwise(label)
    features = F.transform(F.slice("_p", 2, F.greatest(F.size("_p") - 1, F.lit(0))), lambda v: v.cast("double"))
    return rows.select(label.alias("label"), features.alias("features"))


def parse_dense_points(lines: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Separated numbers to a dense ``features`` array; blank lines give no row."""
    import re

    rows = lines.where(F.col(line).rlike(r"\S"))
    pieces = F.split(strip_whitespace(F.col(line)), re.escape(sep) + "+", -1)
    return rows.select(F.transform(pieces, lambda v: v.cast("double")).alias("features"))


def parse_rating_lines(
    lines: DataFrame, line: str = "line", sep: str = "::", offset: float = 0.0
) -> DataFrame:
    """``user<sep>item<sep>rating`` lines to ``(user_id, product_id, rating + offset)``."""
    import re

    pieces = F.split(F.col(line), re.escape(sep), -1)
    rows = lines.where(F.col(line).rlike(r"\S")).select(pieces.alias("_p"))
    return rows.select(
        F.get("_p", 0).cast("bigint").alias("user_id"),
        F.get("_p", 1).cast("bigint").alias("product_id"),
        (F.get("_p", 2).cast("double") + F.lit(float(offset))).alias("rating"),
    )
