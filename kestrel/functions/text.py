"""Column expressions for raw text: all JVM-side, inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes used by the text jobs.
NON_BLANK = r"\S"
WHITESPACE_RUN = r"\s+"
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
DECIMAL_INTEGER = r"^[+-]?\d+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the value holds a non-whitespace character (null stays null)."""
    return col_of(c).rlike(NON_BLANK)


def has_text_or_false(c: str | Column) -> Column:
    return F.coalesce(has_text(c), F.lit(False))


def split_keep_empty(c: str | Column, separator: str) -> Column:
    """Split on a literal separator, keeping every empty piece (also trailing ones)."""
    import re

    return F.split(col_of(c), re.escape(separator), -1)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` drops only spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def split_whitespace(c: str | Column) -> Column:
    """Pieces of the trimmed text between runs of white space; empty text gives []."""
    stripped = strip_whitespace(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_RUN, -1)
    )


def is_decimal_integer(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_INTEGER)


def is_decimal_number(c: str | Column) -> Column:
    return col_of(c).rlike(DECIMAL_NUMBER)


def to_long_if_integer(c: str | Column) -> Column:
    """A 64-bit integer when the text is a decimal integer in range, else null."""
    return F.when(is_decimal_integer(c), col_of(c).try_cast("bigint"))


def to_double_if_number(c: str | Column) -> Column:
    return F.when(is_decimal_number(c), col_of(c).try_cast("double"))


def to_moment(c: str | Column, between: str = " ") -> Column:
    """A real date and time written ``yyyy-MM-dd HH:mm:ss``, else null.

    ``between`` lists the characters allowed between date and time.
    """
    written = col_of(c).rlike(rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[{between}][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z")
    return F.when(written, col_of(c).try_cast("timestamp_ntz"))


def to_day(c: str | Column) -> Column:
    """A real date written ``yyyy-MM-dd``, else null."""
    return F.when(col_of(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col_of(c).try_cast("date"))
