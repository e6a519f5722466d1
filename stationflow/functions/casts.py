"""Strict integer conversions for raw snapshot columns.

A raw station id, capacity or bike count must become a 64-bit integer,
truncated toward zero.  Null, NaN, infinite, out-of-range and non-digit
values are errors, never silently mapped to null or zero.  Each converter
works on whatever type the raw file uses: an integer type, a double or a
digit string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An id written as text: an optional sign followed by decimal digits, nothing else.
DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def try_long(col: str, dtype: T.DataType) -> Column:
    """The column as BIGINT truncated toward zero, or null when it cannot be cast.

    Strings must be digits with an optional sign; doubles must be finite and
    inside the 64-bit range.  Null input stays null.
    """
    c = F.col(col)
    if isinstance(dtype, INTEGRAL_TYPES):
        return c.cast("long")
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("long"))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        # try_cast of a fractional number truncates, and returns null for NaN,
        # infinity and values outside the 64-bit range, but for 2**63 itself:
        # as a double the largest long equals it.
        return F.when(c < F.lit(2.0 ** 63), c.try_cast("long"))
    raise TypeError(f"column {col!r} has type {dtype.simpleString()}, not an integer, double or string")


def strict_long(col: str, dtype: T.DataType) -> Column:
    """The column as BIGINT, failing the task with a clear message on a bad value."""
    converted = try_long(col, dtype)
    message = F.concat(F.lit(f"value of {col} cannot be cast to an integer: "),
                       F.coalesce(F.col(col).cast("string"), F.lit("NULL")))
    return F.coalesce(converted, F.raise_error(message).cast("long"))


def long_to_text(c: Column) -> Column:
    """Decimal text of an already converted id: no padding, no sign for positives."""
    return c.cast("string")
