"""Number conversions for feed fields that arrive as text.

Numbers may be quoted or bare.  Integers must be whole numbers in range;
measures must be decimal numbers, and the text ``NaN`` stands for a missing
value.  A conversion that does not succeed yields null, and the ``failed_*``
helpers tell a missing value from one that did not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MISSING_MEASURE = "NaN"


def to_integer(text: Column, data_type: T.DataType) -> Column:
    """Whole-number text to ``data_type`` (int or bigint); null if absent or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def failed_integer(text: Column, data_type: T.DataType) -> Column:
    return text.isNotNull() & to_integer(text, data_type).isNull()


def to_measure(text: Column, data_type: T.DataType) -> Column:
    """Decimal text to ``data_type`` (float or double), the nearest value of that type.

    ``NaN`` and values beyond the type's range give null.
    """
    converted = text.try_cast(data_type)
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(converted) != F.lit(float("inf"))), converted)


def failed_measure(text: Column, data_type: T.DataType) -> Column:
    return text.isNotNull() & (text != F.lit(MISSING_MEASURE)) & to_measure(text, data_type).isNull()


def finite(value: Column) -> Column:
    """The value as double; null for NaN and infinities."""
    v = value.cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
