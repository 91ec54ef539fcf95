"""Rendering column values as text, the way profiles report them.

Spark's own cast to string already gives the wanted forms: integers in plain
decimal, doubles in shortest round-trip form with scientific notation at or
above 1e7 and below 1e-3 (``1.0E7``), ``NaN``, and timestamps as
``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is non-zero and without
trailing zeros. Binary values render as hex and nested values as JSON so that
distinct values keep distinct texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOUNDED_TYPES = (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)


def has_bounds(data_type: T.DataType) -> bool:
    """Whether min and max are reported for a column of this type."""
    return isinstance(data_type, BOUNDED_TYPES)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def normalized(column: Column, data_type: T.DataType) -> Column:
    """The value with -0.0 folded into 0.0 and every NaN made the same NaN."""
    if is_floating(data_type):
        nan = F.lit(float("nan")).cast(data_type)
        return F.when(F.isnan(column), nan).otherwise(column + F.lit(0.0).cast(data_type))
    return column


def groupable(column: Column, data_type: T.DataType) -> tuple[Column, T.DataType]:
    """A form of the value Spark can group and compare, with the type of that form.

    Maps cannot be grouped, so they are grouped by their JSON text.
    """
    if isinstance(data_type, T.MapType):
        return F.to_json(column), T.StringType()
    return normalized(column, data_type), data_type


def render(column: Column, data_type: T.DataType) -> Column:
    """Text of a value of ``data_type``; null stays null."""
    if isinstance(data_type, T.StringType):
        return column
    if isinstance(data_type, T.BinaryType):
        return F.hex(column)
    if isinstance(data_type, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(column)
    return column.cast("string")
