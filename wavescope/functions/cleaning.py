"""Typing and missing-value handling for measure columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_int(df: DataFrame, name: str) -> Column:
    """The column as an int.  Fractional values are rounded instead of being
    truncated: halves away from zero in text and decimals (2.5 becomes 3), to
    even in doubles (2.5 becomes 2); text that is not a number raises, as a strict cast should."""
    kind = df.schema[name].dataType
    col = F.col(name)
    if isinstance(kind, (T.IntegerType, T.ShortType, T.ByteType)):
        return col
    if isinstance(kind, (T.LongType, T.DecimalType)):
        return col.cast("int") if isinstance(kind, T.LongType) else F.round(col, 0).cast("int")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.rint(col).cast("int")
    return F.round(F.trim(col).cast("decimal(38,10)"), 0).cast("int")


def as_double(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    col = F.col(name)
    if isinstance(kind, T.StringType):
        col = F.trim(col)
    return col.cast("double")


def null_sentinel(col: Column, sentinel: float) -> Column:
    """NULL where the value equals the missing-value code, else the value."""
    return F.nullif(col, F.lit(sentinel))
