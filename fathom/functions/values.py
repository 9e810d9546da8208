"""Column expressions shared by cleaning, profiling and feature preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def trimmed_text(col: Column) -> Column:
    """Trim leading and trailing white space; an empty result becomes null."""
    stripped = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def finite_or_null(col: Column) -> Column:
    """NaN, infinity and minus infinity become null."""
    return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None)).otherwise(col)


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def epoch_seconds(col: Column) -> Column:
    """Timestamp as seconds since the epoch, microseconds as the fraction."""
    return F.unix_micros(col.cast("timestamp")) / F.lit(1_000_000.0)


def normalized_column(df: DataFrame, name: str) -> Column:
    """The cleaning rule for one column: trim text, null out non-finite floats."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        return trimmed_text(col).alias(name)
    if isinstance(dtype, FLOAT_TYPES):
        return finite_or_null(col).alias(name)
    return col.alias(name)


def kind_of(dtype: T.DataType) -> str:
    """Classify a column type as ``numeric``, ``time``, ``text`` or ``other``."""
    if isinstance(dtype, NUMERIC_TYPES) or isinstance(dtype, T.BooleanType):
        return "numeric"
    if isinstance(dtype, TIME_TYPES):
        return "time"
    if isinstance(dtype, T.StringType):
        return "text"
    return "other"


def as_number(df: DataFrame, name: str) -> Column:
    """A numeric view of a column as double: numbers as is, times as epoch seconds."""
    dtype = df.schema[name].dataType
    kind = kind_of(dtype)
    if kind == "time":
        return epoch_seconds(F.col(name))
    if kind == "numeric":
        return F.col(name).cast("double")
    return F.lit(None).cast("double")


def find_column(df: DataFrame, name: str) -> str:
    """Resolve a column name without regard to case; raise if absent."""
    for field in df.schema.fieldNames():
        if field.lower() == name.lower():
            return field
    raise KeyError(f"column {name!r} not found; columns are {df.columns}")
