"""Strict and lenient parsing of exported text, as JVM-side column expressions.

Everything here is a built-in Spark expression (regular expressions, ``try_cast``),
so parsing stays inside whole-stage code generation and never calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.schema import MISSING_TOKENS

TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_LAYOUT = r"^\s*[+-]?\d+\s*$"
DECIMAL_LAYOUT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def null_tokens(c: Column) -> Column:
    """NULL where the whole text is a missing-value token; other text unchanged."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def strict_timestamp(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as TIMESTAMP_NTZ; NULL for any other layout or an impossible time."""
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast(T.TimestampNTZType()))


def strict_date(c: Column) -> Column:
    """``YYYY-MM-DD`` as DATE; NULL for any other layout or an impossible date."""
    return F.when(c.rlike(DATE_LAYOUT), c.try_cast(T.DateType()))


def lenient_integer(c: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Plain decimal digits with an optional sign; NULL for anything else or an overflow."""
    return F.when(c.rlike(INTEGER_LAYOUT), F.trim(c).try_cast(data_type))


def lenient_decimal(c: Column) -> Column:
    """Plain decimal number, surrounding blanks allowed ('1,5', 'NaN', '1e3' are NULL)."""
    return F.when(c.rlike(DECIMAL_LAYOUT), F.trim(c).try_cast(T.DoubleType()))


def no_nan(c: Column) -> Column:
    """A double with NaN turned into NULL, so that aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def as_minutes(df, name: str) -> Column:
    """A minutes column as a double, whether it is stored as text or as a number."""
    data_type = df.schema[name].dataType
    c = F.col(name)
    if isinstance(data_type, T.StringType):
        return lenient_decimal(c)
    return no_nan(c.cast(T.DoubleType()))
