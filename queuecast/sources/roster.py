"""Roster exports: the wide weekly availability sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.functions.parsing import lenient_integer
from queuecast.schema import ROSTER_COLUMNS, ROSTER_FIELDS
from queuecast.sources.tickets import read_text_export


def read_roster(spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv",
                mixed_layouts: bool = True) -> DataFrame:
    """Wide roster rows from any number of headed CSV or Parquet files.

    Columns are bound by header name; text stays as written and day flags are
    integers (anything that is not a whole number is NULL).  In CSV an empty
    field is NULL.
    """
    if fmt == "parquet":
        if isinstance(paths, str):
            paths = [paths]
        # Files may store the flags as 32- or 64-bit integers: read all as the wider kind, then narrow.
        wide = T.StructType([T.StructField(n, T.LongType() if isinstance(t, T.IntegerType) else t) for n, t in ROSTER_FIELDS])
        return spark.read.schema(wide).parquet(*paths).select([F.col(n).try_cast(t).alias(n) for n, t in ROSTER_FIELDS])
    text = read_text_export(spark, paths, ROSTER_COLUMNS, fmt, mixed_layouts=mixed_layouts)
    types = dict(ROSTER_FIELDS)
    cols = []
    for name in ROSTER_COLUMNS:
        c = F.col(name)
        if types[name].typeName() == "integer":
            c = lenient_integer(c, types[name])
        cols.append(c.alias(name))
    return text.select(cols)
