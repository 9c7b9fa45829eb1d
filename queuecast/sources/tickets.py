"""Ticket exports: read as text, then typed.

``read_tickets`` binds the 23 ticket columns by header name, all as text, and
turns the exports' missing-value tokens into NULL.  ``prepare_tickets`` types
the text: a bad creation time or ticket date rejects the row (strict), every
other bad value becomes NULL (lenient), and the completion hour is added.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.functions.parsing import (
    lenient_decimal, lenient_integer, null_tokens, strict_date, strict_timestamp,
)
from queuecast.schema import DONE_STATUS, PREPARED_TYPES, TEXT_TICKET_SCHEMA, TICKET_COLUMNS


def _csv_reader(spark: SparkSession, multiline: bool):
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE"))


def _bind(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = set(raw.columns)
    return raw.select([
        (F.col(f"`{c}`").cast(T.StringType()) if c in present else F.lit(None).cast(T.StringType())).alias(c)
        for c in columns
    ])


def _literal(path: str) -> str:
    """The path with the characters escaped that Spark would take as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _header_schema(header: str) -> T.StructType:
    """One text column per name of a CSV header line; a repeated name is told apart by its place."""
    names = next(csv.reader([header.lstrip("\ufeff")]), [])
    return T.StructType([T.StructField(name if name not in names[:at] else f"{name}#{at}", T.StringType()) for at, name in enumerate(names)])


def _layouts(spark: SparkSession, paths: Sequence[str], multiline: bool) -> list[DataFrame]:
    """The rows of the headed CSV files below ``paths``, one table for each header found."""
    lines = spark.read.text(list(paths)).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # the task that reads the start of a file meets its first line first
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [_csv_reader(spark, multiline).schema(_header_schema(row["header"])).csv([_literal(unquote(file)) for file in row["files"]]) for row in found]


def read_text_export(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     fmt: str = "csv", multiline: bool = False, mixed_layouts: bool = True) -> DataFrame:
    """Rows of headed CSV or Parquet exports with ``columns`` bound by name, as text.

    ``paths`` are files or folders; special characters in their names stand for
    themselves.  CSV is read without schema inference: every field is text,
    quotes are undoubled and nothing is trimmed.  Columns absent from an export
    are NULL.  Spark's CSV reader takes the header of one file for all.  Files
    may differ in column order, so one job first finds the header of each and
    every layout is read and bound by its own; ``mixed_layouts=False`` saves
    that job for exports known to be alike.
    """
    paths = [_literal(path) for path in ([paths] if isinstance(paths, str) else paths)]
    if fmt == "parquet":
        return _bind(spark.read.parquet(*paths), columns)
    if fmt != "csv":
        raise ValueError(f"unsupported export format: {fmt}")
    layouts = _layouts(spark, paths, multiline) if mixed_layouts else []
    parts = [_bind(layout, columns) for layout in layouts or [_csv_reader(spark, multiline).csv(paths)]]
    return reduce(DataFrame.unionByName, parts)


def combine_exports(spark: SparkSession, paths: str | Sequence[str], multiline: bool = False) -> DataFrame:
    """Typed tickets (see ``prepare_tickets``) of headed CSV exports that differ in their columns.

    What a file lacks is filled in for its rows only: ``hour`` and
    ``day_of_week`` from the creation time, ``status`` as served, anything else
    as NULL.  Columns that tickets do not have are left out.
    """
    parts = []
    for layout in _layouts(spark, [_literal(path) for path in ([paths] if isinstance(paths, str) else paths)], multiline):
        text = _bind(layout, TICKET_COLUMNS).select([null_tokens(F.col(name)).alias(name) for name in TICKET_COLUMNS])
        created = strict_timestamp(F.col("created_at"))
        known = {"hour": F.hour(created).cast("string"), "day_of_week": F.date_format(created, "EEEE"), "status": F.lit(DONE_STATUS)}
        parts.append(text.withColumns({name: value for name, value in known.items() if name not in layout.columns}))
    if not parts:
        return prepare_tickets(spark.createDataFrame([], TEXT_TICKET_SCHEMA))
    return prepare_tickets(reduce(DataFrame.unionByName, parts))


def read_tickets(spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv",
                 multiline: bool = False, mixed_layouts: bool = True) -> DataFrame:
    """The 23 ticket columns of exported rows, all text, with missing-value tokens as NULL."""
    text = read_text_export(spark, paths, TICKET_COLUMNS, fmt, multiline, mixed_layouts)
    return text.select([null_tokens(F.col(c)).alias(c) for c in TICKET_COLUMNS])


def typed_ticket_columns(text_columns: dict[str, Column] | None = None) -> list[Column]:
    """Typed expressions for the 23 ticket columns plus ``hour_completed``, from text columns."""
    def src(name: str) -> Column:
        return (text_columns or {}).get(name, F.col(name))

    out = []
    for name in TICKET_COLUMNS:
        data_type = PREPARED_TYPES[name]
        c = src(name)
        if name == "created_at" or isinstance(data_type, T.TimestampNTZType):
            e = strict_timestamp(c)
        elif isinstance(data_type, T.DateType):
            e = strict_date(c)
        elif isinstance(data_type, (T.LongType, T.IntegerType)):
            e = lenient_integer(c, data_type)
        elif isinstance(data_type, T.DoubleType):
            e = lenient_decimal(c)
        else:
            e = c
        out.append(e.alias(name))
    out.append(F.hour(strict_timestamp(src("completed_at"))).alias("hour_completed"))
    return out


def rejection_reason(created_at: Column, ticket_date: Column) -> Column:
    """'bad_created_at' or 'bad_ticket_date' for a row failing strict validation, else NULL."""
    bad_created = created_at.isNotNull() & strict_timestamp(created_at).isNull()
    bad_date = ticket_date.isNotNull() & strict_date(ticket_date).isNull()
    return (F.when(bad_created, F.lit("bad_created_at"))
            .when(bad_date, F.lit("bad_ticket_date")))


def prepare_tickets(raw: DataFrame, strict: bool = True, derive_calendar: bool = False) -> DataFrame:
    """Typed tickets from ``read_tickets`` output.

    ``strict``: rows whose creation time or ticket date is present but invalid
    are dropped (``quarantine_ticket_feed`` lists them with the reason);
    otherwise those values just become NULL.  Repeats are kept.  ``hour`` and
    ``day_of_week`` are taken as given; with ``derive_calendar`` a NULL one is
    filled from ``created_at``, for exports that do not carry them.
    """
    rows = raw.where(rejection_reason(F.col("created_at"), F.col("ticket_date")).isNull()) if strict else raw
    typed = rows.select(typed_ticket_columns())
    if derive_calendar:
        typed = typed.withColumns({
            "hour": F.coalesce(F.col("hour"), F.hour("created_at")),
            "day_of_week": F.coalesce(F.col("day_of_week"), F.date_format("created_at", "EEEE")),
        })
    return typed


__all__ = ["read_tickets", "combine_exports", "prepare_tickets", "read_text_export", "typed_ticket_columns", "rejection_reason"]
