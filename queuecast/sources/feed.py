"""Raw ticket export feed: hourly export files, one text row per exported line.

A file may be delivered twice (identical copies), a ticket appears once per
snapshot (Waiting, Serving, final status), and late corrections arrive days
later.  These functions turn the feed into typed rows and say which lines
are rejected and why.  They are narrow per-row transformations plus one
de-duplication on (file_name, line_no), a key whose groups hold at most a few
copies, so the shuffle cannot skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.functions.parsing import lenient_integer, null_tokens
from queuecast.schema import FEED_META_COLUMNS, FEED_SCHEMA, TICKET_COLUMNS
from queuecast.sources.tickets import read_text_export, rejection_reason, typed_ticket_columns

LINE_KEY = ["file_name", "line_no"]


def read_feed(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Export rows with the declared feed schema: file, line, export time, then 23 text fields."""
    if isinstance(paths, str):
        paths = [paths]
    if fmt == "parquet":
        return spark.read.schema(FEED_SCHEMA).parquet(*paths)
    text = read_text_export(spark, paths, FEED_META_COLUMNS + TICKET_COLUMNS, fmt)
    return text.select(
        F.col("file_name"),
        lenient_integer(F.col("line_no"), T.IntegerType()).alias("line_no"),
        F.col("exported_at").try_cast(T.TimestampNTZType()).alias("exported_at"),
        *TICKET_COLUMNS)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a file delivered twice counts once."""
    return feed.dropDuplicates(LINE_KEY)


def missing_as_null(feed: DataFrame) -> DataFrame:
    """Ticket text fields equal to a missing-value token become NULL; line metadata is untouched."""
    keep = [c for c in feed.columns if c not in TICKET_COLUMNS]
    return feed.select(*keep, *[null_tokens(F.col(c)).alias(c) for c in TICKET_COLUMNS])


def _reason(feed: DataFrame):
    return rejection_reason(F.col("created_at"), F.col("ticket_date"))


def validated_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines with tokens as NULL and a ``reason`` column, NULL for accepted lines."""
    lines = missing_as_null(distinct_lines(feed))
    return lines.withColumn("reason", _reason(lines))


def typed_feed_rows(lines: DataFrame) -> DataFrame:
    """Line metadata plus the typed ticket columns and ``hour_completed``."""
    return lines.select(*FEED_META_COLUMNS, *typed_ticket_columns())


def ingest_ticket_feed(feed: DataFrame) -> DataFrame:
    """Accepted feed lines as typed ticket rows, one per distinct (file_name, line_no)."""
    return typed_feed_rows(validated_lines(feed).where(F.col("reason").isNull()))


def quarantine_ticket_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed lines failing the strict creation-time or ticket-date check, with the reason."""
    return (validated_lines(feed).where(F.col("reason").isNotNull())
            .select(*FEED_META_COLUMNS, "ticket_id", "reason",
                    F.col("created_at").alias("raw_created_at"), F.col("ticket_date").alias("raw_ticket_date")))


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per export file: export time, deliveries, distinct lines, accepted, rejected, tickets and bad ids.

    Each row is reduced to fixed-width facts first (accepted flag, parsed id,
    bad-id flag), so both aggregations hash-aggregate with map-side combining;
    copies of a line carry the same facts, so any copy speaks for the line.
    """
    cleaned = missing_as_null_subset(feed, ["ticket_id", "created_at", "ticket_date"])
    ticket_id = lenient_integer(F.col("ticket_id"))
    facts = cleaned.select(*LINE_KEY, "exported_at",
                           _reason(cleaned).isNull().cast("int").alias("ok"),
                           ticket_id.alias("tid"),
                           ticket_id.isNull().cast("int").alias("bad"))
    per_line = (facts.groupBy(*LINE_KEY)
                .agg(F.count(F.lit(1)).alias("copies"), F.max("exported_at").alias("exported_at"),
                     F.max("ok").alias("ok"), F.max("tid").alias("tid"), F.max("bad").alias("bad")))
    accepted = F.col("ok") == 1
    return (per_line.groupBy("file_name")
            .agg(F.max("exported_at").alias("exported_at"),
                 F.max("copies").alias("deliveries"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(accepted).alias("accepted"),
                 F.count_if(~accepted).alias("rejected"),
                 F.count_distinct(F.when(accepted, F.col("tid"))).alias("tickets"),
                 F.count_if(F.col("bad") == 1).alias("bad_ids")))


def missing_as_null_subset(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[null_tokens(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
