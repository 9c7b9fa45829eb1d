"""Loading the export feed into the typed ticket table and the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.schema import FEED_META_COLUMNS, PREPARED_COLUMNS
from queuecast.sources.feed import ingest_ticket_feed, quarantine_ticket_feed
from queuecast.storage import write_table

INGESTED_COLUMNS = FEED_META_COLUMNS + PREPARED_COLUMNS


def ingest_feed_batch(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted lines to ``<out_dir>/tickets`` (partitioned by week_start) and rejected
    lines to ``<out_dir>/quarantine``; return the typed table read back."""
    quarantine_ticket_feed(feed).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    typed = write_table(ingest_ticket_feed(feed), f"{out_dir}/tickets", partition_by=["week_start"])
    return typed.select(*INGESTED_COLUMNS)


def ingest_feed_files(spark: SparkSession, feed_dir: str, out_dir: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load export files into ``<out_dir>/tickets`` (typed, partitioned by week_start) and
    ``<out_dir>/quarantine`` with Structured Streaming.

    The file source records the files it has taken in the checkpoint under
    ``out_dir``, and line keys already landed are kept in de-duplication state,
    so calling this again after a stop, or after more files arrive, loads each
    new file once and never repeats a line.  Returns the typed table.
    """
    from queuecast.streaming import feed_stream

    folders = feed_stream.StreamFolders(out_dir)

    def stream():
        return feed_stream.read_feed_stream(spark, feed_dir, glob, max_files_per_trigger)

    written = ingest_ticket_feed(stream())
    feed_stream.run_to_sink(written, folders, "tickets", partition_by=["week_start"])
    feed_stream.run_to_sink(quarantine_ticket_feed(stream()), folders, "quarantine")
    return spark.read.schema(written.schema).parquet(folders.sink("tickets")).select(*INGESTED_COLUMNS)
