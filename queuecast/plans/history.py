"""Merging accepted export rows into the ticket history: each ticket keeps its latest exported state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.schema import TICKET_COLUMNS, TICKET_FIELDS
from queuecast.sources.feed import missing_as_null
from queuecast.sources.tickets import rejection_reason, typed_ticket_columns

ORDER_KEY = ["exported_at", "file_name", "line_no"]


def feed_rows_as_tickets(lines: DataFrame) -> DataFrame:
    """Accepted, token-cleaned feed lines in ticket-table types, with their ordering key.

    wait_started_at and service_mins stay as the text read; the rest is typed
    as on ingest.
    """
    columns = typed_ticket_columns()
    by_name = dict(zip(TICKET_COLUMNS + ["hour_completed"], columns))
    select = []
    for name, _ in TICKET_FIELDS:
        if name in ("wait_started_at", "service_mins"):
            select.append(F.col(name).alias(name))
        else:
            select.append(by_name[name])
    return lines.select(*ORDER_KEY, *select)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per ticket_id, the row with the greatest (exported_at, file_name, line_no).

    A top-1 window: Spark limits each ticket's rows map-side before the shuffle.
    Copies of one line tie on the whole key and are identical, so either wins.
    """
    order = Window.partitionBy("ticket_id").orderBy(*[F.col(c).desc() for c in ORDER_KEY])
    return (rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
            .select(*TICKET_COLUMNS))


def latest_feed_state(feed: DataFrame) -> DataFrame:
    """Per integer ticket_id among accepted lines: the row with the greatest (exported_at, file_name, line_no)."""
    return latest_rows(accepted_feed_rows(feed))


def merge_latest(tickets: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Replace every ticket row whose id has a feed row by the latest feed row; collapse exact repeats elsewhere.

    ``feed_rows`` carry ticket columns plus the ordering key (exported_at,
    file_name, line_no).  Ticket and feed rows meet in ONE shuffle by
    ticket_id: a window ranks feed rows first and latest first, so each id
    keeps either its latest feed row or, without any, its ticket rows.  The
    de-duplication that follows groups by keys that include ticket_id and
    reuses that partitioning.  Rows without an id would all hash to one
    partition, so they skip the window and are de-duplicated on their own,
    spread over all their columns.
    """
    with_id = F.col("ticket_id").isNotNull()
    none = [F.lit(None).cast(t).alias(c) for c, t in (("exported_at", "timestamp_ntz"), ("file_name", "string"),
                                                      ("line_no", "int"))]
    base = tickets.where(with_id).select(*TICKET_COLUMNS, *none, F.lit(0).alias("src"))
    fed = feed_rows.where(with_id).select(*TICKET_COLUMNS, *ORDER_KEY, F.lit(1).alias("src"))
    order = Window.partitionBy("ticket_id").orderBy(F.col("src").desc(), *[F.col(c).desc() for c in ORDER_KEY])
    ranked = (base.unionByName(fed)
              .withColumn("_rank", F.row_number().over(order))
              .withColumn("_top", F.first("src").over(order)))
    keep = ((F.col("src") == 1) & (F.col("_rank") == 1)) | (F.col("_top") == 0)
    kept = ranked.where(keep).select(*TICKET_COLUMNS).dropDuplicates()
    no_id = tickets.where(~with_id).select(*TICKET_COLUMNS).dropDuplicates()
    return kept.unionByName(no_id)


def accepted_feed_rows(feed: DataFrame) -> DataFrame:
    """Accepted feed lines with an integer ticket_id, in ticket types, with their ordering key."""
    lines = missing_as_null(feed)
    accepted = lines.where(rejection_reason(F.col("created_at"), F.col("ticket_date")).isNull())
    return feed_rows_as_tickets(accepted).where(F.col("ticket_id").isNotNull())


def upsert_ticket_history(tickets: DataFrame, feed: DataFrame) -> DataFrame:
    """The ticket history after merging the feed: latest accepted export per ticket id wins.

    Idempotent: merging the same feed again gives the same table.
    """
    return merge_latest(tickets, accepted_feed_rows(feed))


