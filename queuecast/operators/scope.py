"""Scoping the ticket table: dashboard filters, served tickets, filter choices and the data period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, is_done


def scope_tickets(t: DataFrame, location: str | None = None, queue: str | None = None,
                  week=None) -> DataFrame:
    """Tickets of one location, queue and week; an unset filter keeps every row.

    Names match exactly (case and blanks count) and NULL never matches a set filter.
    """
    cond = F.lit(True)
    if location is not None and "location_name" in t.columns:
        cond = cond & (F.col("location_name") == F.lit(location))
    if queue is not None and "queue_name" in t.columns:
        cond = cond & (F.col("queue_name") == F.lit(queue))
    if week is not None and "week_start" in t.columns:
        cond = cond & (F.col("week_start") == F.lit(week).cast("date"))
    return t.where(cond)


def completed_tickets(t: DataFrame) -> DataFrame:
    """Served tickets: status exactly 'Completed'; every row when there is no status column."""
    if "status" not in t.columns:
        return t
    return t.where(is_done())


def filter_options(t: DataFrame, location: str | None = None, queue: str | None = None) -> DataFrame:
    """Cascading filter choices as (dimension, value) rows.

    'location': every non-null location; 'queue': queues of ``location``;
    'week': weeks ('YYYY-MM-DD') of ``location`` and ``queue``.  One scan, one
    de-duplicating aggregation.
    """
    t = complete_columns(t, "location_name", "queue_name", "week_start")
    in_location = F.col("location_name") == F.lit(location)
    in_queue = in_location & (F.col("queue_name") == F.lit(queue))
    choices = F.array(
        F.struct(F.lit("location").alias("dimension"), F.col("location_name").alias("value")),
        F.struct(F.lit("queue").alias("dimension"), F.when(in_location, F.col("queue_name")).alias("value")),
        F.struct(F.lit("week").alias("dimension"),
                 F.when(in_queue, F.date_format("week_start", "yyyy-MM-dd")).alias("value")),
    )
    return (t.select(F.inline(choices))
            .where(F.col("value").isNotNull())
            .distinct())


def data_period(t: DataFrame) -> DataFrame:
    """Latest week and first and last creation dates, over all rows."""
    t = complete_columns(t)
    return t.agg(
        F.max("week_start").alias("latest_week"),
        F.to_date(F.min("created_at")).alias("first_date"),
        F.to_date(F.max("created_at")).alias("last_date"),
    )


FILTER_OPTIONS_SQL = """
select distinct dimension, value from (
  select 'location' as dimension, location_name as value from tickets where location_name is not null
  union all
  select 'queue', queue_name from tickets where location_name = 'Virtual Services' and queue_name is not null
  union all
  select 'week', strftime(week_start, '%Y-%m-%d') from tickets
   where location_name = 'Virtual Services' and queue_name = 'Advising' and week_start is not null)
"""

SCOPE_TICKETS_SQL = """
select * from tickets where location_name = 'Virtual Services' and queue_name = 'Advising'
"""

COMPLETED_TICKETS_SQL = """
select * from tickets where status = 'Completed'
"""

DATA_PERIOD_SQL = """
select max(week_start) as latest_week, min(cast(created_at as date)) as first_date,
       max(cast(created_at as date)) as last_date
from tickets
"""
