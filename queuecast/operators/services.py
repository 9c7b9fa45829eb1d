"""Service page: location summary, queue position against wait, and the busiest service types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.rounding import round_half_even
from queuecast.operators.common import complete_columns, if_known, not_null, wait

CATEGORIES = ("service_type", "location_name", "queue_name", "staff")


def location_summary(t: DataFrame) -> DataFrame:
    """Per location: tickets with an id and unrounded mean wait."""
    t = complete_columns(t, "location_name")
    return (t.where(F.col("location_name").isNotNull()).groupBy("location_name")
            .agg(if_known(t, "ticket_id", F.count("ticket_id")).alias("ticket_count"), F.avg(wait()).alias("avg_wait")))


def position_vs_wait(t: DataFrame, by: str = "service_type") -> DataFrame:
    """Row-level (position, wait, category) points; a narrow projection with no shuffle."""
    t = complete_columns(t, "initial_position", "wait_mins", by)
    if by not in CATEGORIES:
        raise ValueError(f"category must be one of {CATEGORIES}, not {by!r}")
    w = wait()
    return (t.where(F.col("initial_position").isNotNull() & w.isNotNull() & F.col(by).isNotNull())
            .select("ticket_id", "initial_position", w.alias("wait_mins"), F.col(by).alias("category")))


def service_summary(t: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` service types with the most tickets, with mean wait rounded to two decimals."""
    t = complete_columns(t, "service_type")
    return (t.where(F.col("service_type").isNotNull()).groupBy("service_type")
            .agg(if_known(t, "ticket_id", F.count("ticket_id")).alias("tickets"), F.avg(wait()).alias("w"))
            .orderBy(F.col("tickets").desc(), F.col("service_type").asc()).limit(k)
            .select("service_type", "tickets", round_half_even(F.col("w"), 2).alias("avg_wait")))


def queue_abandonment(t: DataFrame) -> DataFrame:
    """Per location, queue and hour: arrivals of any status, and the share that left as No Show or Cancelled."""
    t = complete_columns(t, "location_name", "queue_name", "hour", "status")
    cell = ["location_name", "queue_name", "hour"]
    counts = (t.where(not_null(*cell)).groupBy(*cell)
              .agg(F.count(F.lit(1)).alias("arrivals"),
                   F.count_if(F.col("status") == "No Show").alias("no_shows"),
                   F.count_if(F.col("status") == "Cancelled").alias("cancelled")))
    return counts.withColumn("abandoned_share", (F.col("no_shows") + F.col("cancelled")) / F.col("arrivals"))


_W = "case when not isnan(wait_mins) then wait_mins end"

LOCATION_SUMMARY_SQL = f"""
select location_name, count(ticket_id) as ticket_count, avg({_W}) as avg_wait
from tickets where location_name is not null group by location_name
"""

POSITION_VS_WAIT_SQL = f"""
select ticket_id, initial_position, {_W} as wait_mins, service_type as category from tickets
where initial_position is not null and {_W} is not null and service_type is not null
"""

QUEUE_ABANDONMENT_SQL = """
select location_name, queue_name, hour, count(*) as arrivals, count(*) filter (where status = 'No Show') as no_shows,
       count(*) filter (where status = 'Cancelled') as cancelled,
       avg(case when status in ('No Show', 'Cancelled') then 1.0 else 0.0 end) as abandoned_share
from tickets where location_name is not null and queue_name is not null and hour is not null group by all
"""

SERVICE_SUMMARY_SQL = f"""
select service_type, tickets, round_even(w * 100, 0) / 100 as avg_wait from (
  select service_type, count(ticket_id) as tickets, avg({_W}) as w from tickets
  where service_type is not null group by service_type order by tickets desc, service_type limit 20)
"""
