"""Time page: weekday-hour heatmap, hourly flow and backlog, hourly volume, weekday and wait statistics.

Hourly flow needs counts by creation hour and by completion hour.  Instead of
two aggregations and two joins, each ticket is emitted once per role (arrival,
completion) with ``inline`` and a single aggregation counts both, so the
ticket table is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.calendar import weekday_number
from queuecast.operators.common import complete_columns, completion_hour, distinct_count, if_known, is_done, not_null, wait
from queuecast.schema import WEEKDAYS

WORKDAYS = WEEKDAYS[:5]


def volume_heatmap(t: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per hour and weekday, Monday to Friday columns, zero-filled.

    Hours seen only at weekends stay, as rows of zeros.
    """
    by = list(by)
    t = complete_columns(t, "hour", "day_of_week", *by)
    counts = [F.count_if(F.col("day_of_week") == F.lit(d)).alias(d.lower()) for d in WORKDAYS]
    return (t.where(not_null("hour", "day_of_week", *by))
            .groupBy(*by, "hour").agg(*counts))


def _arrivals_and_completions(t: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per ticket and role: ('created', creation hour) and, for served tickets, ('completed', completion hour)."""
    roles = F.array(
        F.struct(F.lit(True).alias("arrival"), F.col("hour").alias("h")),
        F.struct(F.lit(False).alias("arrival"), F.when(is_done(), completion_hour(t)).alias("h")),
    )
    return (t.select(*by, "status", "staff", "wait_mins", F.inline(roles))
            .where(F.col("h").isNotNull()))


def hourly_flow(t: DataFrame, by: Sequence[str] = (), all_hours: bool = False) -> DataFrame:
    """Per hour of day: staff on duty, completions, median wait and arrivals.

    staff_count and median_wait use served tickets by creation hour; completed
    counts served tickets by completion hour, reported only at hours that have
    served tickets by creation hour (completions elsewhere are left out, as on
    the time page) unless ``all_hours``, and NULL where that hour saw no
    completion; created counts every ticket by creation hour.
    """
    by = list(by)
    t = complete_columns(t, "hour", *by)
    rows = _arrivals_and_completions(t.where(not_null(*by)), by)
    arrival = F.col("arrival")
    served_arrival = arrival & is_done()
    agg = (rows.groupBy(*by, F.col("h").alias("hour"))
           .agg(if_known(t, "staff", distinct_count(F.when(served_arrival, F.col("staff")))).alias("staff_count"),
                F.count_if(served_arrival).alias("served"),
                F.count_if(~arrival).alias("completed"),
                F.median(F.when(served_arrival, wait())).alias("median_wait"),
                F.count_if(arrival).alias("created")))
    has_served = F.col("served") > 0
    # An hour with served arrivals but no completion has no completion row to join: NULL, not 0.
    completed = F.when(F.col("completed") > 0, F.col("completed"))
    keep = (F.col("created") > 0) | F.lit(all_hours)
    return (agg.where(keep)
            .select(*by, "hour",
                    F.when(has_served, F.col("staff_count")).alias("staff_count"),
                    (completed if all_hours else F.when(has_served, completed)).alias("completed"),
                    F.when(has_served, F.col("median_wait")).alias("median_wait"),
                    F.col("created")))


def hourly_backlog(t: DataFrame) -> DataFrame:
    """Per hour: arrivals minus completions as the time page computes them (not cumulative)."""
    flow = hourly_flow(t)
    return flow.select("hour", (F.col("created") - F.coalesce(F.col("completed"), F.lit(0))).alias("backlog"))


def hourly_backlog_all_hours(t: DataFrame) -> DataFrame:
    """Per hour: arrivals, completions by completion hour (every hour counted) and their difference."""
    t = complete_columns(t, "hour")
    rows = _arrivals_and_completions(t, [])
    agg = (rows.groupBy(F.col("h").alias("hour"))
           .agg(F.count_if(F.col("arrival")).alias("created"),
                if_known(t, "completed_at", F.count_if(~F.col("arrival"))).alias("completed")))
    return agg.withColumn("backlog", F.col("created") - F.col("completed"))


def hourly_volume(t: DataFrame, peaks: int = 3) -> DataFrame:
    """Rows per hour, min-max scaled to an intensity, with the ``peaks`` busiest hours flagged."""
    t = complete_columns(t, "hour")
    counts = t.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("volume"))
    # Windows below run over at most one row per hour of the day.
    everything = Window.partitionBy()
    lo, hi = F.min("volume").over(everything), F.max("volume").over(everything)
    rank = F.row_number().over(Window.orderBy(F.col("volume").desc(), F.col("hour").asc()))
    return counts.select(
        "hour", "volume",
        F.when(hi > lo, (F.col("volume") - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias("intensity"),
        (rank <= peaks).alias("is_peak"))


def weekday_summary(t: DataFrame) -> DataFrame:
    """Per weekday, Monday first: mean wait, tickets with an id and distinct staff."""
    t = complete_columns(t, "day_of_week")
    return (t.where(F.col("day_of_week").isin(WEEKDAYS))
            .groupBy("day_of_week")
            .agg(F.avg(wait()).alias("avg_wait"),
                 if_known(t, "ticket_id", F.count("ticket_id")).alias("tickets"),
                 if_known(t, "staff", distinct_count("staff")).alias("staff_count"))
            .select("day_of_week", weekday_number(F.col("day_of_week")).alias("day_num"),
                    "avg_wait", "tickets", "staff_count"))


def hourly_wait_stats(t: DataFrame) -> DataFrame:
    """Per creation hour, over served tickets: mean, median and count of waits."""
    t = complete_columns(t, "hour")
    return (t.where(is_done() & F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.avg(wait()).alias("mean"), F.median(wait()).alias("median"),
                 if_known(t, "wait_mins", F.count(wait())).alias("count")))


def wait_distribution(t: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of served waits.

    The exact percentile keeps one counter per distinct wait value, merged map-side,
    so memory follows the number of distinct waits, not the number of tickets.
    """
    t = complete_columns(t)
    w = wait()
    q = F.percentile(w, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = t.where(is_done()).agg(
        if_known(t, "wait_mins", F.count(w)).alias("count"), F.avg(w).alias("mean"), F.stddev_samp(w).alias("std"),
        F.min(w).alias("min"), q.alias("q"), F.max(w).alias("max"))
    return stats.select("count", "mean", "std", "min", F.col("q")[0].alias("p25"),
                        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


_W = "case when not isnan(wait_mins) then wait_mins end"

VOLUME_HEATMAP_SQL = """
select hour, """ + ", ".join(f"count(*) filter (where day_of_week = '{d}') as {d.lower()}" for d in WORKDAYS) + """
from tickets where hour is not null and day_of_week is not null group by hour
"""

VOLUME_HEATMAP_BY_LOCATION_SQL = """
select location_name, hour, """ + ", ".join(
    f"count(*) filter (where day_of_week = '{d}') as {d.lower()}" for d in WORKDAYS) + """
from tickets where hour is not null and day_of_week is not null and location_name is not null
group by location_name, hour
"""


def _flow_sql(by: str) -> str:
    keys = (by + ", ") if by else ""
    loc_filter = f" and {by} is not null" if by else ""
    join_on = (f"a.{by} = c.{by} and " if by else "")
    join_on2 = (f"x.{by} = n.{by} and " if by else "")
    sel_key = (f"n.{by}, " if by else "")
    return f"""
with done as (select * from tickets where status = 'Completed'{loc_filter}),
a as (select {keys}hour, count(distinct staff) as staff_count, median({_W}) as median_wait
      from done where hour is not null group by all),
c as (select {keys}extract(hour from completed_at) as hour_completed, count(*) as completed
      from done where completed_at is not null group by all),
x as (select a.*, c.completed from a left join c on {join_on}a.hour = c.hour_completed),
n as (select {keys}hour, count(*) as created from tickets where hour is not null{loc_filter} group by all)
select {sel_key}n.hour, x.staff_count, x.completed, x.median_wait, n.created
from n left join x on {join_on2}x.hour = n.hour
"""


HOURLY_FLOW_SQL = _flow_sql("")
HOURLY_FLOW_BY_LOCATION_SQL = _flow_sql("location_name")

HOURLY_BACKLOG_SQL = "select hour, created - coalesce(completed, 0) as backlog from (" + HOURLY_FLOW_SQL + ")"

HOURLY_BACKLOG_ALL_HOURS_SQL = """
with n as (select hour, count(*) as created from tickets where hour is not null group by hour),
c as (select extract(hour from completed_at) as hour, count(*) as completed from tickets
      where status = 'Completed' and completed_at is not null group by 1)
select coalesce(n.hour, c.hour) as hour, coalesce(created, 0) as created, coalesce(completed, 0) as completed,
       coalesce(created, 0) - coalesce(completed, 0) as backlog
from n full join c on n.hour = c.hour
"""

HOURLY_VOLUME_SQL = """
with v as (select hour, count(*) as volume from tickets where hour is not null group by hour)
select hour, volume,
       case when max(volume) over () > min(volume) over ()
            then (volume - min(volume) over ()) / (max(volume) over () - min(volume) over ()) else 0.0 end as intensity,
       row_number() over (order by volume desc, hour) <= 3 as is_peak
from v
"""

WEEKDAY_SUMMARY_SQL = f"""
select day_of_week,
       cast(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week)
            as integer) as day_num,
       avg({_W}) as avg_wait, count(ticket_id) as tickets, count(distinct staff) as staff_count
from tickets
where day_of_week in ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')
group by day_of_week
"""

HOURLY_WAIT_STATS_SQL = f"""
select hour, avg({_W}) as mean, median({_W}) as median, count({_W}) as count
from tickets where status = 'Completed' and hour is not null group by hour
"""

WAIT_DISTRIBUTION_SQL = f"""
select count(w) as count, avg(w) as mean, stddev_samp(w) as std, min(w) as min,
       quantile_cont(w, 0.25) as p25, quantile_cont(w, 0.5) as p50, quantile_cont(w, 0.75) as p75, max(w) as max
from (select {_W} as w from tickets where status = 'Completed')
"""
