"""Staff page: efficiency, workload summaries, supply against demand and daily hour profiles.

All analyses use served tickets (status exactly 'Completed').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.bands import workload_band
from queuecast.functions.rounding import round_half_even
from queuecast.operators.common import complete_columns, distinct_count, if_known, is_done, not_null, service_minutes, wait

HOURS = list(range(24))
HOUR_COLUMNS = [f"h{h:02d}" for h in HOURS]


def _served_by_staff(t: DataFrame) -> DataFrame:
    return t.where(is_done() & F.col("staff").isNotNull())


def agent_efficiency(t: DataFrame, min_tickets: int = 1) -> DataFrame:
    """Per staff member: display name, unrounded mean service minutes and tickets with an id."""
    t = complete_columns(t, "staff")
    return (_served_by_staff(t).groupBy("staff")
            .agg(F.avg(service_minutes(t)).alias("avg_service_mins"),
                 if_known(t, "ticket_id", F.count("ticket_id")).alias("tickets"))
            .where(F.coalesce(F.col("tickets") >= min_tickets, F.lit(True)))
            .select("staff", F.substring_index("staff", "_", -1).alias("agent_name"),
                    "avg_service_mins", "tickets"))


def staff_summary(t: DataFrame) -> DataFrame:
    """Per staff member: tickets, mean tickets per active hour of day and mean service minutes, to one decimal.

    "Per hour" pools every date: rows with an hour divided by the number of
    distinct hours of the day the staff member worked.
    """
    t = complete_columns(t, "staff")
    return (_served_by_staff(t).groupBy("staff")
            .agg(if_known(t, "ticket_id", F.count("ticket_id")).alias("tickets"),
                 F.try_divide(F.count("hour"), distinct_count("hour")).alias("per_hour"),
                 F.avg(service_minutes(t)).alias("svc"))
            .select("staff", "tickets",
                    round_half_even(F.col("per_hour"), 1).alias("avg_tickets_per_hour"),
                    round_half_even(F.col("svc"), 1).alias("avg_service_mins")))


def top_staff(t: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` staff members with the most served tickets; ties by handle."""
    t = complete_columns(t, "staff")
    return (_served_by_staff(t).groupBy("staff").agg(if_known(t, "ticket_id", F.count("ticket_id")).alias("tickets"))
            .orderBy(F.col("tickets").desc(), F.col("staff").asc()).limit(k))


def supply_demand(t: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per weekday and creation hour, pooled over weeks: staff, served tickets, median wait, tickets per staff."""
    by = list(by)
    t = complete_columns(t, "day_of_week", "hour", "staff", *by)
    return (t.where(is_done() & not_null("day_of_week", "hour", *by))
            .groupBy(*by, "day_of_week", "hour")
            .agg(distinct_count("staff").alias("staff_count"),
                 F.count(F.lit(1)).alias("ticket_count"),
                 F.median(wait()).alias("median_wait"))
            .where(F.col("staff_count") > 0)
            .withColumn("tickets_per_staff", F.col("ticket_count") / F.col("staff_count")))


def _fit_is_defined(n, x_var):
    return (n >= 2) & (x_var > 0)


def supply_demand_trend(t: DataFrame) -> DataFrame:
    """supply_demand with the least-squares line of ticket_count on staff_count and each cell's fitted value."""
    sd = supply_demand(t)
    # The window spans the weekday-hour cells (at most 168 rows), not tickets.
    everything = Window.partitionBy()
    x = F.col("staff_count").cast("double")
    y = F.col("ticket_count").cast("double")
    defined = _fit_is_defined(F.count(F.lit(1)).over(everything), F.var_pop(x).over(everything))
    slope = F.when(defined, F.regr_slope(y, x).over(everything))
    intercept = F.when(defined, F.regr_intercept(y, x).over(everything))
    return (sd.withColumn("slope", slope).withColumn("intercept", intercept)
            .withColumn("trend", F.col("slope") * F.col("staff_count") + F.col("intercept")))


def supply_demand_trend_by_location(t: DataFrame) -> DataFrame:
    """Per location: number of weekday-hour cells and the line of ticket_count on staff_count."""
    sd = supply_demand(t, by=["location_name"])
    x = F.col("staff_count").cast("double")
    y = F.col("ticket_count").cast("double")
    fit = (sd.groupBy("location_name")
           .agg(F.count(F.lit(1)).alias("cells"), F.var_pop(x).alias("x_var"),
                F.regr_slope(y, x).alias("s"), F.regr_intercept(y, x).alias("i")))
    defined = _fit_is_defined(F.col("cells"), F.col("x_var"))
    return fit.select("location_name", "cells", F.when(defined, F.col("s")).alias("slope"),
                      F.when(defined, F.col("i")).alias("intercept"))


def active_dates(t: DataFrame) -> DataFrame:
    """Distinct dates with served tickets."""
    t = complete_columns(t, "ticket_date")
    return t.where(is_done() & F.col("ticket_date").isNotNull()).select("ticket_date").distinct()


def staff_day_summary_all_dates(t: DataFrame) -> DataFrame:
    """Per staff member and date: tickets, first and last completion and completions per clock hour.

    ``h00``..``h23`` are 0 where none, and all NULL when the staff member has no
    completion time that date.  One aggregation with 24 conditional counts.
    """
    t = complete_columns(t, "ticket_date", "staff")
    completed_hour = F.hour("completed_at")
    has_completion = F.count("completed_at") > 0
    hour_counts = [F.when(has_completion, F.count_if(completed_hour == h)).alias(c)
                   for h, c in zip(HOURS, HOUR_COLUMNS)]
    return (t.where(is_done() & not_null("ticket_date", "staff"))
            .groupBy("ticket_date", "staff")
            .agg(if_known(t, "ticket_id", F.count("ticket_id")).alias("total_tickets"),
                 F.min("completed_at").alias("first_completed"),
                 F.max("completed_at").alias("last_completed"),
                 *hour_counts))


def staff_day_summary(t: DataFrame, date=None) -> DataFrame:
    """staff_day_summary_all_dates for one date; by default the earliest date with served tickets."""
    t = complete_columns(t, "ticket_date", "staff")
    if date is not None:
        return staff_day_summary_all_dates(t.where(F.col("ticket_date") == F.lit(date).cast("date")))
    # One row by construction, so broadcasting it is safe at any scale.
    first = F.broadcast(active_dates(t).agg(F.min("ticket_date").alias("ticket_date")))
    return staff_day_summary_all_dates(t.join(first, on="ticket_date", how="left_semi"))


def staff_hour_bands(t: DataFrame, date=None) -> DataFrame:
    """Per date, staff member and active hour: completions and a workload band (idle, low, high).

    An hour is active on a date when anyone completed a ticket in it.
    """
    t = complete_columns(t, "ticket_date", "staff", "completed_at")
    summary = staff_day_summary_all_dates(t) if date is None else staff_day_summary(t, date)
    stack = ", ".join(f"{h}, {c}" for h, c in zip(HOURS, HOUR_COLUMNS))
    long = (summary.select("ticket_date", "staff", F.expr(f"stack(24, {stack}) as (hour, tickets)"))
            .where(F.col("tickets").isNotNull()))
    active = F.sum("tickets").over(Window.partitionBy("ticket_date", "hour")) > 0
    return (long.withColumn("active", active).where(F.col("active"))
            .select("ticket_date", "staff", F.col("hour").cast("int").alias("hour"), "tickets",
                    workload_band(F.col("tickets")).alias("band")))


SVC_SQL = ("case when regexp_matches(service_mins, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') "
           "then try_cast(trim(service_mins) as double) end")
_W = "case when not isnan(wait_mins) then wait_mins end"

AGENT_EFFICIENCY_SQL = f"""
select staff, string_split(staff, '_')[-1] as agent_name, avg({SVC_SQL}) as avg_service_mins,
       count(ticket_id) as tickets
from tickets where status = 'Completed' and staff is not null group by staff having count(ticket_id) >= 1
"""

STAFF_SUMMARY_SQL = f"""
with per_hour as (
  select staff, avg(n) as per_hour from (
    select staff, hour, count(*) as n from tickets
    where status = 'Completed' and staff is not null and hour is not null group by staff, hour)
  group by staff),
base as (select staff, count(ticket_id) as tickets, avg({SVC_SQL}) as svc from tickets
         where status = 'Completed' and staff is not null group by staff)
select b.staff, b.tickets, round_even(p.per_hour * 10, 0) / 10 as avg_tickets_per_hour,
       round_even(b.svc * 10, 0) / 10 as avg_service_mins
from base b left join per_hour p on p.staff = b.staff
"""

TOP_STAFF_SQL = """
select staff, count(ticket_id) as tickets from tickets where status = 'Completed' and staff is not null
group by staff order by tickets desc, staff limit 15
"""

SUPPLY_DEMAND_SQL = f"""
select day_of_week, hour, count(distinct staff) as staff_count, count(*) as ticket_count,
       median({_W}) as median_wait, count(*) / count(distinct staff) as tickets_per_staff
from tickets where status = 'Completed' and day_of_week is not null and hour is not null
group by day_of_week, hour having count(distinct staff) > 0
"""

SUPPLY_DEMAND_TREND_SQL = f"""
with sd as ({SUPPLY_DEMAND_SQL}),
fit as (select case when count(*) >= 2 and var_pop(staff_count) > 0 then regr_slope(ticket_count, staff_count) end as slope,
               case when count(*) >= 2 and var_pop(staff_count) > 0 then regr_intercept(ticket_count, staff_count) end as intercept
        from sd)
select sd.*, fit.slope, fit.intercept, fit.slope * sd.staff_count + fit.intercept as trend from sd, fit
"""

SUPPLY_DEMAND_TREND_BY_LOCATION_SQL = """
with sd as (
  select location_name, day_of_week, hour, count(distinct staff) as staff_count, count(*) as ticket_count
  from tickets where status = 'Completed' and day_of_week is not null and hour is not null
       and location_name is not null
  group by all having count(distinct staff) > 0)
select location_name, count(*) as cells,
       case when count(*) >= 2 and var_pop(staff_count) > 0 then regr_slope(ticket_count, staff_count) end as slope,
       case when count(*) >= 2 and var_pop(staff_count) > 0 then regr_intercept(ticket_count, staff_count) end as intercept
from sd group by location_name
"""

ACTIVE_DATES_SQL = """
select distinct ticket_date from tickets where status = 'Completed' and ticket_date is not null
"""

_HOUR_SQL = ", ".join(
    f"case when count(completed_at) > 0 then count(*) filter (where extract(hour from completed_at) = {h}) end as {c}"
    for h, c in zip(HOURS, HOUR_COLUMNS))

STAFF_DAY_SUMMARY_ALL_DATES_SQL = f"""
select ticket_date, staff, count(ticket_id) as total_tickets, min(completed_at) as first_completed,
       max(completed_at) as last_completed, {_HOUR_SQL}
from tickets where status = 'Completed' and ticket_date is not null and staff is not null
group by ticket_date, staff
"""

STAFF_DAY_SUMMARY_SQL = f"""
select ticket_date, staff, count(ticket_id) as total_tickets, min(completed_at) as first_completed,
       max(completed_at) as last_completed, {_HOUR_SQL}
from tickets where status = 'Completed' and staff is not null
  and ticket_date = (select min(ticket_date) from tickets where status = 'Completed')
group by ticket_date, staff
"""

STAFF_HOUR_BANDS_SQL = f"""
with s as ({STAFF_DAY_SUMMARY_ALL_DATES_SQL}),
l as (unpivot s on {", ".join(HOUR_COLUMNS)} into name hcol value tickets),
x as (select ticket_date, staff, cast(substr(hcol, 2) as integer) as hour, tickets from l),
a as (select ticket_date, hour from x group by all having sum(tickets) > 0)
select x.ticket_date, x.staff, x.hour, x.tickets,
       case when x.tickets = 0 then 'idle' when x.tickets < 10 then 'low' else 'high' end as band
from x join a using (ticket_date, hour)
"""
