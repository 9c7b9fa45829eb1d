"""Availability roster: wide weekly sheet to long slots, filters, grid and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.schema import DAY_FLAG_COLUMNS, WEEKDAYS

HH_MM = r"^([01]\d|2[0-3]):[0-5]\d$"


def time_slot(start: str = "start_time", end: str = "end_time"):
    """'HH:MM - HH:MM' from the first five characters of both times; NULL if either is NULL."""
    return F.concat(F.substring(start, 1, 5), F.lit(" - "), F.substring(end, 1, 5))


def roster_slots(wide: DataFrame) -> DataFrame:
    """One row per roster row and weekday flagged 1 (NULL or other flags give none); repeats stay.

    A narrow transformation (``stack`` then filter): no shuffle.
    """
    pairs = ", ".join(f"'{day}', {num}, cast(`{flag}` as int)"
                      for num, (day, flag) in enumerate(zip(WEEKDAYS, DAY_FLAG_COLUMNS), start=1))
    return (wide.select("staff", "service_types", "queue_name", time_slot().alias("time_slot"),
                        F.expr(f"stack(7, {pairs}) as (day_of_week, day_num, flag)"))
            .where(F.col("flag") == 1)
            .select("staff", "service_types", "queue_name", "time_slot", "day_of_week",
                    F.col("day_num").cast("int").alias("day_num")))


def roster_options(slots: DataFrame) -> DataFrame:
    """Distinct non-null staff and service choices as (dimension, value); service lists are not split."""
    choices = F.array(F.struct(F.lit("staff").alias("dimension"), F.col("staff").alias("value")),
                      F.struct(F.lit("service").alias("dimension"), F.col("service_types").alias("value")))
    return slots.select(F.inline(choices)).where(F.col("value").isNotNull()).distinct()


def scope_roster(slots: DataFrame, staff: Sequence[str] = (), services: Sequence[str] = ()) -> DataFrame:
    """Slots of the chosen staff and services; an empty choice means all, but NULL staff or service always drop."""
    cond = F.col("staff").isNotNull() & F.col("service_types").isNotNull()
    if staff:
        cond = cond & F.col("staff").isin(list(staff))
    if services:
        cond = cond & F.col("service_types").isin(list(services))
    return slots.where(cond)


def availability_grid(slots: DataFrame) -> DataFrame:
    """Per time slot, for each weekday, the sorted distinct names available, joined by ', '.

    The name lists are the grid's content; each is bounded by the number of
    distinct staff, whatever the number of roster rows.
    """
    s = scope_roster(slots).where(F.col("time_slot").isNotNull())
    days = [F.array_join(F.array_sort(F.collect_set(F.when(F.col("day_of_week") == d, F.col("staff")))),
                         ", ").alias(d.lower()) for d in WEEKDAYS]
    return s.groupBy("time_slot").agg(*days)


def slots_by_queue(slots: DataFrame) -> DataFrame:
    """Available slots (with a time) per queue; not distinct."""
    s = scope_roster(slots).where(F.col("queue_name").isNotNull())
    return s.groupBy("queue_name").agg(F.count("time_slot").alias("slots"))


def slots_by_day(slots: DataFrame) -> DataFrame:
    """Available slots per weekday, Monday first; always seven rows, 0 for an empty day."""
    s = scope_roster(slots)
    counts = s.agg(*[F.count(F.when(F.col("day_of_week") == d, F.col("time_slot"))).alias(f"d{i}")
                     for i, d in enumerate(WEEKDAYS, start=1)])
    pairs = ", ".join(f"'{d}', {i}, d{i}" for i, d in enumerate(WEEKDAYS, start=1))
    return counts.select(F.expr(f"stack(7, {pairs}) as (day_of_week, day_num, slots)")).select(
        "day_of_week", F.col("day_num").cast("int").alias("day_num"), F.col("slots").cast("bigint").alias("slots"))


def _minutes(c):
    hhmm = F.substring(c, 1, 5)
    return F.when(hhmm.rlike(HH_MM),
                  F.substring(hhmm, 1, 2).cast("int") * 60 + F.substring(hhmm, 4, 2).cast("int"))


def covered_hours(slots: DataFrame) -> DataFrame:
    """Each staff member's clock hours (queue, weekday, hour) that a roster slot covers as a whole; repeats stay."""
    start, end = _minutes("start_time_"), _minutes("end_time_")
    first_hour = F.ceil(start / F.lit(60)).cast("int")
    last_hour = (F.floor(end / F.lit(60)) - 1).cast("int")
    s = (slots.where(F.col("staff").isNotNull() & F.col("queue_name").isNotNull())
         .withColumn("start_time_", F.split_part(F.col("time_slot"), F.lit(" - "), F.lit(1)))
         .withColumn("end_time_", F.split_part(F.col("time_slot"), F.lit(" - "), F.lit(2))))
    return (s.where(start.isNotNull() & end.isNotNull() & (first_hour <= last_hour))
            .select("queue_name", "day_of_week", "staff",
                    F.explode(F.sequence(first_hour, last_hour)).alias("hour")))


def roster_coverage_by_hour(slots: DataFrame) -> DataFrame:
    """Per queue, weekday and clock hour: distinct rostered staff whose slot covers the whole hour."""
    return covered_hours(slots).groupBy("queue_name", "day_of_week", "hour").agg(F.count_distinct("staff").alias("rostered"))


_SLOTS_CTE = """
with w as (select *, substr(start_time, 1, 5) || ' - ' || substr(end_time, 1, 5) as time_slot from roster),
slots as (
""" + "\n  union all\n".join(
    f"  select staff, service_types, queue_name, time_slot, '{d}' as day_of_week, {i} as day_num from w "
    f"where {f} = 1" for i, (d, f) in enumerate(zip(WEEKDAYS, DAY_FLAG_COLUMNS), start=1)) + """
)
"""

ROSTER_SLOTS_SQL = _SLOTS_CTE + "select * from slots"

ROSTER_OPTIONS_SQL = _SLOTS_CTE + """
select distinct 'staff' as dimension, staff as value from slots where staff is not null
union
select distinct 'service', service_types from slots where service_types is not null
"""

SCOPE_ROSTER_SQL = _SLOTS_CTE + """
select * from slots where staff is not null and service_types in ('Academic Advising', 'FAFSA Help')
"""

AVAILABILITY_GRID_SQL = _SLOTS_CTE + """
select time_slot, """ + ",\n       ".join(
    f"coalesce(array_to_string(list_sort(list_distinct(list(staff) filter (where day_of_week = '{d}'))), ', '), '')"
    f" as {d.lower()}" for d in WEEKDAYS) + """
from slots where staff is not null and service_types is not null and time_slot is not null group by time_slot
"""

SLOTS_BY_QUEUE_SQL = _SLOTS_CTE + """
select queue_name, count(time_slot) as slots from slots
where staff is not null and service_types is not null and queue_name is not null group by queue_name
"""

SLOTS_BY_DAY_SQL = _SLOTS_CTE + """
, days as (select * from (values """ + ", ".join(f"('{d}', {i})" for i, d in enumerate(WEEKDAYS, start=1)) + """) v(day_of_week, day_num))
select d.day_of_week, cast(d.day_num as integer) as day_num, count(s.time_slot) as slots
from days d left join (select * from slots where staff is not null and service_types is not null) s
  on s.day_of_week = d.day_of_week
group by d.day_of_week, d.day_num
"""

ROSTER_COVERAGE_BY_HOUR_SQL = _SLOTS_CTE + """
, t as (select queue_name, day_of_week, staff,
               case when regexp_matches(substr(start_time_, 1, 5), '^([01][0-9]|2[0-3]):[0-5][0-9]$')
                    then cast(substr(start_time_, 1, 2) as integer) * 60 + cast(substr(start_time_, 4, 2) as integer) end as s,
               case when regexp_matches(substr(end_time_, 1, 5), '^([01][0-9]|2[0-3]):[0-5][0-9]$')
                    then cast(substr(end_time_, 1, 2) as integer) * 60 + cast(substr(end_time_, 4, 2) as integer) end as e
        from (select *, split_part(time_slot, ' - ', 1) as start_time_, split_part(time_slot, ' - ', 2) as end_time_
              from slots) where staff is not null and queue_name is not null),
h as (select range as hour from range(0, 24))
select queue_name, day_of_week, hour, count(distinct staff) as rostered
from t join h on t.s <= h.hour * 60 and t.e >= (h.hour + 1) * 60
group by all
"""
