"""Waiting visitors: how many stand in each queue hour by hour, how long they hold out, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.calendar import hour_number, hour_of_number, micros_into_hour
from queuecast.operators.common import complete_columns, is_done, not_null, wait

HOUR_MICROS = 3_600_000_000
QUEUE = ["location_name", "queue_name"]

# Statuses of visitors who left before they were served.
GAVE_UP = ("No Show", "Cancelled")

# A customer id that stands for everybody who gave no name.
ANONYMOUS = "WALK-IN"


def queue_length_timeline(t: DataFrame) -> DataFrame:
    """Per queue and clock hour in which someone waits: visitors waiting at its start, at its peak and on average.

    A visitor waits from ``created_at`` up to ``service_started_at``; exact
    repeats of a row are one visit.  Every visit becomes an arrival and a
    departure, and three steps turn them into hours:

    1. Within an hour, a running sum follows the queue from event to event.
       Its sort sees the events of one queue and hour, so a busy queue is
       spread over as many tasks as it has hours.
    2. Over the hours of a queue (one row each), the visitors left at the end
       of an hour are carried into the next.
    3. Hours without an event, in which the same visitors keep waiting, are
       filled in.
    """
    t = complete_columns(t, *QUEUE, "created_at", "service_started_at")
    visits = (t.where(not_null(*QUEUE, "created_at", "service_started_at") & (F.col("service_started_at") > F.col("created_at")))
              .dropDuplicates())
    events = visits.select(*QUEUE, F.inline(F.array(
        F.struct(F.lit(1).alias("change"), F.col("created_at").alias("at")),
        F.struct(F.lit(-1).alias("change"), F.col("service_started_at").alias("at")))))
    events = events.select(*QUEUE, "change", hour_number(F.col("at")).alias("hour_no"), micros_into_hour(F.col("at")).alias("into"))
    # The default frame ends with the rows of the same instant, so a departure and an arrival at once never both count.
    in_hour = Window.partitionBy(*QUEUE, "hour_no").orderBy("into")
    hours = (events.withColumn("running", F.sum("change").over(in_hour))
             .groupBy(*QUEUE, "hour_no")
             .agg(F.sum("change").alias("net"), F.max("running").alias("top"),
                  F.sum(F.when(F.col("into") == 0, F.col("change")).otherwise(0)).alias("at_start"),
                  F.sum(F.col("change") * (HOUR_MICROS - F.col("into"))).alias("area")))

    by_hour = Window.partitionBy(*QUEUE).orderBy("hour_no")
    before = F.coalesce(F.sum("net").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = hours.withColumns({"before": before, "next_hour": F.lead("hour_no").over(by_hour)})
    start, left = F.col("before") + F.col("at_start"), F.col("before") + F.col("net")
    own = F.struct(F.col("hour_no").alias("hour_no"), start.alias("waiting_at_start"),
                   F.greatest(start, F.col("before") + F.col("top")).alias("peak_waiting"),
                   ((F.col("before") * HOUR_MICROS + F.col("area")) / F.lit(float(HOUR_MICROS))).alias("mean_waiting"))
    idle = F.when((left > 0) & (F.col("next_hour") > F.col("hour_no") + 1), F.sequence(F.col("hour_no") + 1, F.col("next_hour") - 1))
    filled = F.transform(F.coalesce(idle, F.array().cast("array<bigint>")), lambda h: F.struct(
        h.alias("hour_no"), left.alias("waiting_at_start"), left.alias("peak_waiting"), left.cast("double").alias("mean_waiting")))
    return (carried.select(*QUEUE, F.inline(F.concat(F.array(own), filled)))
            .where(F.col("peak_waiting") > 0)
            .select(*QUEUE, hour_of_number(F.col("hour_no")).alias("hour_start"), "waiting_at_start", "peak_waiting", "mean_waiting"))


def visitor_patience(t: DataFrame) -> DataFrame:
    """Per queue and minute in which someone gave up: visitors still waiting, those who left, and the share who would stay.

    Visitors who were served, or whose wait ended in another way, count as
    waiting up to their own minute and then drop out of the comparison, so
    their unfinished patience is not taken for a short one (the product-limit
    estimate).  The windows run over one row per queue and minute.
    """
    t = complete_columns(t, *QUEUE, "wait_mins", "status")
    waited = t.where(not_null(*QUEUE) & (wait() >= 0))
    gave_up = F.coalesce(F.col("status").isin(*GAVE_UP), F.lit(False))
    minutes = (waited.groupBy(*QUEUE, F.floor(wait()).cast("long").alias("minute"))
               .agg(F.count(F.lit(1)).alias("ended"), F.count_if(gave_up).alias("gave_up")))
    onwards = Window.partitionBy(*QUEUE).orderBy(F.col("minute").desc())
    left = minutes.withColumn("still_waiting", F.sum("ended").over(onwards)).where(F.col("gave_up") > 0)
    stay = 1 - F.col("gave_up") / F.col("still_waiting")
    upto = Window.partitionBy(*QUEUE).orderBy("minute")
    # a product as the exponential of a sum of logarithms; once everybody has left it stays 0
    emptied = F.max(F.col("gave_up") == F.col("still_waiting")).over(upto)
    kept = F.exp(F.sum(F.when(stay > 0, F.log(stay))).over(upto))
    return left.select(*QUEUE, "minute", "still_waiting", "gave_up",
                       F.when(emptied, F.lit(0.0)).otherwise(kept).alias("patience"))


def return_visits(t: DataFrame, within_days: int = 7) -> DataFrame:
    """Per service type: served visits, and how many were followed by another of the same customer and service.

    Exact repeats of a row are one visit, customers without a name are left
    out, and the last ``within_days`` of the history are not judged, because
    their returns may still come.  A visit's next later visit decides, so one
    look ahead per (customer, service) replaces a join of visits with visits.
    """
    t = complete_columns(t, "customer_id", "service_type", "created_at")
    visits = (t.where(is_done() & not_null("customer_id", "service_type", "created_at") & (F.col("customer_id") != ANONYMOUS))
              .dropDuplicates().select("customer_id", "service_type", "created_at"))
    # visits at one instant are not returns of each other: only distinct instants follow one another
    instants = visits.groupBy("customer_id", "service_type", "created_at").agg(F.count(F.lit(1)).alias("visits"))
    following = F.lead("created_at").over(Window.partitionBy("customer_id", "service_type").orderBy("created_at"))
    span = F.make_dt_interval(F.lit(within_days))
    # one row, so it reaches every task
    last = F.broadcast(visits.agg(F.max("created_at").alias("last_visit")))
    judged = (instants.withColumn("following", following)
              .join(last, F.col("created_at") + span <= F.col("last_visit")))
    returned = F.when(F.col("following") <= F.col("created_at") + span, F.col("visits")).otherwise(0)
    return (judged.groupBy("service_type").agg(F.sum("visits").alias("visits"), F.sum(returned).alias("returned"))
            .withColumn("return_share", F.col("returned") / F.col("visits")))


# Reference SQL (DuckDB) over the ``tickets`` table.

QUEUE_LENGTH_TIMELINE_SQL = """
with v as (select location_name, queue_name, created_at as a, service_started_at as b from (select distinct * from tickets)
           where location_name is not null and queue_name is not null and service_started_at > created_at),
h as (select *, unnest(generate_series(date_trunc('hour', a), b - interval 1 microsecond, interval 1 hour)) as hour_start from v),
instants as (select distinct location_name, queue_name, hour_start, greatest(a, hour_start) as i from h),
counts as (select i.location_name, i.queue_name, i.hour_start, i.i, count(*) as n
           from instants i join h on h.location_name = i.location_name and h.queue_name = i.queue_name
             and h.hour_start = i.hour_start and h.a <= i.i and h.b > i.i group by all)
select location_name, queue_name, hour_start,
       count(*) filter (where a <= hour_start) as waiting_at_start,
       (select max(n) from counts c where c.location_name = h.location_name and c.queue_name = h.queue_name
          and c.hour_start = h.hour_start) as peak_waiting,
       sum(epoch_us(least(b, hour_start + interval 1 hour)) - epoch_us(greatest(a, hour_start))) / 3.6e9 as mean_waiting
from h group by location_name, queue_name, hour_start
"""

VISITOR_PATIENCE_SQL = """
with w as (select location_name, queue_name, cast(floor(wait_mins) as bigint) as minute,
                  coalesce(status in ('No Show', 'Cancelled'), false) as left_early
           from tickets where location_name is not null and queue_name is not null and wait_mins >= 0 and not isnan(wait_mins)),
m as (select location_name, queue_name, minute, count(*) as gave_up from w where left_early group by all),
s as (select m.*, (select count(*) from w where w.location_name = m.location_name and w.queue_name = m.queue_name
                     and w.minute >= m.minute) as still_waiting from m)
select location_name, queue_name, minute, still_waiting, gave_up,
       product(1 - gave_up / still_waiting) over (partition by location_name, queue_name order by minute) as patience
from s
"""

RETURN_VISITS_SQL = """
with v as (select row_number() over () as id, customer_id, service_type, created_at from (select distinct * from tickets)
           where status = 'Completed' and customer_id <> 'WALK-IN' and service_type is not null and created_at is not null),
j as (select * from v where created_at <= (select max(created_at) from v) - interval 7 days)
select service_type, count(*) as visits,
       count(*) filter (where exists (select 1 from v where v.customer_id = j.customer_id and v.service_type = j.service_type
         and v.created_at > j.created_at and v.created_at <= j.created_at + interval 7 days)) as returned,
       returned / visits as return_share
from j group by service_type
"""
