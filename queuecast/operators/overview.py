"""Overview page: latest-week KPIs, weekly trend, channel mix and busiest services and queues.

The KPI operators first find the latest two weeks from the ``week_start``
column alone (a narrow scan), then aggregate only the rows of those weeks, so
the exact medians are computed for two weeks, not for the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, distinct_count, if_known, is_done, not_null, wait
from queuecast.storage import new_run_dir, write_table


def _week_totals(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return (rows.groupBy(*by, "week_start")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(is_done()).alias("completed"),
                 F.median(F.when(is_done(), wait())).alias("median_wait"),
                 F.max("initial_position").alias("peak_position")))


def latest_weeks(t: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals for the latest week and the previous week present (per ``by`` scope).

    week_start, recency (1 latest, 2 previous), total rows, completed rows,
    median wait of completed rows and peak initial position over all rows.

    The two weeks are found first from the narrow ``week_start`` (and scope)
    columns, so only their rows are aggregated and the exact medians cover two
    weeks, not the history.  Over the whole table that is two rows, broadcast.
    Per scope it is two rows per scope, written as a table in every call so that
    Spark knows its size when it plans the join.
    """
    by = list(by)
    has_weeks = "week_start" in t.columns
    t = complete_columns(t, *by)
    if not has_weeks:
        # Without a week column every row belongs to one, latest, period.
        totals = _week_totals(t.where(not_null(*by)).withColumn("week_start", F.lit(None).cast("date")), by)
        return totals.select(*by, "week_start", F.lit(1).alias("recency"),
                             "total", "completed", "median_wait", "peak_position")
    rows = t.where(not_null("week_start", *by))
    if not by:
        top = (rows.select("week_start").distinct()
               .orderBy(F.col("week_start").desc()).limit(2)
               .withColumn("recency", F.row_number().over(Window.orderBy(F.col("week_start").desc()))))
        totals = _week_totals(rows.join(F.broadcast(top), on="week_start", how="inner"), ["recency"])
    else:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("week_start").desc()))
        top = (rows.select(*by, "week_start").distinct()
               .withColumn("recency", rank).where(F.col("recency") <= 2))
        top = write_table(top, new_run_dir(t.sparkSession, "latest_weeks"))
        totals = _week_totals(rows.join(top, on=by + ["week_start"], how="inner"), by + ["recency"])
    return totals.select(*by, "week_start", F.col("recency").cast("int").alias("recency"),
                         "total", "completed", "median_wait", "peak_position")


def _latest(col: str):
    return F.max(F.when(F.col("recency") == 1, F.col(col)))


def _previous(col: str):
    return F.max(F.when(F.col("recency") == 2, F.col(col)))


def _pct_change(value, previous):
    return F.when(previous != 0, (value - previous) / previous * F.lit(100.0))


def _completion_rate(completed, total):
    return F.when(total > 0, F.lit(100.0) * completed / total).otherwise(F.lit(0.0))


def kpi_completed(t: DataFrame) -> DataFrame:
    """Completed tickets in the latest week, the previous week's count and the percent change."""
    k = latest_weeks(t).agg(_latest("week_start").alias("week_start"),
                            _latest("completed").alias("value"),
                            _previous("completed").alias("previous"))
    return k.withColumn("delta", _pct_change(F.col("value"), F.col("previous")))


def kpi_completion_rate(t: DataFrame) -> DataFrame:
    """Share of tickets completed in the latest week and the change in percentage points."""
    k = latest_weeks(t).agg(
        _latest("week_start").alias("week_start"),
        _latest("completed").alias("c1"), _latest("total").alias("t1"),
        _previous("completed").alias("c2"), _previous("total").alias("t2"))
    value = _completion_rate(F.col("c1"), F.col("t1"))
    previous = F.when(F.col("t2").isNotNull(), _completion_rate(F.col("c2"), F.col("t2")))
    return k.select("week_start", value.alias("value"), previous.alias("previous"),
                    (value - previous).alias("delta"))


def kpi_median_wait(t: DataFrame) -> DataFrame:
    """Median wait of completed tickets in the latest week, the previous median and the change in minutes."""
    k = latest_weeks(t).agg(_latest("week_start").alias("week_start"),
                            _latest("median_wait").alias("value"),
                            _previous("median_wait").alias("previous"))
    return k.withColumn("delta", F.col("value") - F.col("previous"))


def kpi_peak_queue(t: DataFrame) -> DataFrame:
    """Longest queue on arrival in the latest week, the previous peak and the percent change."""
    k = latest_weeks(t).agg(_latest("week_start").alias("week_start"),
                            _latest("peak_position").alias("value"),
                            _previous("peak_position").alias("previous"))
    delta = F.when(F.col("previous") > 0, (F.col("value") - F.col("previous")) / F.col("previous") * F.lit(100.0))
    return k.withColumn("delta", delta)


def kpi_scorecard_by_scope(t: DataFrame) -> DataFrame:
    """Latest- and previous-week KPIs for every (location, queue) at once."""
    by = ["location_name", "queue_name"]
    lw = latest_weeks(t, by)
    rate = _completion_rate(F.col("completed"), F.col("total"))
    lw = lw.withColumn("completion_rate", rate)
    return (lw.groupBy(*by).agg(
        _latest("week_start").alias("week_start"),
        _previous("week_start").alias("previous_week_start"),
        _latest("completed").alias("completed"),
        _previous("completed").alias("completed_prev"),
        _latest("completion_rate").alias("completion_rate"),
        _previous("completion_rate").alias("completion_rate_prev"),
        _latest("median_wait").alias("median_wait"),
        _previous("median_wait").alias("median_wait_prev"),
        _latest("peak_position").alias("peak_queue"),
        _previous("peak_position").alias("peak_queue_prev")))


def weekly_trend(t: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per week (and ``by`` scope): distinct staff, completed volume and median wait of completed tickets."""
    by = list(by)
    t = complete_columns(t, "week_start", *by)
    return (t.where(is_done() & not_null("week_start", *by))
            .groupBy(*by, "week_start")
            .agg(if_known(t, "staff", distinct_count("staff")).alias("staff_count"),
                 F.count(F.lit(1)).alias("volume"),
                 F.median(wait()).alias("median_wait")))


def source_mix(t: DataFrame) -> DataFrame:
    """Rows per arrival channel, with each channel's share of all rows with a channel."""
    t = complete_columns(t, "source")
    counts = t.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("volume"))
    # The window runs over one row per channel, not over tickets.
    return counts.withColumn("share", F.col("volume") / F.sum("volume").over(Window.partitionBy()))


def status_mix(t: DataFrame) -> DataFrame:
    """Rows per exact status text (NULL included as its own group), with each one's share of all rows.

    Only 'Completed' counts as served; the other spellings show how much of the
    history the served-ticket analyses leave out.
    """
    t = complete_columns(t, "status")
    counts = t.groupBy("status").agg(F.count(F.lit(1)).alias("volume"))
    return counts.select("status", "volume",
                         (F.col("volume") / F.sum("volume").over(Window.partitionBy())).alias("share"),
                         (F.coalesce(F.col("status") == "Completed", F.lit(False))).alias("counts_as_done"))


def top_service_types(t: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` service types with the most rows; ties by name."""
    t = complete_columns(t, "service_type")
    return (t.where(F.col("service_type").isNotNull()).groupBy("service_type")
            .agg(F.count(F.lit(1)).alias("volume"))
            .orderBy(F.col("volume").desc(), F.col("service_type").asc()).limit(k))


def top_queues(t: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest queues over all locations, with each one's share among them."""
    t = complete_columns(t, "queue_name")
    top = (t.where(F.col("queue_name").isNotNull()).groupBy("queue_name")
           .agg(F.count(F.lit(1)).alias("volume"))
           .orderBy(F.col("volume").desc(), F.col("queue_name").asc()).limit(k))
    return top.withColumn("share", F.col("volume") / F.sum("volume").over(Window.partitionBy()))


_WEEKS_CTE = """
with wk as (
  select week_start, count(*) as total, count(*) filter (where status = 'Completed') as completed,
         median(case when status = 'Completed' and not isnan(wait_mins) then wait_mins end) as median_wait,
         max(initial_position) as peak_position
  from tickets where week_start is not null group by week_start),
r as (select *, row_number() over (order by week_start desc) as recency from wk),
l as (select * from r where recency = 1), p as (select * from r where recency = 2)
"""

LATEST_WEEKS_SQL = _WEEKS_CTE + """
select week_start, cast(recency as integer) as recency, total, completed, median_wait, peak_position
from r where recency <= 2
"""

KPI_COMPLETED_SQL = _WEEKS_CTE + """
select l.week_start, l.completed as value, p.completed as previous,
       case when p.completed <> 0 then (l.completed - p.completed) / p.completed * 100.0 end as delta
from l left join p on true
"""

KPI_COMPLETION_RATE_SQL = _WEEKS_CTE + """
select l.week_start, 100.0 * l.completed / l.total as value, 100.0 * p.completed / p.total as previous,
       100.0 * l.completed / l.total - 100.0 * p.completed / p.total as delta
from l left join p on true
"""

KPI_MEDIAN_WAIT_SQL = _WEEKS_CTE + """
select l.week_start, l.median_wait as value, p.median_wait as previous, l.median_wait - p.median_wait as delta
from l left join p on true
"""

KPI_PEAK_QUEUE_SQL = _WEEKS_CTE + """
select l.week_start, l.peak_position as value, p.peak_position as previous,
       case when p.peak_position > 0 then (l.peak_position - p.peak_position) / p.peak_position * 100.0 end as delta
from l left join p on true
"""

KPI_SCORECARD_BY_SCOPE_SQL = """
with wk as (
  select location_name, queue_name, week_start, count(*) as total,
         count(*) filter (where status = 'Completed') as completed,
         median(case when status = 'Completed' and not isnan(wait_mins) then wait_mins end) as median_wait,
         max(initial_position) as peak_queue
  from tickets where week_start is not null and location_name is not null and queue_name is not null
  group by all),
r as (select *, 100.0 * completed / total as completion_rate,
             row_number() over (partition by location_name, queue_name order by week_start desc) as recency
      from wk)
select l.location_name, l.queue_name, l.week_start, p.week_start as previous_week_start,
       l.completed, p.completed as completed_prev, l.completion_rate, p.completion_rate as completion_rate_prev,
       l.median_wait, p.median_wait as median_wait_prev, l.peak_queue, p.peak_queue as peak_queue_prev
from r l left join r p on p.location_name = l.location_name and p.queue_name = l.queue_name and p.recency = 2
where l.recency = 1
"""

WEEKLY_TREND_SQL = """
select week_start, count(distinct staff) as staff_count, count(*) as volume,
       median(case when not isnan(wait_mins) then wait_mins end) as median_wait
from tickets where status = 'Completed' and week_start is not null group by week_start
"""

WEEKLY_TREND_BY_LOCATION_SQL = """
select location_name, week_start, count(distinct staff) as staff_count, count(*) as volume,
       median(case when not isnan(wait_mins) then wait_mins end) as median_wait
from tickets where status = 'Completed' and week_start is not null and location_name is not null
group by location_name, week_start
"""

SOURCE_MIX_SQL = """
select source, count(*) as volume, count(*) / sum(count(*)) over () as share
from tickets where source is not null group by source
"""

STATUS_MIX_SQL = """
select status, count(*) as volume, count(*) / sum(count(*)) over () as share,
       coalesce(status = 'Completed', false) as counts_as_done
from tickets group by status
"""

TOP_SERVICE_TYPES_SQL = """
select service_type, count(*) as volume from tickets where service_type is not null
group by service_type order by volume desc, service_type limit 10
"""

TOP_QUEUES_SQL = """
with q as (select queue_name, count(*) as volume from tickets where queue_name is not null
           group by queue_name order by volume desc, queue_name limit 10)
select queue_name, volume, volume / sum(volume) over () as share from q
"""
