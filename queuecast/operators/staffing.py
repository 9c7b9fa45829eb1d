"""Staffing: historical baselines per cell and the fewest staff that meet a waiting-time target.

A staffing cell is (location_name, queue_name, day_of_week, hour).  Its history
is the served tickets of the four latest distinct weeks of its location, queue
and weekday (weeks are picked over all hours, then the hour is applied).

Plan of the job, for every cell at once:

1. The chosen weeks: distinct (location, queue, weekday, week) rows of the
   served tickets, ranked per group by a window over those rows (never over
   tickets), four kept.  They are checkpointed and counted; at most four per
   group, they are normally broadcast.
2. ``cell_date_stats``: served tickets are filtered by the broadcast weeks
   map-side and aggregated ONCE per (cell, ticket_date): row count, distinct
   staff, sums and counts of wait and service minutes.  Every baseline derives
   from it.  Should the weeks ever be too many to broadcast, tickets are
   pre-aggregated per (cell, week, date, staff) first (``cell_detail``) and only
   aggregates meet the weeks.
3. ``cell_rates``: per cell, pooled mean wait and service minutes (sums over
   sums, i.e. over tickets), mean arrivals and mean staff over dated groups.
4. The staff search is a per-row ``aggregate`` over ``sequence(1, max_staff)``
   carrying the Erlang B recurrence: no explode, no window, no shuffle.

The backtest re-uses ``cell_detail``: each pre-aggregated row is fanned out to
the few as-of weeks whose history contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions import queueing
from queuecast.functions.calendar import hour_label
from queuecast.functions.rounding import round_half_even
from queuecast.operators.common import complete_columns, distinct_count, if_known, is_done, not_null, service_minutes, wait
from queuecast.schema import CELL
from queuecast.storage import new_run_dir, write_table

GROUP = ["location_name", "queue_name", "day_of_week"]
HISTORY_WEEKS = 4
DEFAULT_SLA_MINS = 15
DEFAULT_MAX_STAFF = 49
TARGETS_MINS = (5, 10, 15, 30)

PLAN_COLUMNS = CELL + ["hour_label", "avg_wait", "service_rate", "arrival_rate", "staff_level",
                       "min_staff", "optimal_staff", "expected_wait_mins", "plan_status"]


def _group_keys(keys: Sequence[str]) -> list[str]:
    unknown = [k for k in keys if k not in CELL]
    if unknown:
        raise ValueError(f"cell keys must be among {CELL}, not {unknown}")
    return [k for k in GROUP if k in keys]


def _chosen_weeks(t: DataFrame, weeks: int, group: Sequence[str] = GROUP) -> DataFrame:
    """The ``weeks`` latest distinct weeks per ``group`` (location, queue, weekday), from a narrow scan.

    The window runs over distinct (group, week) rows, never over tickets.
    """
    return (t.where(is_done() & not_null(*group, "week_start")).select(*group, "week_start").distinct()
            .withColumn("r", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("week_start").desc())))
            .where(F.col("r") <= weeks).drop("r"))


def _stored_weeks(t: DataFrame, weeks: int, group: Sequence[str] = GROUP) -> DataFrame:
    """The chosen weeks as a new small table: found afresh in every call, and of a size the planner knows."""
    return write_table(_chosen_weeks(t, weeks, group), new_run_dir(t.sparkSession, "recent_weeks"))


def recent_history(t: DataFrame, weeks: int = HISTORY_WEEKS, keys: Sequence[str] = CELL) -> DataFrame:
    """Served tickets in the ``weeks`` latest distinct weeks of each location, queue and weekday.

    ``keys`` names the cell's key columns; leaving the weekday out drops the
    week limit, leaving others out pools over them.  The chosen weeks (at most
    ``weeks`` per group) are written as a table first, so Spark knows their
    size and, while they are small, filters tickets without a shuffle.
    """
    group, columns = _group_keys(keys), t.columns
    t = complete_columns(t, *keys, *(["week_start"] if "day_of_week" in keys else []))
    done = t.where(is_done() & not_null(*group))
    if "day_of_week" not in keys:
        return done.select(*columns)
    return done.join(_stored_weeks(t, weeks, group), on=group + ["week_start"], how="left_semi").select(*columns)


def cell_detail(t: DataFrame, require_group: bool = True) -> DataFrame:
    """Served tickets pre-aggregated per (location, queue, weekday, week, hour, date, staff).

    NULL hour, date and staff are kept as keys: weeks are ranked over all hours,
    and distinct staff are counted after the weeks are chosen.  The partial
    aggregation runs map-side, so the shuffle carries aggregates, not tickets,
    however skewed a location, staff handle or week is.
    """
    t = complete_columns(t, *CELL, "week_start")
    done = t.where(is_done() & F.col("week_start").isNotNull())
    if require_group:
        done = done.where(not_null(*GROUP))
    svc = service_minutes(t)
    w = wait()
    return (done.groupBy(*GROUP, "week_start", "hour", "ticket_date", "staff")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(w).alias("wait_sum"), F.count(w).alias("wait_n"),
                 F.sum(svc).alias("svc_sum"), F.count(svc).alias("svc_n")))


def roll_up_dates(detail: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per ``keys`` and ticket_date (NULL date included): rows, distinct staff, wait and service sums and counts."""
    # Rows are already one per staff handle and no median rides along, so the
    # plain distinct count (re-aggregating per handle) is the cheaper form here.
    return (detail.where(F.col("hour").isNotNull())
            .groupBy(*keys, "ticket_date")
            .agg(F.sum("rows").alias("rows"), F.count_distinct("staff").alias("staff_count"),
                 F.sum("wait_sum").alias("wait_sum"), F.sum("wait_n").alias("wait_n"),
                 F.sum("svc_sum").alias("svc_sum"), F.sum("svc_n").alias("svc_n")))


def _history_measures(t: DataFrame):
    svc, w = service_minutes(t), wait()
    return [F.count(F.lit(1)).alias("rows"), if_known(t, "staff", distinct_count("staff")).alias("staff_count"),
            F.sum(w).alias("wait_sum"), F.count(w).alias("wait_n"),
            F.sum(svc).alias("svc_sum"), F.count(svc).alias("svc_n")]


def cell_date_stats(t: DataFrame, weeks: int = HISTORY_WEEKS, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell and ticket_date of the recent history: rows, distinct staff, wait and service sums and counts.

    With other ``keys`` than the full cell, rows are grouped per (keys,
    location, queue, date, hour) as arrivals are always counted per location,
    queue, date and hour; ``cell_rates`` then pools them per ``keys``.
    """
    keys = list(keys)
    t = complete_columns(t, *keys, *(["week_start"] if "day_of_week" in keys else []))
    if keys != CELL:
        unit = [k for k in CELL if k in keys or k != "day_of_week"]
        history = recent_history(t, weeks, keys).where(not_null(*keys))
        return history.groupBy(*unit, "ticket_date").agg(*_history_measures(t))
    return (recent_history(t, weeks).where(F.col("hour").isNotNull())
            .groupBy(*CELL, "ticket_date").agg(*_history_measures(t)))


def _service_rate(mean_service_mins):
    rate = F.when(mean_service_mins != 0, F.lit(60.0) / mean_service_mins)
    return round_half_even(rate, 1)


def cell_rates(daily: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: avg_wait (whole minutes), service_rate (one decimal), arrival_rate and staff_level.

    Wait and service minutes pool every row; arrivals and staff average the
    (location, queue, date, hour) groups with all four known.
    """
    dated = not_null("ticket_date", *[k for k in ("location_name", "queue_name", "hour") if k in daily.columns])
    pooled = (daily.groupBy(*keys)
              .agg(F.try_divide(F.sum("wait_sum"), F.sum("wait_n")).alias("mean_wait"),
                   F.try_divide(F.sum("svc_sum"), F.sum("svc_n")).alias("mean_svc"),
                   F.avg(F.when(dated, F.col("rows"))).alias("arrival_rate"),
                   F.avg(F.when(dated, F.col("staff_count"))).alias("staff_level")))
    return pooled.select(*keys,
                         round_half_even(F.col("mean_wait"), 0).cast("bigint").alias("avg_wait"),
                         _service_rate(F.col("mean_svc")).alias("service_rate"),
                         "arrival_rate", "staff_level")


def cell_baselines(t: DataFrame, weeks: int = HISTORY_WEEKS, keys: Sequence[str] = CELL) -> DataFrame:
    """All four baselines per cell (per ``keys``), from one aggregation of the recent history."""
    keys = list(keys)
    return cell_rates(cell_date_stats(t, weeks, keys=keys), keys)


def wait_baseline(t: DataFrame, daily: bool = False, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: mean wait over tickets, rounded to whole minutes (halves to even).

    ``daily``: the per-date series instead, rounded to one decimal.
    """
    if daily:
        return wait_baseline_daily(t, keys)
    return cell_baselines(t, keys=keys).select(*keys, "avg_wait")


def service_rate(t: DataFrame, daily: bool = False, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: 60 / mean service minutes, rounded to one decimal (``daily``: per date)."""
    if daily:
        return service_rate_daily(t, keys)
    return cell_baselines(t, keys=keys).select(*keys, "service_rate")


def arrival_rate(t: DataFrame, daily: bool = False, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: mean served arrivals per (date, hour) over the dates with any (``daily``: the counts)."""
    if daily:
        return arrival_rate_daily(t, keys)
    return cell_baselines(t, keys=keys).select(*keys, "arrival_rate").where(F.col("arrival_rate").isNotNull())


def staff_level(t: DataFrame, daily: bool = False, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: mean distinct staff per (date, hour) over the dates with tickets (``daily``: the counts)."""
    if daily:
        return staff_level_daily(t, keys)
    return cell_baselines(t, keys=keys).select(*keys, "staff_level").where(F.col("staff_level").isNotNull())


def _pooled_daily(t: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wait and service sums and counts per ``keys`` and known date."""
    stats = cell_date_stats(t, keys=keys).where(F.col("ticket_date").isNotNull())
    if list(keys) == CELL:
        return stats
    return stats.groupBy(*keys, "ticket_date").agg(*(F.sum(c).alias(c) for c in ("wait_sum", "wait_n", "svc_sum", "svc_n")))


def _counted_daily(t: DataFrame, keys: Sequence[str], count: Column) -> DataFrame:
    """A count per location, queue, hour and known date, whichever ``keys`` name the cell; the weekday only if it is among them."""
    unit = [k for k in CELL if k in keys or k != "day_of_week"]
    stats = cell_date_stats(t, keys=keys).where(F.col("ticket_date").isNotNull())
    if list(keys) != CELL:
        stats = stats.where(not_null("location_name", "queue_name", "hour"))
    return stats.select(*unit, "ticket_date", count)


def wait_baseline_daily(t: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell (per ``keys``) and date: mean wait rounded to one decimal."""
    return _pooled_daily(t, keys).select(*keys, "ticket_date",
                                         round_half_even(F.try_divide(F.col("wait_sum"), F.col("wait_n")), 1).alias("avg_wait"))


def service_rate_daily(t: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell (per ``keys``) and date: 60 / mean service minutes, rounded to one decimal."""
    return _pooled_daily(t, keys).select(*keys, "ticket_date",
                                         _service_rate(F.try_divide(F.col("svc_sum"), F.col("svc_n"))).alias("service_rate"))


def arrival_rate_daily(t: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per location, queue, hour and date of the cells' history: served arrivals in that hour."""
    return _counted_daily(t, keys, F.col("rows").alias("arrivals"))


def staff_level_daily(t: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per location, queue, hour and date of the cells' history: distinct staff who served in that hour."""
    return _counted_daily(t, keys, F.col("staff_count"))


def min_staff(t: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell: arrival and (rounded) service rates and ceil(arrival_rate / service_rate)."""
    keys = list(keys)
    r = cell_baselines(t, keys=keys)
    return r.select(*keys, "arrival_rate", "service_rate",
                    queueing.min_staff(F.col("arrival_rate"), F.col("service_rate")).alias("min_staff"))


def queue_metrics(scenarios: DataFrame, model: str = "bound") -> DataFrame:
    """rho, p_wait, wait_mins and status for every (arrival_rate, service_rate, staff) row."""
    m = queueing.queue_metrics(F.col("arrival_rate"), F.col("service_rate"), F.col("staff"), model)
    return scenarios.select("scenario_id", m.alias("m")).select("scenario_id", "m.*")


def plan_from_rates(rates: DataFrame, sla_mins=DEFAULT_SLA_MINS, max_staff=DEFAULT_MAX_STAFF,
                    model="bound", keys: Sequence[str] = CELL) -> DataFrame:
    """Add min_staff, optimal_staff, expected_wait_mins and plan_status to per-cell rates."""
    lam, mu = F.col("arrival_rate"), F.col("service_rate")
    insufficient = lam.isNull() | mu.isNull() | (mu == 0)
    lowest = queueing.min_staff(lam, mu)
    # The search runs once per row into a struct column; later columns read its fields.
    # Two selects rather than a chain of withColumn: each step would re-analyse the plan.
    found = queueing.first_staff_meeting_target(lam, mu, lowest, max_staff, sla_mins, model)
    searched = rates.select("*", F.when(~insufficient, lowest).alias("min_staff"),
                            F.when(~insufficient, found).alias("found"))
    status = (F.when(insufficient, F.lit("insufficient_data"))
              .when(F.col("found.staff").isNotNull(), F.lit("ok")).otherwise(F.lit("infeasible")))
    return searched.select(*[c for c in searched.columns if c != "found"],
                           F.col("found.staff").alias("optimal_staff"),
                           F.col("found.wait_mins").alias("expected_wait_mins"),
                           status.alias("plan_status"))


def staffing_plan(t: DataFrame, sla_mins: float = DEFAULT_SLA_MINS, max_staff: int = DEFAULT_MAX_STAFF,
                  model: str = "bound", keys: Sequence[str] = CELL) -> DataFrame:
    """For every cell: baselines, hour label, min_staff and the fewest staff meeting the target.

    ``keys`` may leave cell keys out to pool over them (no weekday: no week limit).
    """
    if model not in queueing.MODELS:
        raise ValueError(f"model must be one of {queueing.MODELS}")
    keys = list(keys)
    plan = plan_from_rates(cell_baselines(t, keys=keys), sla_mins, max_staff, model, keys)
    label = hour_label(F.col("hour")) if "hour" in keys else F.lit(None).cast("string")
    columns = [c for c in PLAN_COLUMNS if c not in CELL or c in keys]
    return plan.withColumn("hour_label", label).select(*columns)


def staffing_plan_by_target(t: DataFrame, targets: Sequence[int] = TARGETS_MINS, max_staff: int = DEFAULT_MAX_STAFF,
                            model: str = "bound") -> DataFrame:
    """The staffing plan of every cell for each waiting-time target, to show what a tighter one costs in staff.

    The history is aggregated once; only the finished cells are repeated per target.
    """
    wanted = F.explode(F.array(*[F.lit(int(n)) for n in targets])).alias("sla_mins")
    plan = plan_from_rates(cell_baselines(t).select("*", wanted), F.col("sla_mins"), max_staff, model)
    return plan.select(*CELL, "sla_mins", "min_staff", "optimal_staff", "expected_wait_mins", "plan_status")


def service_rate_trend(t: DataFrame) -> DataFrame:
    """Per cell and week of the whole history: the service rate, to see whether service times drift."""
    t = complete_columns(t, *CELL, "week_start")
    weekly = (t.where(is_done() & not_null(*CELL, "week_start")).groupBy(*CELL, "week_start")
              .agg(F.avg(service_minutes(t)).alias("mean_svc")))
    return weekly.select(*CELL, "week_start", _service_rate(F.col("mean_svc")).alias("service_rate"))


def staffing_curve(t: DataFrame, sla_mins: float = DEFAULT_SLA_MINS, max_staff: int = DEFAULT_MAX_STAFF,
                   model: str = "bound", keys: Sequence[str] = CELL) -> DataFrame:
    """Per cell, queue metrics for each staff count from min_staff up to the first meeting the target.

    Only cells with min_staff at most ``max_staff``; the run ends at ``max_staff``
    when no count meets the target.  Each cell expands to at most ``max_staff`` rows.
    """
    keys = list(keys)
    r = min_staff(t, keys).where(F.col("min_staff").isNotNull() & (F.col("min_staff") <= max_staff))
    lam, mu = F.col("arrival_rate"), F.col("service_rate")
    found = queueing.first_staff_meeting_target(lam, mu, F.col("min_staff"), max_staff, sla_mins, model)
    last = F.coalesce(found["staff"], F.lit(max_staff))
    rows = r.select(*keys, "arrival_rate", "service_rate",
                    F.explode(F.sequence(F.col("min_staff"), last)).alias("staff"))
    m = queueing.queue_metrics(lam, mu, F.col("staff"), model)
    return (rows.select(*keys, F.col("staff").cast("int").alias("staff"), m.alias("m"))
            .select(*keys, "staff", "m.rho", "m.p_wait", "m.wait_mins", "m.status",
                    queueing.meets_target(F.col("m"), sla_mins).alias("meets_sla")))


def answer_staffing_requests(requests: DataFrame, t: DataFrame,
                             default_max_staff: int = DEFAULT_MAX_STAFF) -> DataFrame:
    """Answer each planning-form question with the plan for its cell, target, staff limit and model.

    Cells match exactly; a cell without history is 'insufficient_data'.  A NULL
    hour or target, or an unknown model, is 'invalid_request'.
    """
    rates = cell_baselines(t).select(*CELL, "arrival_rate", "service_rate")
    model = F.coalesce(F.col("model"), F.lit("bound"))
    highest = F.coalesce(F.col("max_staff"), F.lit(default_max_staff))
    asked = (requests.join(rates, on=CELL, how="left")
             .withColumn("model_", model).withColumn("max_", highest))
    plan = plan_from_rates(asked, F.col("sla_mins"), F.col("max_"), F.col("model_"))
    invalid = F.col("hour").isNull() | F.col("sla_mins").isNull() | ~F.col("model_").isin(*queueing.MODELS)

    def valid_only(name):
        return F.when(~invalid, F.col(name)).alias(name)

    return plan.select(
        "request_id", valid_only("arrival_rate"), valid_only("service_rate"), valid_only("min_staff"),
        valid_only("optimal_staff"), valid_only("expected_wait_mins"),
        F.when(invalid, F.lit("invalid_request")).otherwise(F.col("plan_status")).alias("plan_status"))


def staffing_plan_backtest(t: DataFrame, sla_mins: float = DEFAULT_SLA_MINS,
                           max_staff: int = DEFAULT_MAX_STAFF, model: str = "bound",
                           weeks: int = HISTORY_WEEKS) -> DataFrame:
    """The staffing plan as it stood at the end of each week W, for every cell.

    For week W the history is the served tickets with week_start <= W, four
    latest distinct weeks per location, queue and weekday.  A group's week w_k
    belongs to the cuts W in [w_k, w_(k+4)), so instead of re-running the plan
    per week, tickets are pre-aggregated once per (cell, week, date, staff) and
    each aggregate row is fanned out to the few as-of weeks it belongs to.
    """
    # Everything below derives from one pre-aggregate of the served tickets; the
    # as-of weeks also count served rows whose location, queue or weekday is NULL.
    detail = cell_detail(t, require_group=False)
    grouped = detail.where(not_null(*GROUP))
    # Ordinal of every as-of week.  These windows see one row per distinct week
    # (a calendar-bounded list), never tickets.
    as_of = (detail.select(F.col("week_start").alias("as_of_week")).distinct()
             .select("as_of_week", F.row_number().over(Window.orderBy("as_of_week")).alias("i"),
                     F.count(F.lit(1)).over(Window.partitionBy()).alias("n")))
    first_cut = as_of.select(F.col("as_of_week").alias("week_start"), F.col("i").alias("lo"), "n")
    last_cut = as_of.select(F.col("as_of_week").alias("until_week"), (F.col("i") - 1).alias("hi"))

    until = F.lead("week_start", weeks).over(Window.partitionBy(*GROUP).orderBy("week_start"))
    spans = (grouped.select(*GROUP, "week_start").distinct()
             .withColumn("until_week", until)
             .join(first_cut, on="week_start", how="inner")
             .join(last_cut, on="until_week", how="left")
             .select(*GROUP, "week_start",
                     F.explode(F.sequence(F.col("lo"), F.coalesce(F.col("hi"), F.col("n")))).alias("i"))
             .join(as_of.select("i", "as_of_week"), on="i", how="inner")
             .drop("i"))

    keys = ["as_of_week"] + CELL
    daily = roll_up_dates(grouped.join(spans, on=GROUP + ["week_start"], how="inner"), keys)
    plan = plan_from_rates(cell_rates(daily, keys), sla_mins, max_staff, model, keys)
    return plan.select(*keys, "arrival_rate", "service_rate", "min_staff", "optimal_staff",
                       "expected_wait_mins", "plan_status")


def staffing_plan_review(t: DataFrame, sla_mins: float = DEFAULT_SLA_MINS) -> DataFrame:
    """Each week's plan ('ok' cells) beside what the following week brought: arrivals, staff, mean wait, target met.

    The plan of a week knows nothing of later ones, so a row never changes once
    its following week is complete.  Both sides are aggregates per week and cell.
    """
    t = complete_columns(t, *CELL, "week_start")
    plan = (staffing_plan_backtest(t, sla_mins).where(F.col("plan_status") == "ok")
            .select("as_of_week", *CELL, "arrival_rate", "optimal_staff", "expected_wait_mins"))
    followed = (t.where(is_done() & not_null(*CELL, "week_start"))
                .groupBy(F.date_sub("week_start", 7).alias("as_of_week"), *CELL)
                .agg(F.count(F.lit(1)).alias("actual_arrivals"), if_known(t, "staff", distinct_count("staff")).alias("actual_staff"),
                     F.avg(wait()).alias("actual_wait")))
    return (plan.join(followed, on=["as_of_week", *CELL])
            .withColumn("target_met", F.col("actual_wait") <= sla_mins))


def queue_daily_baselines(t: DataFrame) -> DataFrame:
    """Per queue and date of the whole history: mean wait, service rate, arrivals per hour and staff per hour.

    Wait and service times pool the day's tickets.  Arrivals and staff are
    averaged over the hours with tickets; rows without an hour count only
    towards the times.  Minutes have few decimals, so their sums are rounded to
    six: a mean that lies halfway then rounds alike in whatever order it is summed.
    """
    day = ["location_name", "queue_name", "ticket_date"]
    t = complete_columns(t, *day)
    hours = t.where(is_done() & not_null(*day)).groupBy(*day, "hour").agg(*_history_measures(t))
    timed = F.col("hour").isNotNull()
    return (hours.groupBy(*day)
            .agg(F.try_divide(F.round(F.sum("wait_sum"), 6), F.sum("wait_n")).alias("mean_wait"),
                 F.try_divide(F.round(F.sum("svc_sum"), 6), F.sum("svc_n")).alias("mean_svc"),
                 F.avg(F.when(timed, F.col("rows"))).alias("arrival_rate"),
                 F.avg(F.when(timed, F.col("staff_count"))).alias("staff_level"))
            .select(*day, round_half_even(F.col("mean_wait"), 1).alias("avg_wait"),
                    _service_rate(F.col("mean_svc")).alias("service_rate"), "arrival_rate", "staff_level"))


def observed_vs_recommended_staff(plan: DataFrame) -> DataFrame:
    """Planned cells ('ok'): observed staff level against the recommendation, flagging understaffing."""
    return (plan.where(F.col("plan_status") == "ok")
            .select(*CELL, "staff_level", "optimal_staff",
                    (F.col("optimal_staff") - F.col("staff_level")).alias("difference"),
                    (F.col("staff_level") < F.col("optimal_staff")).alias("understaffed")))


def staffing_gap_vs_roster(plan: DataFrame, coverage: DataFrame) -> DataFrame:
    """Planned cells ('ok') against distinct rostered staff covering that queue, weekday and hour."""
    ok = plan.where(F.col("plan_status") == "ok").select(*CELL, "optimal_staff")
    rostered = coverage.select("queue_name", "day_of_week", "hour", "rostered")
    return (ok.join(rostered, on=["queue_name", "day_of_week", "hour"], how="left")
            .select(*CELL, "optimal_staff", F.coalesce(F.col("rostered"), F.lit(0)).cast("bigint").alias("rostered"))
            .withColumn("gap", (F.col("optimal_staff") - F.col("rostered")).cast("bigint")))


# Reference SQL (DuckDB) over the ``tickets`` and ``queue_scenarios`` tables, written
# in the plain unfused shape: every baseline from the ticket rows directly.

_SVC = ("case when regexp_matches(service_mins, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') "
        "then try_cast(trim(service_mins) as double) end")
_WAIT = "case when not isnan(wait_mins) then wait_mins end"
_KEYS = "location_name, queue_name, day_of_week, hour"

_HISTORY_CTE = """
with done as (select * from tickets where status = 'Completed' and location_name is not null
              and queue_name is not null and day_of_week is not null),
wk as (select *, row_number() over (partition by location_name, queue_name, day_of_week
                                    order by week_start desc) as r
       from (select distinct location_name, queue_name, day_of_week, week_start from done
             where week_start is not null)),
hist as (select d.* from done d where exists (
           select 1 from wk where wk.r <= 4 and wk.location_name = d.location_name
             and wk.queue_name = d.queue_name and wk.day_of_week = d.day_of_week
             and wk.week_start = d.week_start))
"""

RECENT_HISTORY_SQL = _HISTORY_CTE + "select * from hist"

_RATES_CTE = _HISTORY_CTE + f"""
, waits as (select {_KEYS}, cast(round_even(avg({_WAIT}), 0) as bigint) as avg_wait,
                   case when avg({_SVC}) <> 0 then round_even(60.0 / avg({_SVC}) * 10, 0) / 10 end as service_rate
            from hist where hour is not null group by all),
days as (select {_KEYS}, ticket_date, count(*) as n, count(distinct staff) as s
         from hist where hour is not null and ticket_date is not null group by all),
arr as (select {_KEYS}, avg(n) as arrival_rate, avg(s) as staff_level from days group by all),
rates as (select w.*, a.arrival_rate, a.staff_level from waits w
          left join arr a using (location_name, queue_name, day_of_week, hour))
"""

WAIT_BASELINE_SQL = _RATES_CTE + f"select {_KEYS}, avg_wait from rates"
SERVICE_RATE_SQL = _RATES_CTE + f"select {_KEYS}, service_rate from rates"
ARRIVAL_RATE_SQL = _RATES_CTE + f"select {_KEYS}, arrival_rate from arr"
STAFF_LEVEL_SQL = _RATES_CTE + f"select {_KEYS}, staff_level from arr"

_DAILY = _HISTORY_CTE + f"""
select {_KEYS}, ticket_date, round_even(avg({_WAIT}) * 10, 0) / 10 as avg_wait,
       case when avg({_SVC}) <> 0 then round_even(60.0 / avg({_SVC}) * 10, 0) / 10 end as service_rate,
       count(*) as arrivals, count(distinct staff) as staff_count
from hist where hour is not null and ticket_date is not null group by all
"""
WAIT_BASELINE_DAILY_SQL = f"select {_KEYS}, ticket_date, avg_wait from ({_DAILY})"
SERVICE_RATE_DAILY_SQL = f"select {_KEYS}, ticket_date, service_rate from ({_DAILY})"
ARRIVAL_RATE_DAILY_SQL = f"select {_KEYS}, ticket_date, arrivals from ({_DAILY})"
STAFF_LEVEL_DAILY_SQL = f"select {_KEYS}, ticket_date, staff_count from ({_DAILY})"

MIN_STAFF_SQL = _RATES_CTE + f"""
select {_KEYS}, arrival_rate, service_rate,
       case when service_rate <> 0 then cast(ceil(arrival_rate / service_rate) as integer) end as min_staff
from rates
"""


def _erlang_b_sql(lam: str, mu: str, c: str) -> str:
    return (f"list_reduce([1.0::double] || list_transform(range(1, {c} + 1), lambda n: n::double), "
            f"lambda b, n: ({lam} / {mu}) * b / (n + ({lam} / {mu}) * b))")


def _queue_metrics_sql(model: str) -> str:
    p = "b / (1 - rho)" if model == "bound" else "b / (1 - rho * (1 - b))"
    return f"""
with s as (select *, arrival_rate is not null and service_rate is not null and staff is not null
                     and staff >= 1 and service_rate > 0 and arrival_rate >= 0 as ok
           from queue_scenarios),
m as (select scenario_id, ok, arrival_rate, service_rate, staff,
             case when ok then arrival_rate / (staff * service_rate) end as rho,
             case when ok and arrival_rate / (staff * service_rate) < 1
                  then {_erlang_b_sql('arrival_rate', 'service_rate', 'staff')} end as b
      from s)
select scenario_id, rho,
       case when not ok then null when rho >= 1 then 1.0 else {p} end as p_wait,
       case when not ok then null when rho >= 1 then 200.0
            else 60.0 * ({p}) / (staff * service_rate - arrival_rate) end as wait_mins,
       case when not ok then null when rho >= 1 then 'Unstable' else 'Stable' end as status
from m
"""


QUEUE_METRICS_SQL = _queue_metrics_sql("bound")
QUEUE_METRICS_ERLANG_C_SQL = _queue_metrics_sql("erlang_c")


def _candidates_sql(model: str) -> str:
    p = "b / (1 - rho)" if model == "bound" else "b / (1 - rho * (1 - b))"
    return _RATES_CTE + f"""
, ms as (select *, case when service_rate <> 0 then cast(ceil(arrival_rate / service_rate) as integer) end as min_staff
         from rates),
cand as (select ms.*, c.staff from ms, (select unnest(range(1, 50)) as staff) c
         where ms.min_staff is not null and c.staff >= ms.min_staff),
m as (select *, arrival_rate / (staff * service_rate) as rho,
             {_erlang_b_sql('arrival_rate', 'service_rate', 'staff')} as b from cand),
w as (select *, case when rho >= 1 then 1.0 else {p} end as p_wait,
             case when rho >= 1 then 200.0 else 60.0 * ({p}) / (staff * service_rate - arrival_rate) end as wait_mins,
             case when rho >= 1 then 'Unstable' else 'Stable' end as status
      from m),
best as (select {_KEYS}, min(staff) filter (where status = 'Stable' and wait_mins <= 15) as optimal_staff,
                arg_min(wait_mins, staff) filter (where status = 'Stable' and wait_mins <= 15) as expected_wait_mins
         from w group by all)
"""


def _plan_sql(model: str) -> str:
    return _candidates_sql(model) + f"""
select ms.location_name, ms.queue_name, ms.day_of_week, ms.hour,
       case when ms.hour = 0 then '12 AM' when ms.hour < 12 then ms.hour || ' AM' when ms.hour = 12 then '12 PM'
            else (ms.hour - 12) || ' PM' end as hour_label,
       ms.avg_wait, ms.service_rate, ms.arrival_rate, ms.staff_level,
       case when ms.arrival_rate is null or ms.service_rate is null or ms.service_rate = 0 then null
            else ms.min_staff end as min_staff,
       b.optimal_staff, b.expected_wait_mins,
       case when ms.arrival_rate is null or ms.service_rate is null or ms.service_rate = 0 then 'insufficient_data'
            when b.optimal_staff is not null then 'ok' else 'infeasible' end as plan_status
from ms left join best b using (location_name, queue_name, day_of_week, hour)
"""


STAFFING_PLAN_SQL = _plan_sql("bound")
STAFFING_PLAN_ERLANG_C_SQL = _plan_sql("erlang_c")

STAFFING_PLAN_BY_TARGET_SQL = _candidates_sql("bound") + f"""
, targets as (select unnest([5, 10, 15, 30]) as sla_mins),
met as (select {_KEYS}, sla_mins, min(staff) as optimal_staff, arg_min(wait_mins, staff) as expected_wait_mins
        from w, targets where status = 'Stable' and wait_mins <= sla_mins group by all),
asked as (select ms.*, sla_mins, arrival_rate is null or service_rate is null or service_rate = 0 as lacking
          from ms, targets)
select {_KEYS}, cast(sla_mins as integer) as sla_mins, case when not lacking then min_staff end as min_staff,
       optimal_staff, expected_wait_mins,
       case when lacking then 'insufficient_data' when optimal_staff is not null then 'ok' else 'infeasible' end as plan_status
from asked left join met using (location_name, queue_name, day_of_week, hour, sla_mins)
"""

SERVICE_RATE_TREND_SQL = f"""
select {_KEYS}, week_start,
       case when avg({_SVC}) <> 0 then round_even(60.0 / avg({_SVC}) * 10, 0) / 10 end as service_rate
from tickets where status = 'Completed' and location_name is not null and queue_name is not null
  and day_of_week is not null and hour is not null and week_start is not null group by all
"""

STAFFING_CURVE_SQL = _candidates_sql("bound") + f"""
select w.location_name, w.queue_name, w.day_of_week, w.hour, cast(w.staff as integer) as staff, w.rho, w.p_wait,
       w.wait_mins, w.status, w.status = 'Stable' and w.wait_mins <= 15 as meets_sla
from w join best b using (location_name, queue_name, day_of_week, hour)
where w.min_staff <= 49 and w.staff <= coalesce(b.optimal_staff, 49)
"""

OBSERVED_VS_RECOMMENDED_STAFF_SQL = f"""
select location_name, queue_name, day_of_week, hour, staff_level, optimal_staff,
       optimal_staff - staff_level as difference, staff_level < optimal_staff as understaffed
from ({STAFFING_PLAN_SQL}) where plan_status = 'ok'
"""

QUEUE_DAILY_BASELINES_SQL = f"""
with d as (select * from tickets where status = 'Completed' and location_name is not null and queue_name is not null
           and ticket_date is not null),
h as (select location_name, queue_name, ticket_date, hour, count(*) as n, count(distinct staff) as s from d
      where hour is not null group by all),
r as (select location_name, queue_name, ticket_date, avg(n) as arrival_rate, avg(s) as staff_level from h group by all)
select location_name, queue_name, ticket_date, round_even(round(sum({_WAIT}), 6) / count({_WAIT}) * 10, 0) / 10 as avg_wait,
       case when sum({_SVC}) <> 0 then round_even(60.0 / (round(sum({_SVC}), 6) / count({_SVC})) * 10, 0) / 10 end as service_rate,
       any_value(r.arrival_rate) as arrival_rate, any_value(r.staff_level) as staff_level
from d left join r using (location_name, queue_name, ticket_date) group by location_name, queue_name, ticket_date
"""
