"""Exports without an expected column: a missing measure gives NULL, a missing key an error that names it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from queuecast.operators import approx, audit, cube, forecast, overview, scope, services, staff, staffing, timing, waiting
from queuecast.schema import TICKET_COLUMNS
from tests.compare import same_rows, spark_rows
from tests.fixtures import tickets_small

CELL = ["location_name", "queue_name"]

# Each analysis with the columns it cannot do without and, per measure, the results that need it.
ANALYSES = {
    overview.latest_weeks: ([], {"wait_mins": ["median_wait"], "initial_position": ["peak_position"]}),
    overview.weekly_trend: (["week_start"], {"staff": ["staff_count"], "wait_mins": ["median_wait"]}),
    overview.source_mix: (["source"], {}),
    overview.status_mix: (["status"], {}),
    overview.top_service_types: (["service_type"], {}),
    overview.top_queues: (["queue_name"], {}),
    timing.hourly_flow: ([], {"staff": ["staff_count"], "wait_mins": ["median_wait"], "completed_at": ["completed"]}),
    timing.hourly_backlog_all_hours: ([], {"completed_at": ["completed", "backlog"]}),
    timing.weekday_summary: ([], {"staff": ["staff_count"], "wait_mins": ["avg_wait"], "ticket_id": ["tickets"]}),
    timing.hourly_wait_stats: ([], {"wait_mins": ["mean", "median", "count"]}),
    timing.wait_distribution: ([], {"wait_mins": ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]}),
    staff.agent_efficiency: (["staff"], {"service_mins": ["avg_service_mins"], "ticket_id": ["tickets"]}),
    staff.staff_summary: (["staff"], {"service_mins": ["avg_service_mins"], "ticket_id": ["tickets"]}),
    staff.top_staff: (["staff"], {"ticket_id": ["tickets"]}),
    staff.supply_demand: (["staff"], {"wait_mins": ["median_wait"]}),
    staff.active_dates: (["ticket_date"], {}),
    staff.staff_day_summary_all_dates: (["ticket_date", "staff"], {"ticket_id": ["total_tickets"], "completed_at": ["first_completed", "h11"]}),
    staff.staff_hour_bands: (["ticket_date", "staff", "completed_at"], {}),
    services.location_summary: (["location_name"], {"ticket_id": ["ticket_count"], "wait_mins": ["avg_wait"]}),
    services.position_vs_wait: (["initial_position", "wait_mins", "service_type"], {"ticket_id": ["ticket_id"]}),
    services.service_summary: (["service_type"], {"ticket_id": ["tickets"], "wait_mins": ["avg_wait"]}),
    services.queue_abandonment: ([*CELL, "status"], {}),
    scope.filter_options: ([*CELL, "week_start"], {}),
    scope.data_period: ([], {"week_start": ["latest_week"], "created_at": ["first_date", "last_date"]}),
    staffing.staffing_plan: ([*CELL, "week_start"], {
        "wait_mins": ["avg_wait"], "service_mins": ["service_rate", "optimal_staff"], "ticket_date": ["arrival_rate", "optimal_staff"],
        "staff": ["staff_level"]}),
    staffing.recent_history: ([*CELL, "week_start"], {}),
    staffing.service_rate_trend: ([*CELL, "week_start"], {"service_mins": ["service_rate"]}),
    staffing.staffing_plan_backtest: ([*CELL, "week_start"], {"service_mins": ["service_rate"]}),
    staffing.queue_daily_baselines: ([*CELL, "ticket_date"], {"wait_mins": ["avg_wait"], "staff": ["staff_level"]}),
    approx.approx_distinct_customers_by_week: (["week_start"], {"customer_id": ["customers"]}),
    cube.dashboard_cube: ([*CELL, "week_start"], {"staff": ["staff_count"], "wait_mins": ["median_wait"], "initial_position": ["peak_queue"]}),
    forecast.demand_forecast: ([*CELL, "week_start"], {}),
    waiting.queue_length_timeline: ([*CELL, "created_at", "service_started_at"], {}),
    waiting.visitor_patience: ([*CELL, "wait_mins", "status"], {}),
    waiting.return_visits: (["customer_id", "service_type", "created_at"], {}),
}


@pytest.fixture(scope="module")
def t(spark):
    return tickets_small(spark).cache()


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_missing_column(t, analysis):
    keys, measures = ANALYSES[analysis]
    whole = analysis(t)
    for column in keys:
        with pytest.raises(ValueError, match=column):
            analysis(t.drop(column))
    for column, results in measures.items():
        rows = analysis(t.drop(column))
        assert rows.columns == whole.columns
        found = rows.collect()
        assert found and all(row[result] is None for row in found for result in results), column


def test_absent_hour_and_weekday_come_from_the_creation_time(t):
    for analysis in (staff.supply_demand, timing.volume_heatmap, staffing.staffing_plan):
        ok, why = same_rows(spark_rows(analysis(t.drop("hour", "day_of_week")))[1], spark_rows(analysis(t))[1])
        assert ok, why
        with pytest.raises(ValueError, match="hour"):
            analysis(t.drop("hour", "created_at"))


def test_without_a_status_every_ticket_counts_as_served(t):
    served = t.withColumn("status", F.lit("Completed"))
    for analysis in (overview.weekly_trend, staff.top_staff, staffing.service_rate_trend):
        ok, why = same_rows(spark_rows(analysis(t.drop("status")))[1], spark_rows(analysis(served))[1])
        assert ok, why


def test_faults_in_absent_columns_are_unknown(t):
    found = {row.fault: row.failing_rows for row in audit.ticket_history_audit(t.drop("wait_mins", "week_start")).collect()}
    assert found["bad_wait"] is None and found["missing_week"] is None and found["missing_ticket_id"] == 0


def test_unused_columns_change_nothing(t):
    assert overview.source_mix(t.select("source")).count() == overview.source_mix(t).count()
    assert recent_columns(t) == [c for c in TICKET_COLUMNS if c != "meet_method"]


def recent_columns(t):
    return staffing.recent_history(t.drop("meet_method")).columns
