"""Every report keeps its declared output columns and types."""

from __future__ import annotations

import pytest

from queuecast.__main__ import reports

SHAPES = {
    "active_dates": "ticket_date date",
    "agent_efficiency": "staff string, agent_name string, avg_service_mins double, tickets bigint",
    "answer_staffing_requests": (
        "request_id bigint, arrival_rate double, service_rate double, min_staff int, optimal_staff int,"
        " expected_wait_mins double, plan_status string"
    ),
    "approx_distinct_customers_by_week": "week_start date, customers double, visits bigint",
    "approx_median_wait_by_week": "week_start date, n bigint, median_wait double",
    "approx_wait_quantiles_by_cell": (
        "location_name string, queue_name string, day_of_week string, hour int, n bigint, p50 double, p90"
        " double, p99 double"
    ),
    "arrival_rate_daily": (
        "location_name string, queue_name string, day_of_week string, hour int, ticket_date date,"
        " arrivals bigint"
    ),
    "arrival_rate": (
        "location_name string, queue_name string, day_of_week string, hour int, arrival_rate double"
    ),
    "availability_grid": (
        "time_slot string, monday string, tuesday string, wednesday string, thursday string, friday"
        " string, saturday string, sunday string"
    ),
    "completed_tickets": (
        "ticket_id bigint, status string, source string, service_type string, ticket_date date,"
        " customer_id string, created_at timestamp_ntz, wait_started_at string, completed_at"
        " timestamp_ntz, wait_mins double, initial_position int, location_name string, queue_name string,"
        " staff string, meet_method string, day_of_week string, hour int, week string, week_start date,"
        " week_end date, service_started_at timestamp_ntz, service_mins string, total_mins double"
    ),
    "dashboard_cube": (
        "location_name string, queue_name string, week_start date, tickets bigint, completed bigint,"
        " completion_rate double, staff_count bigint, median_wait double, peak_queue int"
    ),
    "demand_forecast": (
        "target_week date, location_name string, queue_name string, day_of_week string, hour int, forecast double,"
        " actual bigint"
    ),
    "queue_daily_baselines": (
        "location_name string, queue_name string, ticket_date date, avg_wait double, service_rate double,"
        " arrival_rate double, staff_level double"
    ),
    "queue_length_timeline": (
        "location_name string, queue_name string, hour_start timestamp_ntz, waiting_at_start bigint,"
        " peak_waiting bigint, mean_waiting double"
    ),
    "return_visits": "service_type string, visits bigint, returned bigint, return_share double",
    "staffing_plan_review": (
        "as_of_week date, location_name string, queue_name string, day_of_week string, hour int,"
        " arrival_rate double, optimal_staff int, expected_wait_mins double, actual_arrivals bigint,"
        " actual_staff bigint, actual_wait double, target_met boolean"
    ),
    "ticket_history_audit": "fault string, failing_rows bigint, share double",
    "visitor_patience": (
        "location_name string, queue_name string, minute bigint, still_waiting bigint, gave_up bigint, patience double"
    ),
    "weekly_staff_schedule": "day_of_week string, hour int, staff string, location_name string, queue_name string",
    "data_period": "latest_week date, first_date date, last_date date",
    "feed_file_audit": (
        "file_name string, exported_at timestamp_ntz, deliveries bigint, lines bigint, accepted bigint,"
        " rejected bigint, tickets bigint, bad_ids bigint"
    ),
    "filter_options": "dimension string, value string",
    "hourly_backlog_all_hours": "hour int, created bigint, completed bigint, backlog bigint",
    "hourly_backlog": "hour int, backlog bigint",
    "hourly_flow_by_location": (
        "location_name string, hour int, staff_count bigint, completed bigint, median_wait double,"
        " created bigint"
    ),
    "hourly_flow": "hour int, staff_count bigint, completed bigint, median_wait double, created bigint",
    "hourly_volume": "hour int, volume bigint, intensity double, is_peak boolean",
    "hourly_wait_stats": "hour int, mean double, median double, count bigint",
    "kpi_completed": "week_start date, value bigint, previous bigint, delta double",
    "kpi_completion_rate": "week_start date, value double, previous double, delta double",
    "kpi_median_wait": "week_start date, value double, previous double, delta double",
    "kpi_peak_queue": "week_start date, value int, previous int, delta double",
    "kpi_scorecard_by_scope": (
        "location_name string, queue_name string, week_start date, previous_week_start date, completed"
        " bigint, completed_prev bigint, completion_rate double, completion_rate_prev double, median_wait"
        " double, median_wait_prev double, peak_queue int, peak_queue_prev int"
    ),
    "latest_weeks": (
        "week_start date, recency int, total bigint, completed bigint, median_wait double, peak_position"
        " int"
    ),
    "location_summary": "location_name string, ticket_count bigint, avg_wait double",
    "min_staff": (
        "location_name string, queue_name string, day_of_week string, hour int, arrival_rate double,"
        " service_rate double, min_staff int"
    ),
    "observed_vs_recommended_staff": (
        "location_name string, queue_name string, day_of_week string, hour int, staff_level double,"
        " optimal_staff int, difference double, understaffed boolean"
    ),
    "position_vs_wait": "ticket_id bigint, initial_position int, wait_mins double, category string",
    "prepare_tickets": (
        "ticket_id bigint, status string, source string, service_type string, ticket_date date,"
        " customer_id string, created_at timestamp_ntz, wait_started_at timestamp_ntz, completed_at"
        " timestamp_ntz, wait_mins double, initial_position int, location_name string, queue_name string,"
        " staff string, meet_method string, day_of_week string, hour int, week string, week_start date,"
        " week_end date, service_started_at timestamp_ntz, service_mins double, total_mins double,"
        " hour_completed int"
    ),
    "queue_metrics_erlang_c": (
        "scenario_id bigint, rho double, p_wait double, wait_mins double, status string"
    ),
    "queue_metrics": "scenario_id bigint, rho double, p_wait double, wait_mins double, status string",
    "read_roster": (
        "staff string, service_types string, queue_name string, start_time string, end_time string,"
        " monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int"
    ),
    "read_tickets": (
        "ticket_id string, status string, source string, service_type string, ticket_date string,"
        " customer_id string, created_at string, wait_started_at string, completed_at string, wait_mins"
        " string, initial_position string, location_name string, queue_name string, staff string,"
        " meet_method string, day_of_week string, hour string, week string, week_start string, week_end"
        " string, service_started_at string, service_mins string, total_mins string"
    ),
    "recent_history": (
        "ticket_id bigint, status string, source string, service_type string, ticket_date date,"
        " customer_id string, created_at timestamp_ntz, wait_started_at string, completed_at"
        " timestamp_ntz, wait_mins double, initial_position int, location_name string, queue_name string,"
        " staff string, meet_method string, day_of_week string, hour int, week string, week_start date,"
        " week_end date, service_started_at timestamp_ntz, service_mins string, total_mins double"
    ),
    "roster_coverage_by_hour": "queue_name string, day_of_week string, hour int, rostered bigint",
    "roster_options": "dimension string, value string",
    "roster_slots": (
        "staff string, service_types string, queue_name string, time_slot string, day_of_week string,"
        " day_num int"
    ),
    "scope_roster": (
        "staff string, service_types string, queue_name string, time_slot string, day_of_week string,"
        " day_num int"
    ),
    "scope_tickets": (
        "ticket_id bigint, status string, source string, service_type string, ticket_date date,"
        " customer_id string, created_at timestamp_ntz, wait_started_at string, completed_at"
        " timestamp_ntz, wait_mins double, initial_position int, location_name string, queue_name string,"
        " staff string, meet_method string, day_of_week string, hour int, week string, week_start date,"
        " week_end date, service_started_at timestamp_ntz, service_mins string, total_mins double"
    ),
    "service_rate_daily": (
        "location_name string, queue_name string, day_of_week string, hour int, ticket_date date,"
        " service_rate double"
    ),
    "service_rate": (
        "location_name string, queue_name string, day_of_week string, hour int, service_rate double"
    ),
    "service_summary": "service_type string, tickets bigint, avg_wait double",
    "slots_by_day": "day_of_week string, day_num int, slots bigint",
    "slots_by_queue": "queue_name string, slots bigint",
    "source_mix": "source string, volume bigint, share double",
    "staff_day_summary_all_dates": (
        "ticket_date date, staff string, total_tickets bigint, first_completed timestamp_ntz,"
        " last_completed timestamp_ntz, h00 bigint, h01 bigint, h02 bigint, h03 bigint, h04 bigint, h05"
        " bigint, h06 bigint, h07 bigint, h08 bigint, h09 bigint, h10 bigint, h11 bigint, h12 bigint, h13"
        " bigint, h14 bigint, h15 bigint, h16 bigint, h17 bigint, h18 bigint, h19 bigint, h20 bigint, h21"
        " bigint, h22 bigint, h23 bigint"
    ),
    "staff_day_summary": (
        "ticket_date date, staff string, total_tickets bigint, first_completed timestamp_ntz,"
        " last_completed timestamp_ntz, h00 bigint, h01 bigint, h02 bigint, h03 bigint, h04 bigint, h05"
        " bigint, h06 bigint, h07 bigint, h08 bigint, h09 bigint, h10 bigint, h11 bigint, h12 bigint, h13"
        " bigint, h14 bigint, h15 bigint, h16 bigint, h17 bigint, h18 bigint, h19 bigint, h20 bigint, h21"
        " bigint, h22 bigint, h23 bigint"
    ),
    "staff_hour_bands": "ticket_date date, staff string, hour int, tickets bigint, band string",
    "staff_level_daily": (
        "location_name string, queue_name string, day_of_week string, hour int, ticket_date date,"
        " staff_count bigint"
    ),
    "staff_level": (
        "location_name string, queue_name string, day_of_week string, hour int, staff_level double"
    ),
    "staff_summary": "staff string, tickets bigint, avg_tickets_per_hour double, avg_service_mins double",
    "staffing_curve": (
        "location_name string, queue_name string, day_of_week string, hour int, staff int, rho double,"
        " p_wait double, wait_mins double, status string, meets_sla boolean"
    ),
    "staffing_gap_vs_roster": (
        "location_name string, queue_name string, day_of_week string, hour int, optimal_staff int,"
        " rostered bigint, gap bigint"
    ),
    "staffing_plan_backtest": (
        "as_of_week date, location_name string, queue_name string, day_of_week string, hour int,"
        " arrival_rate double, service_rate double, min_staff int, optimal_staff int, expected_wait_mins"
        " double, plan_status string"
    ),
    "queue_abandonment": (
        "location_name string, queue_name string, hour int, arrivals bigint, no_shows bigint, cancelled bigint,"
        " abandoned_share double"
    ),
    "service_rate_trend": (
        "location_name string, queue_name string, day_of_week string, hour int, week_start date, service_rate double"
    ),
    "staffing_plan_by_target": (
        "location_name string, queue_name string, day_of_week string, hour int, sla_mins int, min_staff int,"
        " optimal_staff int, expected_wait_mins double, plan_status string"
    ),
    "staffing_plan_erlang_c": (
        "location_name string, queue_name string, day_of_week string, hour int, hour_label string,"
        " avg_wait bigint, service_rate double, arrival_rate double, staff_level double, min_staff int,"
        " optimal_staff int, expected_wait_mins double, plan_status string"
    ),
    "status_mix": "status string, volume bigint, share double, counts_as_done boolean",
    "supply_demand": (
        "day_of_week string, hour int, staff_count bigint, ticket_count bigint, median_wait double,"
        " tickets_per_staff double"
    ),
    "supply_demand_trend_by_location": "location_name string, cells bigint, slope double, intercept double",
    "supply_demand_trend": (
        "day_of_week string, hour int, staff_count bigint, ticket_count bigint, median_wait double,"
        " tickets_per_staff double, slope double, intercept double, trend double"
    ),
    "top_queues": "queue_name string, volume bigint, share double",
    "top_service_types": "service_type string, volume bigint",
    "top_staff": "staff string, tickets bigint",
    "volume_heatmap_by_location": (
        "location_name string, hour int, monday bigint, tuesday bigint, wednesday bigint, thursday"
        " bigint, friday bigint"
    ),
    "volume_heatmap": (
        "hour int, monday bigint, tuesday bigint, wednesday bigint, thursday bigint, friday bigint"
    ),
    "wait_baseline_daily": (
        "location_name string, queue_name string, day_of_week string, hour int, ticket_date date,"
        " avg_wait double"
    ),
    "wait_baseline": "location_name string, queue_name string, day_of_week string, hour int, avg_wait bigint",
    "wait_distribution": (
        "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max"
        " double"
    ),
    "weekday_summary": "day_of_week string, day_num int, avg_wait double, tickets bigint, staff_count bigint",
    "weekly_trend_by_location": (
        "location_name string, week_start date, staff_count bigint, volume bigint, median_wait double"
    ),
    "weekly_trend": "week_start date, staff_count bigint, volume bigint, median_wait double",
}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_report_shape(spark, data_root, name):
    df = reports()[name](spark, f"{data_root}/sf0.001")
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == SHAPES[name]
