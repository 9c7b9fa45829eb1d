"""Pairs of (report function, reference DuckDB SQL) checked against each other."""

from __future__ import annotations

from queuecast import jobs
from queuecast.operators import audit, cube, overview, roster, scope, services, staff, staffing, timing, waiting

CASES = {
    "filter_options": (jobs.filter_options_report, scope.FILTER_OPTIONS_SQL),
    "scope_tickets": (jobs.scope_tickets_report, scope.SCOPE_TICKETS_SQL),
    "completed_tickets": (jobs.completed_tickets_report, scope.COMPLETED_TICKETS_SQL),
    "data_period": (jobs.data_period_report, scope.DATA_PERIOD_SQL),
    "latest_weeks": (jobs.latest_weeks_report, overview.LATEST_WEEKS_SQL),
    "kpi_completed": (jobs.kpi_completed_report, overview.KPI_COMPLETED_SQL),
    "kpi_completion_rate": (jobs.kpi_completion_rate_report, overview.KPI_COMPLETION_RATE_SQL),
    "kpi_median_wait": (jobs.kpi_median_wait_report, overview.KPI_MEDIAN_WAIT_SQL),
    "kpi_peak_queue": (jobs.kpi_peak_queue_report, overview.KPI_PEAK_QUEUE_SQL),
    "kpi_scorecard_by_scope": (jobs.kpi_scorecard_by_scope_report, overview.KPI_SCORECARD_BY_SCOPE_SQL),
    "weekly_trend": (jobs.weekly_trend_report, overview.WEEKLY_TREND_SQL),
    "weekly_trend_by_location": (jobs.weekly_trend_by_location_report, overview.WEEKLY_TREND_BY_LOCATION_SQL),
    "source_mix": (jobs.source_mix_report, overview.SOURCE_MIX_SQL),
    "status_mix": (jobs.status_mix_report, overview.STATUS_MIX_SQL),
    "top_service_types": (jobs.top_service_types_report, overview.TOP_SERVICE_TYPES_SQL),
    "top_queues": (jobs.top_queues_report, overview.TOP_QUEUES_SQL),
    "volume_heatmap": (jobs.volume_heatmap_report, timing.VOLUME_HEATMAP_SQL),
    "volume_heatmap_by_location": (jobs.volume_heatmap_by_location_report, timing.VOLUME_HEATMAP_BY_LOCATION_SQL),
    "hourly_flow": (jobs.hourly_flow_report, timing.HOURLY_FLOW_SQL),
    "hourly_flow_by_location": (jobs.hourly_flow_by_location_report, timing.HOURLY_FLOW_BY_LOCATION_SQL),
    "hourly_backlog": (jobs.hourly_backlog_report, timing.HOURLY_BACKLOG_SQL),
    "hourly_backlog_all_hours": (jobs.hourly_backlog_all_hours_report, timing.HOURLY_BACKLOG_ALL_HOURS_SQL),
    "hourly_volume": (jobs.hourly_volume_report, timing.HOURLY_VOLUME_SQL),
    "weekday_summary": (jobs.weekday_summary_report, timing.WEEKDAY_SUMMARY_SQL),
    "hourly_wait_stats": (jobs.hourly_wait_stats_report, timing.HOURLY_WAIT_STATS_SQL),
    "wait_distribution": (jobs.wait_distribution_report, timing.WAIT_DISTRIBUTION_SQL),
    "agent_efficiency": (jobs.agent_efficiency_report, staff.AGENT_EFFICIENCY_SQL),
    "staff_summary": (jobs.staff_summary_report, staff.STAFF_SUMMARY_SQL),
    "top_staff": (jobs.top_staff_report, staff.TOP_STAFF_SQL),
    "supply_demand": (jobs.supply_demand_report, staff.SUPPLY_DEMAND_SQL),
    "supply_demand_trend": (jobs.supply_demand_trend_report, staff.SUPPLY_DEMAND_TREND_SQL),
    "supply_demand_trend_by_location": (jobs.supply_demand_trend_by_location_report,
                                        staff.SUPPLY_DEMAND_TREND_BY_LOCATION_SQL),
    "active_dates": (jobs.active_dates_report, staff.ACTIVE_DATES_SQL),
    "staff_day_summary": (jobs.staff_day_summary_report, staff.STAFF_DAY_SUMMARY_SQL),
    "staff_day_summary_all_dates": (jobs.staff_day_summary_all_dates_report, staff.STAFF_DAY_SUMMARY_ALL_DATES_SQL),
    "staff_hour_bands": (jobs.staff_hour_bands_report, staff.STAFF_HOUR_BANDS_SQL),
    "location_summary": (jobs.location_summary_report, services.LOCATION_SUMMARY_SQL),
    "position_vs_wait": (jobs.position_vs_wait_report, services.POSITION_VS_WAIT_SQL),
    "service_summary": (jobs.service_summary_report, services.SERVICE_SUMMARY_SQL),
    "queue_abandonment": (jobs.queue_abandonment_report, services.QUEUE_ABANDONMENT_SQL),
    "queue_length_timeline": (jobs.queue_length_timeline_report, waiting.QUEUE_LENGTH_TIMELINE_SQL),
    "visitor_patience": (jobs.visitor_patience_report, waiting.VISITOR_PATIENCE_SQL),
    "return_visits": (jobs.return_visits_report, waiting.RETURN_VISITS_SQL),
    "dashboard_cube": (jobs.dashboard_cube_report, cube.DASHBOARD_CUBE_SQL),
    "ticket_history_audit": (jobs.ticket_history_audit_report, audit.TICKET_HISTORY_AUDIT_SQL),
    "queue_daily_baselines": (jobs.queue_daily_baselines_report, staffing.QUEUE_DAILY_BASELINES_SQL),
    "recent_history": (jobs.recent_history_report, staffing.RECENT_HISTORY_SQL),
    "wait_baseline": (jobs.wait_baseline_report, staffing.WAIT_BASELINE_SQL),
    "service_rate": (jobs.service_rate_report, staffing.SERVICE_RATE_SQL),
    "arrival_rate": (jobs.arrival_rate_report, staffing.ARRIVAL_RATE_SQL),
    "staff_level": (jobs.staff_level_report, staffing.STAFF_LEVEL_SQL),
    "wait_baseline_daily": (jobs.wait_baseline_daily_report, staffing.WAIT_BASELINE_DAILY_SQL),
    "service_rate_daily": (jobs.service_rate_daily_report, staffing.SERVICE_RATE_DAILY_SQL),
    "arrival_rate_daily": (jobs.arrival_rate_daily_report, staffing.ARRIVAL_RATE_DAILY_SQL),
    "staff_level_daily": (jobs.staff_level_daily_report, staffing.STAFF_LEVEL_DAILY_SQL),
    "queue_metrics": (jobs.queue_metrics_report, staffing.QUEUE_METRICS_SQL),
    "queue_metrics_erlang_c": (jobs.queue_metrics_erlang_c_report, staffing.QUEUE_METRICS_ERLANG_C_SQL),
    "min_staff": (jobs.min_staff_report, staffing.MIN_STAFF_SQL),
    "staffing_curve": (jobs.staffing_curve_report, staffing.STAFFING_CURVE_SQL),
    "staffing_plan": (jobs.staffing_plan_report, staffing.STAFFING_PLAN_SQL),
    "staffing_plan_erlang_c": (jobs.staffing_plan_erlang_c_report, staffing.STAFFING_PLAN_ERLANG_C_SQL),
    "staffing_plan_by_target": (jobs.staffing_plan_by_target_report, staffing.STAFFING_PLAN_BY_TARGET_SQL),
    "service_rate_trend": (jobs.service_rate_trend_report, staffing.SERVICE_RATE_TREND_SQL),
    "observed_vs_recommended_staff": (jobs.observed_vs_recommended_staff_report,
                                      staffing.OBSERVED_VS_RECOMMENDED_STAFF_SQL),
    "roster_slots": (jobs.roster_slots_report, roster.ROSTER_SLOTS_SQL),
    "roster_options": (jobs.roster_options_report, roster.ROSTER_OPTIONS_SQL),
    "scope_roster": (jobs.scope_roster_report, roster.SCOPE_ROSTER_SQL),
    "availability_grid": (jobs.availability_grid_report, roster.AVAILABILITY_GRID_SQL),
    "slots_by_queue": (jobs.slots_by_queue_report, roster.SLOTS_BY_QUEUE_SQL),
    "slots_by_day": (jobs.slots_by_day_report, roster.SLOTS_BY_DAY_SQL),
    "roster_coverage_by_hour": (jobs.roster_coverage_by_hour_report, roster.ROSTER_COVERAGE_BY_HOUR_SQL),
}
