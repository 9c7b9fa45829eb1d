"""Ready-to-run reports: each function takes a session and a data directory and returns a DataFrame.

The data directory holds the stored tables (``tickets``, ``ticket_feed``,
``roster``, ``queue_scenarios``, ``staffing_requests``) as ``<name>.parquet``.
Jobs that must leave a table behind (the staffing plan, the ingested feed,
its quarantine, the long roster, the merged history) write it to a new folder
under the session's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast import storage
from queuecast.operators import (
    approx, audit, cube, forecast, overview, roster, schedule, scope, services, staff, staffing, timing, waiting,
)
from queuecast.plans import history
from queuecast.sources import feed as feed_source
from queuecast.sources import tables
from queuecast.sources.roster import read_roster
from queuecast.sources.tickets import prepare_tickets, read_tickets

# Filter choices of the standard scoped reports (the dashboard's default scope
# and the availability page's default service selection).
DASHBOARD_LOCATION = "Virtual Services"
DASHBOARD_QUEUE = "Advising"
ROSTER_SERVICES = ("Academic Advising", "FAFSA Help")


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tickets(spark, data_dir)


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.roster_slots(tables.roster(spark, data_dir))


# Ingest and scope -----------------------------------------------------------

def read_tickets_report(spark, data_dir):
    """Exported ticket rows, 23 columns as text, missing-value tokens as NULL."""
    return read_tickets(spark, tables.table_path(data_dir, "ticket_feed"), fmt="parquet")


def prepare_tickets_report(spark, data_dir):
    """Exported rows typed; rows with a bad creation time or date dropped; completion hour added."""
    return prepare_tickets(read_tickets_report(spark, data_dir))


def scope_tickets_report(spark, data_dir):
    """Tickets of one location and queue, every week and status."""
    return scope.scope_tickets(_t(spark, data_dir), DASHBOARD_LOCATION, DASHBOARD_QUEUE)


def completed_tickets_report(spark, data_dir):
    """Served tickets (status exactly 'Completed')."""
    return scope.completed_tickets(_t(spark, data_dir))


def filter_options_report(spark, data_dir):
    """Cascading filter choices: locations, the location's queues, and their weeks."""
    return scope.filter_options(_t(spark, data_dir), DASHBOARD_LOCATION, DASHBOARD_QUEUE)


def data_period_report(spark, data_dir):
    """Latest week and first and last creation dates."""
    return scope.data_period(_t(spark, data_dir))


# Overview -------------------------------------------------------------------

def latest_weeks_report(spark, data_dir):
    """Totals of the latest and previous week present: rows, served, median wait, peak position."""
    return overview.latest_weeks(_t(spark, data_dir))


def kpi_completed_report(spark, data_dir):
    """Served tickets in the latest week, the previous week and the percent change."""
    return overview.kpi_completed(_t(spark, data_dir))


def kpi_completion_rate_report(spark, data_dir):
    """Share served in the latest week and the change in percentage points."""
    return overview.kpi_completion_rate(_t(spark, data_dir))


def kpi_median_wait_report(spark, data_dir):
    """Median wait of served tickets in the latest week and the change in minutes."""
    return overview.kpi_median_wait(_t(spark, data_dir))


def kpi_peak_queue_report(spark, data_dir):
    """Longest queue on arrival in the latest week and the percent change."""
    return overview.kpi_peak_queue(_t(spark, data_dir))


def kpi_scorecard_by_scope_report(spark, data_dir):
    """Latest and previous week KPIs for every location and queue."""
    return overview.kpi_scorecard_by_scope(_t(spark, data_dir))


def weekly_trend_report(spark, data_dir):
    """Per week: distinct staff, served volume and median wait."""
    return overview.weekly_trend(_t(spark, data_dir))


def weekly_trend_by_location_report(spark, data_dir):
    """The weekly trend for every location."""
    return overview.weekly_trend(_t(spark, data_dir), by=["location_name"])


def source_mix_report(spark, data_dir):
    """Rows per arrival channel with shares."""
    return overview.source_mix(_t(spark, data_dir))


def status_mix_report(spark, data_dir):
    """Rows per exact status text with shares, and whether it counts as served."""
    return overview.status_mix(_t(spark, data_dir))


def dashboard_cube_report(spark, data_dir):
    """Headline figures for every choice of the location, queue and week filters."""
    return cube.dashboard_cube(_t(spark, data_dir))


def top_service_types_report(spark, data_dir):
    """The ten most requested service types."""
    return overview.top_service_types(_t(spark, data_dir))


def top_queues_report(spark, data_dir):
    """The ten busiest queues with their shares among them."""
    return overview.top_queues(_t(spark, data_dir))


# Time -----------------------------------------------------------------------

def volume_heatmap_report(spark, data_dir):
    """Rows per hour and weekday, Monday to Friday."""
    return timing.volume_heatmap(_t(spark, data_dir))


def volume_heatmap_by_location_report(spark, data_dir):
    """The weekday-hour heatmap for every location."""
    return timing.volume_heatmap(_t(spark, data_dir), by=["location_name"])


def hourly_flow_report(spark, data_dir):
    """Per hour: staff, completions, median wait and arrivals, as the time page shows them."""
    return timing.hourly_flow(_t(spark, data_dir))


def hourly_flow_by_location_report(spark, data_dir):
    """The hourly flow for every location."""
    return timing.hourly_flow(_t(spark, data_dir), by=["location_name"])


def hourly_backlog_report(spark, data_dir):
    """Per hour: arrivals minus completions as the time page computes them."""
    return timing.hourly_backlog(_t(spark, data_dir))


def hourly_backlog_all_hours_report(spark, data_dir):
    """Per hour: arrivals, completions at every completion hour, and the difference."""
    return timing.hourly_backlog_all_hours(_t(spark, data_dir))


def hourly_volume_report(spark, data_dir):
    """Rows per hour scaled to an intensity, busiest three hours flagged."""
    return timing.hourly_volume(_t(spark, data_dir))


def queue_length_timeline_report(spark, data_dir):
    """Per queue and clock hour: visitors waiting at its start, at its peak and on average."""
    return waiting.queue_length_timeline(_t(spark, data_dir))


def visitor_patience_report(spark, data_dir):
    """Per queue and minute: the share of visitors who would still be in line if nobody were served."""
    return waiting.visitor_patience(_t(spark, data_dir))


def weekday_summary_report(spark, data_dir):
    """Per weekday: mean wait, tickets and distinct staff."""
    return timing.weekday_summary(_t(spark, data_dir))


def hourly_wait_stats_report(spark, data_dir):
    """Per creation hour: mean, median and count of served waits."""
    return timing.hourly_wait_stats(_t(spark, data_dir))


def wait_distribution_report(spark, data_dir):
    """Count, mean, deviation, extremes and quartiles of served waits."""
    return timing.wait_distribution(_t(spark, data_dir))


# Staff ----------------------------------------------------------------------

def agent_efficiency_report(spark, data_dir):
    """Per staff member: display name, mean service minutes and tickets."""
    return staff.agent_efficiency(_t(spark, data_dir))


def staff_summary_report(spark, data_dir):
    """Per staff member: tickets, tickets per active hour and mean service minutes."""
    return staff.staff_summary(_t(spark, data_dir))


def top_staff_report(spark, data_dir):
    """The fifteen staff members with the most served tickets."""
    return staff.top_staff(_t(spark, data_dir))


def supply_demand_report(spark, data_dir):
    """Per weekday and hour: staff, served tickets, median wait and tickets per staff."""
    return staff.supply_demand(_t(spark, data_dir))


def supply_demand_trend_report(spark, data_dir):
    """Supply against demand with the fitted line of tickets on staff."""
    return staff.supply_demand_trend(_t(spark, data_dir))


def supply_demand_trend_by_location_report(spark, data_dir):
    """Per location: cells and the line of tickets on staff."""
    return staff.supply_demand_trend_by_location(_t(spark, data_dir))


def active_dates_report(spark, data_dir):
    """Dates with served tickets."""
    return staff.active_dates(_t(spark, data_dir))


def staff_day_summary_report(spark, data_dir):
    """For the earliest date: per staff member, tickets, first and last completion, per-hour completions."""
    return staff.staff_day_summary(_t(spark, data_dir))


def staff_day_summary_all_dates_report(spark, data_dir):
    """Per staff member and date: tickets, first and last completion, per-hour completions."""
    return staff.staff_day_summary_all_dates(_t(spark, data_dir))


def staff_hour_bands_report(spark, data_dir):
    """Per date, staff member and active hour: completions and a workload band."""
    return staff.staff_hour_bands(_t(spark, data_dir))


# Services -------------------------------------------------------------------

def location_summary_report(spark, data_dir):
    """Per location: tickets and mean wait."""
    return services.location_summary(_t(spark, data_dir))


def position_vs_wait_report(spark, data_dir):
    """Row-level queue position against wait, with the service type."""
    return services.position_vs_wait(_t(spark, data_dir), by="service_type")


def service_summary_report(spark, data_dir):
    """The twenty service types with the most tickets and their mean wait."""
    return services.service_summary(_t(spark, data_dir))


def return_visits_report(spark, data_dir):
    """Per service type: how many served visits the same customer followed by another within a week."""
    return waiting.return_visits(_t(spark, data_dir))


def queue_abandonment_report(spark, data_dir):
    """Per location, queue and hour: the share of arrivals that end as No Show or Cancelled."""
    return services.queue_abandonment(_t(spark, data_dir))


# Staffing -------------------------------------------------------------------

def recent_history_report(spark, data_dir):
    """Served tickets of the four latest weeks of each location, queue and weekday."""
    return staffing.recent_history(_t(spark, data_dir))


def wait_baseline_report(spark, data_dir):
    """Per staffing cell: mean wait in whole minutes."""
    return staffing.wait_baseline(_t(spark, data_dir))


def service_rate_report(spark, data_dir):
    """Per staffing cell: tickets one staff member serves per hour."""
    return staffing.service_rate(_t(spark, data_dir))


def arrival_rate_report(spark, data_dir):
    """Per staffing cell: mean served arrivals per hour."""
    return staffing.arrival_rate(_t(spark, data_dir))


def staff_level_report(spark, data_dir):
    """Per staffing cell: mean distinct staff who served."""
    return staffing.staff_level(_t(spark, data_dir))


def wait_baseline_daily_report(spark, data_dir):
    """Per staffing cell and date: mean wait to one decimal."""
    return staffing.wait_baseline_daily(_t(spark, data_dir))


def service_rate_daily_report(spark, data_dir):
    """Per staffing cell and date: the service rate."""
    return staffing.service_rate_daily(_t(spark, data_dir))


def arrival_rate_daily_report(spark, data_dir):
    """Per staffing cell and date: served arrivals."""
    return staffing.arrival_rate_daily(_t(spark, data_dir))


def staff_level_daily_report(spark, data_dir):
    """Per staffing cell and date: distinct staff."""
    return staffing.staff_level_daily(_t(spark, data_dir))


def queue_metrics_report(spark, data_dir):
    """Load, waiting probability, expected wait and stability per scenario (default formula)."""
    return staffing.queue_metrics(tables.queue_scenarios(spark, data_dir), model="bound")


def queue_metrics_erlang_c_report(spark, data_dir):
    """The same with the textbook Erlang C formula."""
    return staffing.queue_metrics(tables.queue_scenarios(spark, data_dir), model="erlang_c")


def min_staff_report(spark, data_dir):
    """Per staffing cell: rates and the least staff with capacity for the arrivals."""
    return staffing.min_staff(_t(spark, data_dir))


def staffing_curve_report(spark, data_dir):
    """Per staffing cell: expected wait per staff count up to the first meeting 15 minutes."""
    return staffing.staffing_curve(_t(spark, data_dir))


def staffing_plan_report(spark, data_dir):
    """The all-cells plan, written as a table and read back."""
    plan = staffing.staffing_plan(_t(spark, data_dir))
    return storage.write_table(plan, storage.new_run_dir(spark, "staffing_plan"))


def staffing_plan_erlang_c_report(spark, data_dir):
    """The staffing plan with the textbook Erlang C formula."""
    return staffing.staffing_plan(_t(spark, data_dir), model="erlang_c")


def staffing_plan_by_target_report(spark, data_dir):
    """The staffing plan for waits of at most 5, 10, 15 and 30 minutes."""
    return staffing.staffing_plan_by_target(_t(spark, data_dir))


def service_rate_trend_report(spark, data_dir):
    """Per staffing cell and week: the service rate over the whole history."""
    return staffing.service_rate_trend(_t(spark, data_dir))


def answer_staffing_requests_report(spark, data_dir):
    """Each planning-form request answered with its cell's plan."""
    return staffing.answer_staffing_requests(tables.staffing_requests(spark, data_dir), _t(spark, data_dir))


def staffing_plan_backtest_report(spark, data_dir):
    """The staffing plan as it stood at the end of every week."""
    return staffing.staffing_plan_backtest(_t(spark, data_dir))


def staffing_plan_review_report(spark, data_dir):
    """Each week's staffing plan beside what the following week brought."""
    return staffing.staffing_plan_review(_t(spark, data_dir))


def queue_daily_baselines_report(spark, data_dir):
    """Per queue and date: mean wait, service rate, arrivals and staff per hour."""
    return staffing.queue_daily_baselines(_t(spark, data_dir))


def demand_forecast_report(spark, data_dir):
    """Served arrivals forecast per staffing cell, for the latest week and the one to come."""
    return forecast.demand_forecast(_t(spark, data_dir))


def predict_wait_at_arrival_report(spark, data_dir):
    """Per visitor of the latest week: the wait predicted from earlier weeks on arrival, beside the recorded one."""
    return forecast.predict_wait_at_arrival(_t(spark, data_dir))


def weekly_staff_schedule_report(spark, data_dir):
    """Rostered staff assigned to the places of the staffing plan, as many as can be filled."""
    plan = staffing_plan_report(spark, data_dir)
    return schedule.weekly_staff_schedule(_t(spark, data_dir), plan, _slots(spark, data_dir))


def observed_vs_recommended_staff_report(spark, data_dir):
    """Planned cells: observed staff level against the recommendation."""
    return staffing.observed_vs_recommended_staff(staffing.staffing_plan(_t(spark, data_dir)))


def staffing_gap_vs_roster_report(spark, data_dir):
    """Planned cells: recommended staff against rostered staff."""
    plan = staffing.staffing_plan(_t(spark, data_dir))
    return staffing.staffing_gap_vs_roster(plan, roster.roster_coverage_by_hour(_slots(spark, data_dir)))


# Approximate statistics -----------------------------------------------------

def approx_wait_quantiles_by_cell_report(spark, data_dir):
    """Per staffing cell: approximate 50th, 90th and 99th percentile waits."""
    return approx.approx_wait_quantiles_by_cell(_t(spark, data_dir))


def approx_distinct_customers_by_week_report(spark, data_dir):
    """Per week: estimated distinct customers and exact visits."""
    return approx.approx_distinct_customers_by_week(_t(spark, data_dir))


def approx_median_wait_by_week_report(spark, data_dir):
    """Per week: approximate median served wait."""
    return approx.approx_median_wait_by_week(_t(spark, data_dir))


# Roster ---------------------------------------------------------------------

def read_roster_report(spark, data_dir):
    """Wide roster rows read with the declared schema."""
    return read_roster(spark, tables.table_path(data_dir, "roster"), fmt="parquet")


def roster_slots_report(spark, data_dir):
    """One row per roster slot and available weekday."""
    return _slots(spark, data_dir)


def ingest_roster_report(spark, data_dir):
    """The long roster, written as a table and read back."""
    slots = roster.roster_slots(read_roster_report(spark, data_dir))
    return storage.write_table(slots, storage.new_run_dir(spark, "roster_slots"))


def roster_options_report(spark, data_dir):
    """Staff and service choices of the availability filters."""
    return roster.roster_options(_slots(spark, data_dir))


def scope_roster_report(spark, data_dir):
    """Slots of chosen services (Academic Advising, FAFSA Help)."""
    return roster.scope_roster(_slots(spark, data_dir), services=ROSTER_SERVICES)


def availability_grid_report(spark, data_dir):
    """Per time slot and weekday, the names available."""
    return roster.availability_grid(_slots(spark, data_dir))


def slots_by_queue_report(spark, data_dir):
    """Available slots per queue."""
    return roster.slots_by_queue(_slots(spark, data_dir))


def slots_by_day_report(spark, data_dir):
    """Available slots per weekday, seven rows."""
    return roster.slots_by_day(_slots(spark, data_dir))


def roster_coverage_by_hour_report(spark, data_dir):
    """Per queue, weekday and hour: distinct staff rostered for the whole hour."""
    return roster.roster_coverage_by_hour(_slots(spark, data_dir))


# Feed -----------------------------------------------------------------------

def _feed(spark, data_dir):
    return tables.ticket_feed(spark, data_dir)


def quarantine_ticket_feed_report(spark, data_dir):
    """Rejected feed lines with their reason, written as the quarantine table and read back."""
    rejected = feed_source.quarantine_ticket_feed(_feed(spark, data_dir))
    return storage.write_table(rejected, storage.new_run_dir(spark, "ticket_feed_quarantine"))


def feed_file_audit_report(spark, data_dir):
    """Per export file: deliveries, lines, accepted, rejected, tickets and bad ids."""
    return feed_source.feed_file_audit(_feed(spark, data_dir))


def ticket_history_audit_report(spark, data_dir):
    """History rows that reports would miscount or leave out, by kind of fault."""
    return audit.ticket_history_audit(_t(spark, data_dir))


def upsert_ticket_history_report(spark, data_dir):
    """The merged history, written as a new table snapshot and read back."""
    merged = history.upsert_ticket_history(_t(spark, data_dir), _feed(spark, data_dir))
    return storage.write_table(merged, storage.new_run_dir(spark, "tickets_merged"))


def nightly_history_merge_report(spark, data_dir, job_dir=None):
    """Per night and week: history rows that the night's exports removed and added.  The merged history
    is left in ``job_dir``, where a later call goes on with the nights since; without one a new folder is taken."""
    from queuecast.plans.nightly_merge import merge_new_nights
    return merge_new_nights(_t(spark, data_dir), _feed(spark, data_dir), job_dir or storage.new_run_dir(spark, "ticket_history"))


def ingest_ticket_feed_report(spark, data_dir, job_dir=None):
    """Accepted feed lines, typed, loaded file by file (each once, restart-safe) into a table
    partitioned by week_start, with rejected lines in a quarantine table; returns the typed table.
    A later call with the same ``job_dir`` loads new files only; without one a new folder is taken."""
    from queuecast.plans.ingest import ingest_feed_files
    return ingest_feed_files(spark, tables.table_path(data_dir, "ticket_feed"), job_dir or storage.new_run_dir(spark, "ticket_feed_ingest"))


# Streaming ------------------------------------------------------------------
# Each run replays the feed table of the data directory as a stream into new
# sink and checkpoint folders, then returns the resulting table.

def _feed_stream(spark, data_dir):
    from queuecast.streaming.feed_stream import read_feed_stream
    return read_feed_stream(spark, tables.table_path(data_dir, "ticket_feed"))


def _folders(spark, name):
    from queuecast.streaming.feed_stream import StreamFolders
    return StreamFolders(storage.new_run_dir(spark, name))


def stream_feed_dedup_report(spark, data_dir):
    """Streaming landing of each export line exactly once."""
    from queuecast.streaming import feed_stream
    return feed_stream.land_feed(spark, _feed_stream(spark, data_dir), _folders(spark, "feed_landing"))


def stream_ticket_upsert_report(spark, data_dir):
    """Streaming upsert of accepted export rows into the ticket table."""
    from queuecast.streaming import feed_stream
    folders = _folders(spark, "ticket_upsert")
    feed_stream.stream_ticket_changes(spark, _feed_stream(spark, data_dir), folders)
    return feed_stream.current_tickets(spark, _t(spark, data_dir), folders)


def stream_open_tickets_report(spark, data_dir):
    """Streaming count of waiting and serving tickets per location and queue."""
    from queuecast.streaming import feed_stream
    folders = _folders(spark, "current_rows")
    feed_stream.track_current_rows(spark, _feed_stream(spark, data_dir), folders)
    return feed_stream.open_tickets(spark, folders)


def stream_weekly_completed_report(spark, data_dir):
    """Streaming count of tickets and served tickets per week, revised on corrections."""
    from queuecast.streaming import feed_stream
    folders = _folders(spark, "current_rows")
    feed_stream.track_current_rows(spark, _feed_stream(spark, data_dir), folders)
    return feed_stream.weekly_completed(spark, folders)


def stream_hourly_arrivals_report(spark, data_dir):
    """Streaming distinct arrivals per location, queue and hour, closed after a day."""
    from queuecast.streaming import feed_stream
    folders = _folders(spark, "hourly_arrivals")
    feed_stream.stream_hourly_arrivals(_feed_stream(spark, data_dir), folders)
    return feed_stream.logged_arrivals(spark, folders)


def nightly_refresh_report(spark, data_dir, job_dir=None):
    """One nightly run over the data directory's feed, tickets and roster; returns the staffing plan.
    A later call with the same ``job_dir`` loads new export files only; without one a new folder is taken."""
    from queuecast.plans.refresh import nightly_refresh
    return nightly_refresh(spark, tables.table_path(data_dir, "ticket_feed"), tables.table_path(data_dir, "tickets"),
                           job_dir or storage.new_run_dir(spark, "warehouse"),
                           roster_path=tables.table_path(data_dir, "roster"))
