"""The nightly refresh: load new export files, merge them into the history, rebuild every report.

Steps, each a Spark job:

1. Stream the feed folder with ``availableNow`` under a checkpoint kept in the
   warehouse, so only files not seen on earlier nights are read.  Accepted
   rows go to the typed table (partitioned by week_start) and to the change
   log; rejected lines to the quarantine table.
2. Merge the change log into the base ticket table (latest export wins) and
   write the result as this run's ticket snapshot.  Writing it cuts the
   lineage: every report below starts from the snapshot's Parquet files.
3. Write each report and the staffing plan under ``runs/<run>/reports``.

Nothing is overwritten: each run writes into a new folder and returns the
staffing plan it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.operators import overview, roster as roster_ops, services, staff, staffing, timing
from queuecast.sources.feed import ingest_ticket_feed
from queuecast.storage import write_table
from queuecast.streaming import feed_stream

TICKET_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_scorecard_by_scope": overview.kpi_scorecard_by_scope,
    "latest_weeks": overview.latest_weeks,
    "weekly_trend_by_location": lambda t: overview.weekly_trend(t, by=["location_name"]),
    "source_mix": overview.source_mix,
    "status_mix": overview.status_mix,
    "top_service_types": overview.top_service_types,
    "top_queues": overview.top_queues,
    "volume_heatmap_by_location": lambda t: timing.volume_heatmap(t, by=["location_name"]),
    "hourly_flow_by_location": lambda t: timing.hourly_flow(t, by=["location_name"]),
    "hourly_backlog_all_hours": timing.hourly_backlog_all_hours,
    "hourly_volume": timing.hourly_volume,
    "weekday_summary": timing.weekday_summary,
    "hourly_wait_stats": timing.hourly_wait_stats,
    "wait_distribution": timing.wait_distribution,
    "agent_efficiency": staff.agent_efficiency,
    "staff_summary": staff.staff_summary,
    "supply_demand_trend": staff.supply_demand_trend,
    "supply_demand_trend_by_location": staff.supply_demand_trend_by_location,
    "staff_day_summary_all_dates": staff.staff_day_summary_all_dates,
    "staff_hour_bands": staff.staff_hour_bands,
    "location_summary": services.location_summary,
    "service_summary": services.service_summary,
}


def load_new_exports(spark: SparkSession, feed_dir: str, warehouse_dir: str, glob: str | None = None) -> feed_stream.StreamFolders:
    """Take the export files not loaded before into the typed table, change log and quarantine."""
    folders = feed_stream.StreamFolders(f"{warehouse_dir}/feed")
    stream = feed_stream.read_feed_stream(spark, feed_dir, glob=glob)
    feed_stream.run_to_sink(ingest_ticket_feed_stream(stream), folders, "tickets_typed", partition_by=["week_start"])
    feed_stream.stream_ticket_changes(spark, feed_stream.read_feed_stream(spark, feed_dir, glob=glob), folders)
    return folders


def ingest_ticket_feed_stream(stream: DataFrame) -> DataFrame:
    """Streaming form of the typed ingest: one row per (file_name, line_no), accepted lines only.

    ``dropDuplicates`` on a stream keeps the seen line keys in checkpointed
    state, so a file delivered again on a later night adds nothing.
    """
    return ingest_ticket_feed(stream)


def nightly_refresh(spark: SparkSession, feed_dir: str, tickets_path: str, warehouse_dir: str,
                    roster_path: str | None = None, feed_glob: str | None = None,
                    sla_mins: float = staffing.DEFAULT_SLA_MINS) -> DataFrame:
    folders = load_new_exports(spark, feed_dir, warehouse_dir, feed_glob)
    run = f"{warehouse_dir}/runs/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    base = spark.read.parquet(tickets_path)
    tickets = write_table(feed_stream.current_tickets(spark, base, folders), f"{run}/tickets")

    for name, report in TICKET_REPORTS.items():
        write_table(report(tickets), f"{run}/reports/{name}")
    plan = write_table(staffing.staffing_plan(tickets, sla_mins=sla_mins), f"{run}/reports/staffing_plan")
    write_table(staffing.observed_vs_recommended_staff(plan), f"{run}/reports/observed_vs_recommended_staff")
    if roster_path:
        slots = write_table(roster_ops.roster_slots(spark.read.parquet(roster_path)), f"{run}/roster_slots")
        coverage = write_table(roster_ops.roster_coverage_by_hour(slots), f"{run}/reports/roster_coverage_by_hour")
        write_table(roster_ops.availability_grid(slots), f"{run}/reports/availability_grid")
        write_table(staffing.staffing_gap_vs_roster(plan, coverage), f"{run}/reports/staffing_gap_vs_roster")
    return plan.withColumn("run", F.lit(run))
