"""Reports follow data that arrives while a session is open, and tables stored as folders of part files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from queuecast import jobs
from queuecast.sources import tables
from tests.compare import same_rows, spark_rows


@pytest.mark.parametrize("name", ["recent_history", "staffing_plan", "wait_baseline_daily", "kpi_scorecard_by_scope"])
def test_newer_weeks_are_used_in_the_same_session(spark, data_root, scratch, name):
    tickets = tables.tickets(spark, f"{data_root}/sf0.001")
    path = tables.table_path(scratch, "tickets")
    report = getattr(jobs, f"{name}_report")
    tickets.write.parquet(path)
    report(spark, scratch).collect()
    later = tickets.withColumns({column: F.col(column) + F.expr("interval 210 days") for column in ("week_start", "ticket_date", "created_at")})
    later.select(*tickets.columns).write.mode("append").parquet(path)
    fresh = f"{scratch}/fresh"
    spark.read.parquet(path).write.parquet(tables.table_path(fresh, "tickets"))
    ok, why = same_rows(spark_rows(report(spark, scratch))[1], spark_rows(report(spark, fresh))[1])
    assert ok, why
    if name == "recent_history":
        assert report(spark, scratch).agg(F.max("week_start")).first()[0] == later.where("status = 'Completed'").agg(F.max("week_start")).first()[0]


@pytest.mark.parametrize("name", ["stream_feed_dedup", "stream_ticket_upsert", "stream_open_tickets", "stream_weekly_completed",
                                  "stream_hourly_arrivals", "ingest_ticket_feed"])
def test_feed_jobs_read_a_folder_like_a_file(spark, data_root, scratch, name):
    source = f"{data_root}/sf0.001"
    tables.tickets(spark, source).write.parquet(tables.table_path(scratch, "tickets"))
    tables.ticket_feed(spark, source).repartition(3, "file_name").write.parquet(tables.table_path(scratch, "ticket_feed"))
    report = getattr(jobs, f"{name}_report")
    ok, why = same_rows(spark_rows(report(spark, source))[1], spark_rows(report(spark, scratch))[1])
    assert ok, why
