"""Incremental loads: each export file is taken once across runs, and the nightly refresh rebuilds from it."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from queuecast.operators import staffing
from queuecast.plans.history import upsert_ticket_history
from queuecast.plans.ingest import ingest_feed_files
from queuecast.plans.refresh import nightly_refresh
from queuecast.sources import feed as feed_ops
from queuecast.sources import tables
from tests.compare import same_rows, spark_rows


def _deliver(feed: pd.DataFrame, folder: str, name: str, files) -> None:
    feed[feed.file_name.isin(files)].to_parquet(os.path.join(folder, name), index=False)


def test_ingest_takes_each_file_once_across_restarts(spark, data_root, tmp_path):
    feed = pd.read_parquet(f"{data_root}/odd/ticket_feed.parquet")
    files = sorted(feed.file_name.unique())
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "ingest")
    _deliver(feed, str(landing), "a.parquet", files[: len(files) // 2])
    ingest_feed_files(spark, str(landing), out, max_files_per_trigger=1)
    # The second run sees the rest plus a redelivery of the first half.
    _deliver(feed, str(landing), "b.parquet", files[len(files) // 2:])
    _deliver(feed, str(landing), "a-again.parquet", files[: len(files) // 2])
    typed = ingest_feed_files(spark, str(landing), out, max_files_per_trigger=1)
    expected = feed_ops.ingest_ticket_feed(tables.ticket_feed(spark, f"{data_root}/odd"))
    ok, why = same_rows(spark_rows(typed)[1], spark_rows(expected.select(*typed.columns))[1])
    assert ok, why
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == feed_ops.quarantine_ticket_feed(tables.ticket_feed(spark, f"{data_root}/odd")).count()


def test_nightly_refresh_builds_from_new_files_only(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    feed = pd.read_parquet(f"{d}/ticket_feed.parquet")
    files = sorted(feed.file_name.unique())
    landing = tmp_path / "landing"
    landing.mkdir()
    warehouse = str(tmp_path / "warehouse")
    tickets_path = f"{d}/tickets.parquet"
    _deliver(feed, str(landing), "night-1.parquet", files[: len(files) // 2])
    nightly_refresh(spark, str(landing), tickets_path, warehouse, roster_path=f"{d}/roster.parquet")
    _deliver(feed, str(landing), "night-2.parquet", files[len(files) // 2:])
    plan = nightly_refresh(spark, str(landing), tickets_path, warehouse, roster_path=f"{d}/roster.parquet")
    merged = upsert_ticket_history(tables.tickets(spark, d), tables.ticket_feed(spark, d))
    expected = staffing.staffing_plan(merged)
    ok, why = same_rows(spark_rows(plan.drop("run"))[1], spark_rows(expected)[1])
    assert ok, why
    run = plan.select(F.first("run")).first()[0]
    assert {"kpi_scorecard_by_scope", "staffing_plan", "staffing_gap_vs_roster"} <= set(os.listdir(f"{run}/reports"))


def test_batch_ingest_writes_typed_and_quarantine_tables(spark, data_root, tmp_path):
    from queuecast.plans.ingest import ingest_feed_batch
    feed = tables.ticket_feed(spark, f"{data_root}/odd")
    typed = ingest_feed_batch(spark, feed, str(tmp_path / "batch"))
    expected = feed_ops.ingest_ticket_feed(feed)
    ok, why = same_rows(spark_rows(typed)[1], spark_rows(expected.select(*typed.columns))[1])
    assert ok, why
    assert os.path.isdir(tmp_path / "batch" / "tickets" / "week_start=__HIVE_DEFAULT_PARTITION__") or \
        expected.where("week_start is null").count() == 0
    assert spark.read.parquet(str(tmp_path / "batch" / "quarantine")).count() == \
        feed_ops.quarantine_ticket_feed(feed).count()
