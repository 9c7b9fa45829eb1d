"""Merging exports night by night: what each night changes, which weeks are rewritten, and going on after a stop."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from queuecast.plans import nightly_merge
from queuecast.plans.history import ORDER_KEY, accepted_feed_rows, upsert_ticket_history
from queuecast.schema import TICKET_COLUMNS
from queuecast.sources import tables
from tests.compare import same_rows, spark_rows


def _plain(row):
    """Ticket values that compare equal when missing or NaN."""
    return tuple("NaN" if value != value else value for value in (row[name] for name in TICKET_COLUMNS))


def _expected(tickets, feed):
    """(night, week) -> [removed, added], by replacing rows one export at a time."""
    week = TICKET_COLUMNS.index("week_start")
    history = collections.defaultdict(set)
    for row in tickets.collect():
        history[row.ticket_id].add(_plain(row))
    nights = collections.defaultdict(list)
    for row in accepted_feed_rows(feed).collect():
        nights[row.exported_at.date()].append(row)
    found = collections.defaultdict(lambda: [0, 0])
    for night in sorted(nights):
        newest = {}
        for row in sorted(nights[night], key=lambda row: tuple(row[name] for name in ORDER_KEY)):
            newest[row.ticket_id] = {_plain(row)}
        for own, now in newest.items():
            for place, rows in enumerate((history[own] - now, now - history[own])):
                for row in rows:
                    found[night, row[week]][place] += 1
            history[own] = now
    return {(*key, *counts) for key, counts in found.items()}


@pytest.fixture(scope="module")
def data(spark, data_root):
    folder = f"{data_root}/odd"
    return tables.tickets(spark, folder), tables.ticket_feed(spark, folder)


def test_each_night_counts_what_it_changed_and_a_stopped_merge_goes_on(spark, data, tmp_path):
    tickets, feed = data
    folder = str(tmp_path / "history")
    early = feed.where("exported_at < '2025-02-20'")
    first = nightly_merge.merge_new_nights(tickets, early, folder)
    assert {tuple(row) for row in first.collect()} == _expected(tickets, early)
    # made up for the test: rows of a merge that stopped before its manifest entry
    stray = tickets.limit(5).withColumn("batch", F.lit("stopped"))
    stray.write.mode("append").partitionBy("batch", "week_start").parquet(f"{folder}/weeks")
    before = set(os.listdir(f"{folder}/weeks"))
    changes = nightly_merge.merge_new_nights(tickets.limit(0), feed, folder)
    rows = {tuple(row) for row in changes.collect()}
    assert rows == _expected(tickets, feed)
    merged = nightly_merge.merged_history(spark, folder)
    ok, why = same_rows(spark_rows(merged)[1], spark_rows(upsert_ticket_history(tickets, feed))[1])
    assert ok, why
    # the second call wrote the weeks that its nights changed and no other
    new, = set(os.listdir(f"{folder}/weeks")) - before
    touched = {str(week or "__HIVE_DEFAULT_PARTITION__") for night, week, *_ in rows if str(night) >= "2025-02-20"}
    assert {name.removeprefix("week_start=") for name in os.listdir(f"{folder}/weeks/{new}") if name.startswith("week_start=")} <= touched
    batches = set(os.listdir(f"{folder}/weeks"))
    again = nightly_merge.merge_new_nights(tickets, feed, folder)
    assert {tuple(row) for row in again.collect()} == rows and set(os.listdir(f"{folder}/weeks")) == batches


def test_tables_without_rows(spark, data, tmp_path):
    tickets, feed = data
    assert nightly_merge.merge_new_nights(tickets.limit(0), feed.limit(0), str(tmp_path / "none")).count() == 0
    assert nightly_merge.merged_history(spark, str(tmp_path / "none")).count() == 0
    assert nightly_merge.merge_new_nights(tickets, feed.limit(0), str(tmp_path / "quiet")).count() == 0
    assert nightly_merge.merged_history(spark, str(tmp_path / "quiet")).count() == tickets.distinct().count()


def test_the_first_call_writes_the_history_once(spark, data, tmp_path, monkeypatch):
    tickets, feed = data
    monkeypatch.setattr(nightly_merge, "PIECE_ROWS", 100)
    folder = str(tmp_path / "pieces")
    # made up for the test: rows that come three times, some without a ticket id
    repeated = tickets.union(tickets).union(tickets.limit(500).withColumn("ticket_id", F.lit(None).cast("long")))
    nightly_merge.merge_new_nights(repeated, feed, folder)
    assert len([name for name in os.listdir(f"{folder}/weeks") if name.startswith("batch=")]) == 1
    ok, why = same_rows(spark_rows(nightly_merge.merged_history(spark, folder))[1], spark_rows(upsert_ticket_history(repeated, feed))[1])
    assert ok, why
