"""Feed ingest, quarantine, audit and history merge against a row-by-row pandas model."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from queuecast.plans.history import upsert_ticket_history
from queuecast.sources import feed as feed_ops
from queuecast.sources import tables
from queuecast.sources.tickets import prepare_tickets, read_tickets
from tests import feed_model as model
from tests.compare import rows_of, same_rows, spark_rows

SCALES = ["odd", "sf0.01"]


def _dir(root, sf):
    return f"{root}/{sf}"


@pytest.fixture(scope="module")
def pandas_feed(data_root):
    return {sf: pd.read_parquet(f"{_dir(data_root, sf)}/ticket_feed.parquet") for sf in SCALES}


@pytest.mark.parametrize("sf", SCALES)
def test_ingest_and_quarantine_partition_the_lines(spark, data_root, pandas_feed, sf):
    feed = tables.ticket_feed(spark, _dir(data_root, sf))
    expected = model.lines(pandas_feed[sf])
    accepted = feed_ops.ingest_ticket_feed(feed)
    cols, got = spark_rows(accepted)
    want = [tuple([r["file_name"], r["line_no"], r["exported_at"].to_pydatetime()]
                  + [model.typed(c, r[c]) for c in model.TICKET_COLUMNS]
                  + [(model.strict_ts(r["completed_at"]).hour if model.strict_ts(r["completed_at"]) else None)])
            for r in expected if r["reason"] is None]
    ok, why = same_rows(got, rows_of([dict(zip(cols, w)) for w in want], cols))
    assert ok, why
    q = feed_ops.quarantine_ticket_feed(feed)
    qcols, qgot = spark_rows(q.select("file_name", "line_no", "reason", "raw_created_at", "raw_ticket_date", "ticket_id"))
    qwant = [(r["file_name"], r["line_no"], r["reason"], r["created_at"], r["ticket_date"], r["ticket_id"])
             for r in expected if r["reason"] is not None]
    ok, why = same_rows(qgot, qwant)
    assert ok, why
    assert len(got) + len(qgot) == len(expected)


@pytest.mark.parametrize("sf", SCALES)
def test_file_audit(spark, data_root, pandas_feed, sf):
    feed = tables.ticket_feed(spark, _dir(data_root, sf))
    raw = pandas_feed[sf]
    copies = raw.groupby(["file_name", "line_no"]).size()
    per_file = collections.defaultdict(lambda: dict(lines=0, accepted=0, rejected=0, tickets=set(), bad_ids=0))
    for r in model.lines(raw):
        f = per_file[r["file_name"]]
        f["lines"] += 1
        tid = model.lenient_int(r["ticket_id"], 64)
        if r["reason"] is None:
            f["accepted"] += 1
            if tid is not None:
                f["tickets"].add(tid)
        else:
            f["rejected"] += 1
        f["bad_ids"] += tid is None
    got = {r.file_name: r for r in feed_ops.feed_file_audit(feed).collect()}
    assert set(got) == set(per_file)
    for name, f in per_file.items():
        g = got[name]
        assert (g.lines, g.accepted, g.rejected, g.tickets, g.bad_ids) == (
            f["lines"], f["accepted"], f["rejected"], len(f["tickets"]), f["bad_ids"])
        assert g.deliveries == copies[name].max()


@pytest.mark.parametrize("sf", SCALES)
def test_upsert_keeps_latest_export(spark, data_root, pandas_feed, sf):
    tickets = tables.tickets(spark, _dir(data_root, sf))
    feed = tables.ticket_feed(spark, _dir(data_root, sf))
    merged = upsert_ticket_history(tickets, feed)
    cols, got = spark_rows(merged)

    latest = {}
    for r in model.lines(pandas_feed[sf]):
        tid = model.lenient_int(r["ticket_id"], 64)
        if r["reason"] is not None or tid is None:
            continue
        key = (r["exported_at"], r["file_name"], r["line_no"])
        if tid not in latest or key > latest[tid][0]:
            latest[tid] = (key, r)
    base = pd.read_parquet(f"{_dir(data_root, sf)}/tickets.parquet")
    base_rows = set(rows_of(base.astype(object).where(base.notna(), None).to_dict("records"), cols))
    kept = [r for r in base_rows if r[0] is None or r[0] not in latest]
    fed = [tuple(model.typed(c, r[c], keep_text=("wait_started_at", "service_mins")) if c != "ticket_id" else tid
                 for c in cols) for tid, (_, r) in latest.items()]
    ok, why = same_rows(got, kept + rows_of([dict(zip(cols, f)) for f in fed], cols))
    assert ok, why
    again = upsert_ticket_history(merged, feed)
    ok, why = same_rows(spark_rows(again)[1], got)
    assert ok, "merging the same feed twice changed the table: " + why


def test_prepare_drops_bad_rows_and_keeps_repeats(spark, data_root, pandas_feed):
    raw = read_tickets(spark, f"{_dir(data_root, 'odd')}/ticket_feed.parquet", fmt="parquet")
    assert raw.count() == len(pandas_feed["odd"])
    prepared = prepare_tickets(raw)
    expected = sum(1 for rec in pandas_feed["odd"].to_dict("records")
                   if model.reason({c: model.clean(rec[c]) for c in ("created_at", "ticket_date")}) is None)
    assert prepared.count() == expected
