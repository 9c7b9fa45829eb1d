"""The staffing plan on small random ticket tables equals the plain-Python model, cell by cell."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.operators import staffing
from queuecast.schema import TICKET_COLUMNS, TICKET_SCHEMA
from tests import plan_model

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(6)]

# Made-up ticket rows for the test, with NULL keys, other status spellings and junk service text.
row = st.fixed_dictionaries({
    "status": st.sampled_from(["Completed", "Completed", "Completed", "completed", "Cancelled", None]),
    "location_name": st.sampled_from(["L1", "L2", None]),
    "queue_name": st.sampled_from(["Q1", "Q2"]),
    "day_of_week": st.sampled_from(["Monday", "Tuesday", None]),
    "week": st.sampled_from(WEEKS + [None]),
    "date_offset": st.sampled_from([0, 1, None]),
    "hour": st.sampled_from([9, 10, None]),
    "staff": st.sampled_from(["a", "b", "c", None]),
    "wait_mins": st.one_of(st.none(), st.floats(0, 90).map(lambda x: round(x, 2))),
    "service_mins": st.sampled_from(["10", " 12.5 ", "20", "7.25", "n/a", "", None, "1,5"]),
})


def _frame(rows):
    out = []
    for i, r in enumerate(rows):
        rec = dict.fromkeys(TICKET_COLUMNS)
        day = None if r["week"] is None or r["date_offset"] is None else r["week"] + dt.timedelta(days=r["date_offset"])
        rec.update(ticket_id=i, status=r["status"], location_name=r["location_name"], queue_name=r["queue_name"],
                   day_of_week=r["day_of_week"], week_start=r["week"], ticket_date=day, hour=r["hour"],
                   staff=r["staff"], wait_mins=r["wait_mins"], service_mins=r["service_mins"])
        out.append(rec)
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(row, min_size=20, max_size=80))
def test_random_tables(spark, rows):
    records = _frame(rows)
    t = spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS) for r in records], TICKET_SCHEMA)
    got = {(r.location_name, r.queue_name, r.day_of_week, r.hour): r for r in staffing.staffing_plan(t).collect()}

    frame = pd.DataFrame(records)
    done = frame[frame.status == "Completed"]
    keyed = done.dropna(subset=["location_name", "queue_name", "day_of_week", "week_start"])
    cells = set()
    for (loc, queue, day), g in keyed.groupby(["location_name", "queue_name", "day_of_week"]):
        recent = sorted(g.week_start.unique(), reverse=True)[:4]
        for h in g[g.week_start.isin(recent)].hour.dropna().unique():
            cells.add((loc, queue, day, int(h)))
    assert set(got) == cells
    for (loc, queue, day, hour), r in got.items():
        lam, mu = plan_model.rates(done, loc, queue, day, hour)
        lowest, best, wait, status = plan_model.plan(lam, mu, 15, 49, "bound")
        assert (r.plan_status, r.min_staff, r.optimal_staff) == (status, lowest, best)
        if wait is not None:
            assert math.isclose(r.expected_wait_mins, wait, rel_tol=1e-9)
