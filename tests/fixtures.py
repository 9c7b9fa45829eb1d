"""Small hand-made tables holding the edge cases: repeated weeks, NULL staff, NA tokens, a Saturday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from queuecast.schema import ROSTER_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA

# Made-up tickets for the tests.  Row 1 lies in the fifth-latest week, row 4 uses
# one of the four weeks outside hour 11, row 7 has no staff or durations, row 11
# has the text 'NA' as its service and row 12 is on a Saturday.
_TICKETS = [
    (1, "Completed", "Kiosk", "Advising", "2024-01-01", "2024-01-01 11:05:00", "2024-01-01 12:55:00", 50, "60", 9, "North", "Coaching", "n_ann", "2024-01-01"),
    (2, "Completed", "Kiosk", "Advising", "2024-01-08", "2024-01-08 11:00:00", "2024-01-08 11:30:00", 10, "20", 2, "North", "Coaching", "n_ann", "2024-01-08"),
    (3, "Completed", "Web", "Advising", "2024-01-08", "2024-01-08 11:30:00", "2024-01-08 12:20:00", 20, "30", 4, "North", "Coaching", "n_bob", "2024-01-08"),
    (4, "Completed", "Web", "Billing", "2024-01-15", "2024-01-15 09:00:00", "2024-01-15 09:15:00", 5, "10", 1, "North", "Coaching", "n_ann", "2024-01-15"),
    (5, "Completed", "Web", "Advising", "2024-01-22", "2024-01-22 11:00:00", "2024-01-22 11:14:00", 4, "10", 1, "North", "Coaching", "n_ann", "2024-01-22"),
    (6, "Completed", "Kiosk", "Billing", "2024-01-22", "2024-01-22 11:40:00", "2024-01-22 12:08:00", 8, "20", 2, "North", "Coaching", "n_ann", "2024-01-22"),
    (7, "Completed", None, "Billing", "2024-01-22", "2024-01-22 11:45:00", "2024-01-22 11:58:00", None, None, 4, "North", "Coaching", None, "2024-01-22"),
    (8, "Cancelled", "Web", "Advising", "2024-01-22", "2024-01-22 11:50:00", None, 30, None, 5, "North", "Coaching", None, "2024-01-22"),
    (9, "Completed", "Web", "Advising", "2024-01-29", "2024-01-29 11:15:00", "2024-01-29 11:41:00", 6, "20", 1, "North", "Coaching", "cy", "2024-01-29"),
    (10, "Cancelled", "Kiosk", "Billing", "2024-01-29", "2024-01-29 12:10:00", None, 12, None, 3, "North", "Coaching", None, "2024-01-29"),
    (11, "No Show", "Web", "NA", "2024-01-30", "2024-01-30 14:00:00", None, None, None, None, "South", None, None, "2024-01-29"),
    (12, "Completed", "Web", "Records", "2024-02-03", "2024-02-03 10:50:00", "2024-02-03 11:10:00", 15, "5", 2, "South", "Front", "s_x_dee", "2024-01-29"),
]


def _ts(s):
    return None if s is None else dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


def tickets_small(spark: SparkSession):
    rows = []
    for (tid, status, source, service, date, created, completed, wait, svc, pos, loc, queue, staff, week) in _TICKETS:
        created_ts = _ts(created)
        rec = dict.fromkeys(TICKET_COLUMNS)
        rec.update(ticket_id=tid, status=status, source=source, service_type=service, ticket_date=_d(date),
                   created_at=created_ts, completed_at=_ts(completed),
                   wait_mins=None if wait is None else float(wait), service_mins=svc,
                   initial_position=pos, location_name=loc, queue_name=queue, staff=staff,
                   week_start=_d(week), hour=created_ts.hour, day_of_week=created_ts.strftime("%A"))
        rows.append(tuple(rec[c] for c in TICKET_COLUMNS))
    return spark.createDataFrame(rows, TICKET_SCHEMA)


# Made-up roster for the tests: a NULL flag, a NULL staff member and a two-service slot.
_ROSTER = [
    ("Bo", "Advising", "Coaching", "09:00:00", "10:00:00", 1, 0, 1, 0, 0, 0, 0),
    ("Al", "Advising", "Coaching", "09:00:00", "10:00:00", 1, 1, 0, 0, 0, 0, 0),
    ("Al", "Advising, Billing", "Front", "09:00:00", "10:00:00", 1, 0, 0, 0, 0, 0, 0),
    ("Cy", "Billing", "Front", "13:30:00", "14:00:00", 0, None, 0, 0, 1, 1, 0),
    (None, "Billing", "Front", "13:30:00", "14:00:00", 1, 0, 0, 0, 0, 0, 0),
]


def roster_small(spark: SparkSession):
    return spark.createDataFrame(_ROSTER, ROSTER_SCHEMA)
