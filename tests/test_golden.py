"""Hand-computed results on the small fixture tables."""

from __future__ import annotations

import datetime as dt

import pytest

from queuecast.operators import overview, roster, services, staff, staffing, timing
from tests.fixtures import roster_small, tickets_small


@pytest.fixture(scope="module")
def t(spark):
    return tickets_small(spark).cache()


@pytest.fixture(scope="module")
def slots(spark):
    return roster.roster_slots(roster_small(spark)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(a, b):
    return a == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_kpis(t):
    c = overview.kpi_completed(t).first()
    assert c.week_start == dt.date(2024, 1, 29) and c.value == 2 and c.previous == 3
    assert approx(c.delta, -33.333333)
    r = overview.kpi_completion_rate(t).first()
    assert approx(r.value, 50) and approx(r.previous, 75) and approx(r.delta, -25)
    m = overview.kpi_median_wait(t).first()
    assert approx(m.value, 10.5) and approx(m.previous, 6) and approx(m.delta, 4.5)
    p = overview.kpi_peak_queue(t).first()
    assert p.value == 3 and p.previous == 5 and approx(p.delta, -40)


def test_weekly_trend(t):
    got = rows(overview.weekly_trend(t), "week_start", "staff_count", "volume", "median_wait")
    assert [g[1:] for g in got] == [(1, 1, 50), (2, 2, 15), (1, 1, 5), (1, 3, 6), (2, 2, 10.5)]


def test_source_mix_has_no_null_group(t):
    assert rows(overview.source_mix(t), "source", "volume") == [("Kiosk", 4), ("Web", 7)]


def test_heatmap_keeps_weekend_only_hour(t):
    got = {r.hour: r for r in timing.volume_heatmap(t).collect()}
    assert got[11].monday == 8 and got[9].monday == 1 and got[12].monday == 1 and got[14].tuesday == 1
    assert all(got[10][d] == 0 for d in ("monday", "tuesday", "wednesday", "thursday", "friday"))


def test_hourly_flow_and_backlog(t):
    got = rows(timing.hourly_flow(t), "hour", "staff_count", "completed", "median_wait", "created")
    assert got == [(9, 1, 1, 5, 1), (10, 1, None, 15, 1), (11, 3, 5, 9, 8), (12, None, None, None, 1),
                   (14, None, None, None, 1)]
    assert rows(timing.hourly_backlog(t), "hour", "backlog") == [(9, 0), (10, 1), (11, 3), (12, 1), (14, 1)]
    all_hours = {r.hour: r.backlog for r in timing.hourly_backlog_all_hours(t).collect()}
    assert all_hours[12] == -2


def test_weekday_summary(t):
    got = {r.day_of_week: r for r in timing.weekday_summary(t).collect()}
    assert approx(got["Monday"].avg_wait, 16.111111) and got["Monday"].tickets == 10 and got["Monday"].staff_count == 3
    assert got["Tuesday"].avg_wait is None and got["Tuesday"].staff_count == 0
    assert got["Saturday"].day_num == 6


def test_wait_distribution(t):
    d = timing.wait_distribution(t).first()
    assert d["count"] == 8 and approx(d.mean, 14.75) and approx(d["std"], 15.238579)
    assert (d["min"], d.p25, d.p50, d.p75, d["max"]) == (4, 5.75, 9, 16.25, 50)


def test_staff(t):
    assert rows(staff.agent_efficiency(t), "agent_name") == [("ann",), ("bob",), ("cy",), ("dee",)]
    got = rows(staff.staff_summary(t), "staff", "tickets", "avg_tickets_per_hour", "avg_service_mins")
    assert got == [("cy", 1, 1.0, 20.0), ("n_ann", 5, 2.5, 24.0), ("n_bob", 1, 1.0, 30.0), ("s_x_dee", 1, 1.0, 5.0)]
    sd = rows(staff.supply_demand(t), "day_of_week", "hour", "staff_count", "ticket_count", "median_wait")
    assert sd == [("Monday", 9, 1, 1, 5), ("Monday", 11, 3, 7, 9), ("Saturday", 10, 1, 1, 15)]
    trend = staff.supply_demand_trend(t).first()
    assert approx(trend.slope, 3) and approx(trend.intercept, -2)


def test_staff_day_summary(t):
    day = staff.staff_day_summary(t, "2024-01-22").collect()
    assert len(day) == 1 and day[0].staff == "n_ann" and day[0].total_tickets == 2
    assert day[0].h11 == 1 and day[0].h12 == 1 and day[0].h10 == 0


def test_services(t):
    assert rows(services.location_summary(t), "location_name", "ticket_count") == [("North", 10), ("South", 2)]
    got = {r.service_type: r for r in services.service_summary(t).collect()}
    assert got["Advising"].tickets == 6 and got["Billing"].avg_wait == 8.33 and got["Records"].avg_wait == 15


def test_recent_history_and_baselines(t):
    hist = staffing.recent_history(t).where("day_of_week = 'Monday' and hour = 11 and location_name = 'North'")
    assert rows(hist, "ticket_id") == [(2,), (3,), (5,), (6,), (7,), (9,)]
    cell = "location_name = 'North' and queue_name = 'Coaching' and day_of_week = 'Monday' and hour = 11"
    daily = {r.ticket_date: r for r in staffing.service_rate_daily(t).where(cell).collect()}
    assert daily[dt.date(2024, 1, 8)].service_rate == 2.4
    plan = staffing.staffing_plan(t).where(cell).first()
    assert plan.avg_wait == 10 and plan.service_rate == 3 and plan.arrival_rate == 2
    assert approx(plan.staff_level, 1.333333) and plan.min_staff == 1 and plan.optimal_staff == 2
    assert approx(plan.expected_wait_mins, 2.647059) and plan.plan_status == "ok" and plan.hour_label == "11 AM"


def test_roster(slots):
    assert slots.count() == 8
    assert roster.scope_roster(slots).count() == 7
    assert roster.scope_roster(slots, services=["Billing"]).count() == 2
    grid = {r.time_slot: r for r in roster.availability_grid(slots).collect()}
    assert grid["09:00 - 10:00"].monday == "Al, Bo" and grid["09:00 - 10:00"].tuesday == "Al"
    assert grid["13:30 - 14:00"].friday == "Cy" and grid["13:30 - 14:00"].monday == ""
    assert rows(roster.slots_by_queue(slots), "queue_name", "slots") == [("Coaching", 4), ("Front", 3)]
    assert [r.slots for r in roster.slots_by_day(slots).orderBy("day_num").collect()] == [3, 1, 1, 0, 1, 1, 0]


def test_prepare_modes(spark):
    from queuecast.sources.tickets import prepare_tickets
    from queuecast.schema import TEXT_TICKET_SCHEMA, TICKET_COLUMNS
    # Made-up export rows: one valid, one with an impossible date, one without hour and weekday.
    base = dict.fromkeys(TICKET_COLUMNS)
    rows = [dict(base, ticket_id="1", created_at="2024-01-01 09:30:00", ticket_date="2024-01-01", hour="9",
                 day_of_week="Monday", service_mins=" 12.5 ", wait_mins="1,5"),
            dict(base, ticket_id="2", created_at="2024-02-30 09:30:00", ticket_date="2024-02-30"),
            dict(base, ticket_id="3", created_at="2024-01-02 14:05:00", ticket_date="2024-01-02")]
    raw = spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS) for r in rows], TEXT_TICKET_SCHEMA)
    strict = {r.ticket_id: r for r in prepare_tickets(raw).collect()}
    assert set(strict) == {1, 3} and strict[1].service_mins == 12.5 and strict[1].wait_mins is None
    assert strict[3].hour is None
    lenient = {r.ticket_id: r for r in prepare_tickets(raw, strict=False, derive_calendar=True).collect()}
    assert lenient[2].created_at is None and lenient[2].ticket_date is None
    assert (lenient[3].hour, lenient[3].day_of_week) == (14, "Tuesday")
