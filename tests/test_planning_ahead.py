"""Forecast, staff schedule, waiting lines and plan review on small tables. All tickets and rosters here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast import jobs
from queuecast.operators import audit, cube, forecast, schedule, staffing, waiting
from queuecast.operators.roster import covered_hours, roster_slots
from queuecast.schema import TICKET_COLUMNS, TICKET_SCHEMA
from queuecast.sources import tables

CELL = ["location_name", "queue_name", "day_of_week", "hour"]


def _tickets(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in TICKET_COLUMNS) for row in rows],
                                 TICKET_SCHEMA)


def _most_places(sizes, choices, places):
    """The most places that can be filled, by trying every choice of every person."""
    people = [options for size, options in zip(sizes, choices) for _ in range(size)]
    best = 0
    for picked in itertools.product(*[[None, *options] for options in people]):
        if all(picked.count(cell) <= room for cell, room in enumerate(places)):
            best = max(best, sum(cell is not None for cell in picked))
    return best


def test_schedule_fills_as_many_places_as_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        places = [rng.randint(0, 3) for _ in range(rng.randint(1, 4))]
        choices = [sorted(rng.sample(range(len(places)), rng.randint(1, len(places)))) for _ in range(rng.randint(1, 4))]
        sizes = [rng.randint(1, 2) for _ in choices]
        sent = schedule.fill_places(sizes, choices, places)
        assert sum(sent.values()) == _most_places(sizes, choices, places)
        assert all(cell in choices[group] and n > 0 for (group, cell), n in sent.items())
        assert all(sum(n for (group, _), n in sent.items() if group == g) <= size for g, size in enumerate(sizes))
        assert all(sum(n for (_, cell), n in sent.items() if cell == c) <= room for c, room in enumerate(places))


def test_schedule_obeys_roster_experience_and_places(spark, data_root):
    d = f"{data_root}/sf0.1"
    t, slots = tables.tickets(spark, d), roster_slots(tables.roster(spark, d))
    plan = staffing.staffing_plan(t).toPandas()
    got = schedule.weekly_staff_schedule(t, spark.createDataFrame(plan), slots).toPandas()
    assert len(got) > 100 and not got.duplicated(["day_of_week", "hour", "staff"]).any()
    places = plan[plan.plan_status == "ok"].set_index(CELL).optimal_staff.astype(int)
    taken = got.groupby(CELL).size()
    assert (taken <= places.reindex(taken.index)).all()
    rostered = set(covered_hours(slots).distinct().select("queue_name", "day_of_week", "staff", "hour").toPandas().itertuples(index=False, name=None))
    served = set(t.where("status = 'Completed'").select("staff", "location_name", "queue_name").distinct().toPandas().itertuples(index=False, name=None))
    for row in got.itertuples(index=False):
        assert (row.queue_name, row.day_of_week, row.staff, row.hour) in rostered
        assert (row.staff, row.location_name, row.queue_name) in served
    # one day and hour solved again, person by person
    for (day, hour), rows in list(got.groupby(["day_of_week", "hour"]))[:12]:
        open_cells = places[(places.index.get_level_values(2) == day) & (places.index.get_level_values(3) == hour)]
        names = sorted({s for q, d_, s, h in rostered if d_ == day and h == hour})
        choices = [[n for n, (loc, queue, *_) in enumerate(open_cells.index) if (queue, day, name, hour) in rostered and (name, loc, queue) in served]
                   for name in names]
        assert len(rows) == _by_augmenting(choices, open_cells.tolist())


def _by_augmenting(choices, places):
    """Size of a largest matching of single people to single places (Kuhn's method)."""
    held = {}

    def seat(person, seen):
        for cell in choices[person]:
            for place in range(places[cell]):
                if (cell, place) not in seen:
                    seen.add((cell, place))
                    if (cell, place) not in held or seat(held[cell, place], seen):
                        held[cell, place] = person
                        return True
        return False
    return sum(seat(person, set()) for person in range(len(choices)))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_forecast_beats_repeating_last_week_and_sees_no_future(spark, data_root, sf):
    t = tables.tickets(spark, f"{data_root}/{sf}")
    rows = forecast.demand_forecast(t).toPandas()
    done = t.where("status = 'Completed'").dropna(subset=[*CELL, "week_start"]).groupBy(*CELL, "week_start").count().toPandas()
    latest = done.week_start.max()
    assert set(rows.target_week) == {latest, latest + dt.timedelta(days=7)}
    assert (rows.forecast >= 0).all() and rows[rows.target_week > latest].actual.isna().all()
    count = done.set_index([*CELL, "week_start"])["count"].to_dict()
    judged = rows[rows.target_week == latest]
    earlier = {key[:4] for key in count if key[4] < latest}
    assert {tuple(row) for row in judged[CELL].itertuples(index=False)} == earlier
    ours = naive = 0
    for row in judged.itertuples(index=False):
        cell = tuple(row[1:5])
        actual = count.get((*cell, latest), 0)
        assert row.actual == actual
        ours += (row.forecast - actual) ** 2
        naive += (count.get((*cell, latest - dt.timedelta(days=7)), 0) - actual) ** 2
    assert ours <= naive
    thinned = forecast.demand_forecast(t.where(F.coalesce(F.col("week_start") != F.lit(latest), F.lit(True)) | (F.col("ticket_id") % 3 == 0))).toPandas()
    again = thinned[thinned.target_week == latest].set_index(CELL).forecast
    assert again.to_dict() == judged.set_index(CELL).forecast.to_dict()


def test_forecast_of_a_steady_cell_is_exact_and_one_week_is_no_history(spark):
    def served(week, copies):
        day = dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
        return [dict(status="Completed", location_name="N", queue_name="Q", day_of_week="Monday", hour=9, week_start=day)] * copies
    steady = forecast.demand_forecast(_tickets(spark, *[row for week in range(12) for row in served(week, 3)])).collect()
    assert sorted((row.target_week.isoformat(), row.forecast, row.actual) for row in steady) == [("2024-03-18", 3.0, 3), ("2024-03-25", 3.0, None)]
    single = forecast.demand_forecast(_tickets(spark, *served(0, 2))).collect()
    assert [(row.target_week.isoformat(), row.forecast, row.actual) for row in single] == [("2024-01-08", 2.0, None)]


def test_predicted_waits_are_near_and_use_earlier_weeks_only(spark, data_root):
    t = tables.tickets(spark, f"{data_root}/sf0.01")
    found, every = forecast.predict_wait_at_arrival(t), t.toPandas()
    rows, weeks = found.toPandas(), pd.to_datetime(every.week_start)
    latest = weeks.max()
    assert len(rows) == (weeks == latest).sum() and (rows.predicted_wait >= 0).all()
    earlier = every[(weeks < latest) & (every.status == "Completed")].dropna(subset=["wait_mins"])
    plain = rows.initial_position.map(earlier.groupby("initial_position").wait_mins.median()).fillna(earlier.wait_mins.median())
    judged = (rows.status == "Completed") & rows.wait_mins.notna()
    error = lambda guess: (guess - rows.wait_mins)[judged].abs().sum()
    assert error(rows.predicted_wait) <= 1.01 * error(plain)
    # made up for the test: other outcomes in the latest week
    new = F.col("week_start") == F.lit(latest.date())
    changed = t.withColumns({"status": F.when(new, "No Show").otherwise(F.col("status")), "wait_mins": F.when(new, 999.0).otherwise(F.col("wait_mins")),
                             "staff": F.when(~new, F.col("staff"))})
    key = ["ticket_id", "location_name", "created_at", "initial_position", "predicted_wait"]
    assert found.select(key).exceptAll(forecast.predict_wait_at_arrival(changed).select(key)).isEmpty()
    assert forecast.predict_wait_at_arrival(t.where(new)).isEmpty()


def test_a_wait_past_midnight_counts_in_every_hour(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    queue = dict(location_name="N", queue_name="Q")
    t = _tickets(
        spark,
        queue | dict(ticket_id=1, created_at=at("2024-03-30 22:30:00"), service_started_at=at("2024-03-31 03:00:00")),
        queue | dict(ticket_id=1, created_at=at("2024-03-30 22:30:00"), service_started_at=at("2024-03-31 03:00:00")),
        queue | dict(ticket_id=2, created_at=at("2024-03-30 22:45:00"), service_started_at=at("2024-03-30 23:00:00")),
        queue | dict(ticket_id=3, created_at=at("2024-03-30 23:00:00"), service_started_at=at("2024-03-30 23:15:00")),
        queue | dict(ticket_id=4, created_at=at("2024-03-30 12:00:00"), service_started_at=at("2024-03-30 12:00:00")))
    hours = waiting.queue_length_timeline(t).orderBy("hour_start").collect()
    assert [(row.hour_start.isoformat(" "), row.waiting_at_start, row.peak_waiting, row.mean_waiting) for row in hours] == [
        ("2024-03-30 22:00:00", 0, 2, 0.75), ("2024-03-30 23:00:00", 2, 2, 1.25), ("2024-03-31 00:00:00", 1, 1, 1.0),
        ("2024-03-31 01:00:00", 1, 1, 1.0), ("2024-03-31 02:00:00", 1, 1, 1.0)]


def test_hours_add_up_to_the_time_waited(spark, data_root):
    t = tables.tickets(spark, f"{data_root}/odd")
    timeline = waiting.queue_length_timeline(t)
    assert timeline.where("waiting_at_start > peak_waiting or mean_waiting > peak_waiting + 1e-9").isEmpty()
    visits = t.where("location_name is not null and queue_name is not null and service_started_at > created_at").distinct().toPandas()
    waited = (visits.service_started_at - visits.created_at).dt.total_seconds().sum() / 3600
    assert timeline.agg(F.sum("mean_waiting")).first()[0] == pytest.approx(waited)


def test_cube_keeps_missing_names_out_of_every_named_choice(spark):
    t = _tickets(spark, dict(location_name="N", queue_name="Q", staff="a", status="Completed", wait_mins=1.0),
                 dict(location_name=None, queue_name="Q", staff="b", status="Completed", wait_mins=4.0), dict(location_name="N", initial_position=9))
    rows = {(row.location_name, row.queue_name, row.week_start): row for row in cube.dashboard_cube(t).collect()}
    assert {key: row.tickets for key, row in rows.items()} == {(None, None, None): 3, ("N", None, None): 2, (None, "Q", None): 2, ("N", "Q", None): 1}
    top = rows[None, None, None]
    assert (top.staff_count, top.median_wait, top.peak_queue, top.completion_rate) == (2, 2.5, 9, pytest.approx(200 / 3))


def test_empty_history(spark):
    none = _tickets(spark)
    for analysis in (waiting.queue_length_timeline, waiting.visitor_patience, waiting.return_visits, cube.dashboard_cube,
                     forecast.demand_forecast, forecast.predict_wait_at_arrival, staffing.staffing_plan_review, staffing.queue_daily_baselines):
        assert analysis(none).count() == 0
    faults = audit.ticket_history_audit(none).collect()
    assert len(faults) == 9 and all(row.failing_rows == 0 and row.share is None for row in faults)


def test_review_compares_each_plan_with_the_following_week(spark, data_root):
    d = f"{data_root}/sf0.001"
    t = tables.tickets(spark, d)
    review = jobs.staffing_plan_review_report(spark, d).toPandas()
    plan = staffing.staffing_plan_backtest(t).where("plan_status = 'ok'").toPandas().set_index(["as_of_week", *CELL])
    done = t.where("status = 'Completed'").dropna(subset=[*CELL, "week_start"]).toPandas()
    done["as_of_week"] = [day - dt.timedelta(days=7) for day in done.week_start]
    after = dict(list(done.groupby(["as_of_week", *CELL])))
    assert len(review) == sum(key in plan.index for key in after)
    for row in review.itertuples(index=False):
        key = tuple(row[:5])
        mean = after[key].wait_mins.mean()
        assert (row.optimal_staff, row.actual_arrivals, row.actual_staff) == (plan.loc[key].optimal_staff, len(after[key]), after[key].staff.nunique())
        if mean == mean:
            assert row.actual_wait == pytest.approx(mean) and row.target_met == (mean <= 15)
        else:
            assert row.target_met is None
