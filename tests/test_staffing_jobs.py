"""Staffing requests, backtest and approximate statistics against independent computations."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.operators import approx, staffing
from queuecast.sources import tables
from tests import plan_model
from tests.compare import same_rows, spark_rows


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_requests_match_cell_model(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.request_id: r for r in
           staffing.answer_staffing_requests(tables.staffing_requests(spark, d), tables.tickets(spark, d)).collect()}
    t = pd.read_parquet(f"{d}/tickets.parquet")
    done = t[t.status == "Completed"]
    requests = pd.read_parquet(f"{d}/staffing_requests.parquet")
    assert len(got) == len(requests)
    for req in requests.to_dict("records"):
        r = got[req["request_id"]]
        model = req["model"] if isinstance(req["model"], str) else "bound"
        if pd.isna(req["hour"]) or pd.isna(req["sla_mins"]) or model not in ("bound", "erlang_c"):
            assert r.plan_status == "invalid_request" and r.optimal_staff is None and r.arrival_rate is None
            continue
        lam, mu = plan_model.rates(done, req["location_name"], req["queue_name"], req["day_of_week"], int(req["hour"]))
        max_staff = 49 if pd.isna(req["max_staff"]) else int(req["max_staff"])
        lowest, best, wait, status = plan_model.plan(lam, mu, req["sla_mins"], max_staff, model)
        assert r.plan_status == status, req
        assert (r.min_staff, r.optimal_staff) == (lowest, best), req
        assert (r.arrival_rate is None) == (lam is None)
        if lam is not None:
            assert r.arrival_rate == pytest.approx(lam) and r.service_rate == pytest.approx(mu)
        if wait is not None:
            assert r.expected_wait_mins == pytest.approx(wait, rel=1e-9)


def test_backtest_equals_plan_on_each_weekly_cut(spark, data_root):
    t = tables.tickets(spark, f"{data_root}/sf0.001").cache()
    backtest = staffing.staffing_plan_backtest(t).cache()
    weeks = sorted(r.week_start for r in t.where("status = 'Completed' and week_start is not null")
                   .select("week_start").distinct().collect())
    assert sorted(r.as_of_week for r in backtest.select("as_of_week").distinct().collect()) == weeks
    cols = ["location_name", "queue_name", "day_of_week", "hour", "arrival_rate", "service_rate", "min_staff",
            "optimal_staff", "expected_wait_mins", "plan_status"]
    for week in weeks:
        expected = staffing.staffing_plan(t.where(F.col("week_start") <= F.lit(week))).select(*cols)
        got = backtest.where(F.col("as_of_week") == F.lit(week)).select(*cols)
        ok, why = same_rows(spark_rows(got)[1], spark_rows(expected)[1])
        assert ok, f"as of {week}: {why}"


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approximate_statistics_meet_their_bounds(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    t = pd.read_parquet(f"{d}/tickets.parquet")
    done = t[(t.status == "Completed") & t.wait_mins.notna()]
    cells = {k: sorted(g.wait_mins) for k, g in
             done.dropna(subset=["location_name", "queue_name", "day_of_week", "hour"])
             .groupby(["location_name", "queue_name", "day_of_week", "hour"])}
    got = approx.approx_wait_quantiles_by_cell(tables.tickets(spark, d)).collect()
    assert len(got) == len(cells)
    for r in got:
        values = cells[(r.location_name, r.queue_name, r.day_of_week, r.hour)]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (r, q)
    weeks = {k: sorted(g.wait_mins) for k, g in done.dropna(subset=["week_start"]).groupby("week_start")}
    for r in approx.approx_median_wait_by_week(tables.tickets(spark, d)).collect():
        values = weeks[pd.Timestamp(r.week_start).date() if not isinstance(next(iter(weeks)), type(r.week_start))
                       else r.week_start]
        assert r.n == len(values) and _rank_ok(values, r.median_wait, 0.5)
    exact = t.dropna(subset=["week_start"]).groupby("week_start")
    for r in approx.approx_distinct_customers_by_week(tables.tickets(spark, d)).collect():
        key = next(k for k in exact.groups if pd.Timestamp(k).date() == r.week_start)
        g = exact.get_group(key)
        assert r.visits == len(g)
        assert abs(r.customers - g.customer_id.dropna().nunique()) <= 0.05 * g.customer_id.dropna().nunique()


def test_baselines_without_broadcast_match(spark, data_root):
    t = tables.tickets(spark, f"{data_root}/odd")
    before = spark_rows(staffing.cell_rates(staffing.cell_date_stats(t)))[1]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ok, why = same_rows(spark_rows(staffing.cell_rates(staffing.cell_date_stats(t)))[1], before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ok, why


@pytest.mark.parametrize("keys", [["queue_name", "day_of_week", "hour"], ["location_name", "queue_name", "hour"]])
def test_plan_over_fewer_keys_matches_cell_model(spark, data_root, keys):
    d = f"{data_root}/sf0.01"
    plan = staffing.staffing_plan(tables.tickets(spark, d), keys=keys).collect()
    t = pd.read_parquet(f"{d}/tickets.parquet")
    done = t[t.status == "Completed"]
    assert plan
    for r in plan:
        args = {k: (r[k] if k in keys else None) for k in ("location_name", "queue_name", "day_of_week", "hour")}
        lam, mu = plan_model.rates(done, args["location_name"], args["queue_name"], args["day_of_week"], args["hour"])
        lowest, best, wait, status = plan_model.plan(lam, mu, 15, 49, "bound")
        assert (r.plan_status, r.min_staff, r.optimal_staff) == (status, lowest, best), (args, lam, mu)
        if lam is not None:
            assert r.arrival_rate == pytest.approx(lam) and r.service_rate == pytest.approx(mu)


def test_daily_series_with_some_keys_left_out(spark, data_root):
    t = tables.tickets(spark, f"{data_root}/sf0.001")
    keys = ["location_name", "day_of_week"]
    history = staffing.recent_history(t, keys=keys).where("location_name is not null and day_of_week is not null").toPandas()
    history = history[history.ticket_date.notna()]
    waits = history.groupby([*keys, "ticket_date"]).wait_mins.mean()
    got = staffing.wait_baseline(t, daily=True, keys=keys).toPandas().set_index([*keys, "ticket_date"]).avg_wait
    assert len(got) == len(waits) and ((got - waits.reindex(got.index)).abs().dropna() <= 0.0500001).all()
    arrivals = history.groupby(["location_name", "queue_name", "day_of_week", "hour", "ticket_date"]).size()
    counted = staffing.arrival_rate(t, daily=True, keys=keys).toPandas()
    assert sorted(counted.arrivals) == sorted(arrivals)
