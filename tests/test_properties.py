"""Properties of the staffing plan that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from queuecast.functions import queueing
from queuecast.operators import staffing
from queuecast.sources import tables
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def t(spark, data_root):
    return tables.tickets(spark, f"{data_root}/odd").cache()


def test_stable_waits_fall_as_staff_rise(spark):
    df = spark.createDataFrame([(float(l), mu / 10.0) for l in (3, 17, 60) for mu in (12, 31)],
                               "lam double, mu double")
    rows = df.select("lam", "mu", F.explode(F.sequence(F.lit(1), F.lit(60))).alias("c"))
    for model in queueing.MODELS:
        m = rows.select("lam", "mu", "c", queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c"), model)
                        .alias("m")).where("m.status = 'Stable'").collect()
        by_pair = {}
        for r in m:
            by_pair.setdefault((r.lam, r.mu), []).append((r.c, r.m.wait_mins))
        for series in by_pair.values():
            waits = [w for _, w in sorted(series)]
            assert all(a > b for a, b in zip(waits, waits[1:]))


def test_one_cell_alone_equals_its_row_of_the_all_cells_plan(t):
    plan = staffing.staffing_plan(t).cache()
    for cell in plan.where("plan_status = 'ok'").orderBy(F.desc("arrival_rate")).limit(3).collect():
        alone = t.where((F.col("location_name") == cell.location_name) & (F.col("queue_name") == cell.queue_name)
                        & (F.col("day_of_week") == cell.day_of_week))
        row = staffing.staffing_plan(alone).where(F.col("hour") == cell.hour).collect()
        assert len(row) == 1 and row[0].asDict() == cell.asDict()


def test_repartitioning_changes_nothing(t):
    a = spark_rows(staffing.staffing_plan(t))[1]
    b = spark_rows(staffing.staffing_plan(t.repartition(13, "staff")))[1]
    ok, why = same_rows(a, b)
    assert ok, why


def test_one_fewer_than_optimal_misses_the_target(t):
    curve = staffing.staffing_curve(t)
    plan = staffing.staffing_plan(t).where("plan_status = 'ok'")
    prior = plan.join(curve, on=["location_name", "queue_name", "day_of_week", "hour"]).where(
        F.col("staff") == F.col("optimal_staff") - 1)
    assert prior.where("meets_sla").count() == 0
    last = plan.join(curve, on=["location_name", "queue_name", "day_of_week", "hour"]).where(
        F.col("staff") == F.col("optimal_staff"))
    assert last.where("meets_sla").count() == plan.where("min_staff <= 49").count()


def test_erlang_c_never_needs_more_staff(t):
    bound = staffing.staffing_plan(t).select("location_name", "queue_name", "day_of_week", "hour",
                                             F.col("optimal_staff").alias("b"), F.col("plan_status").alias("sb"))
    textbook = staffing.staffing_plan(t, model="erlang_c").select(
        "location_name", "queue_name", "day_of_week", "hour", F.col("optimal_staff").alias("e"),
        F.col("plan_status").alias("se"))
    both = bound.join(textbook, on=["location_name", "queue_name", "day_of_week", "hour"])
    assert both.where("sb = 'ok' and se = 'ok' and e > b").count() == 0


def test_small_staff_limit_makes_cells_infeasible(t):
    plan = staffing.staffing_plan(t, max_staff=1)
    statuses = {r.plan_status for r in plan.select("plan_status").distinct().collect()}
    assert "infeasible" in statuses
    assert plan.where("plan_status = 'infeasible' and optimal_staff is not null").count() == 0
