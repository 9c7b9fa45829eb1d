"""Edge cases: empty input, a single week, zero service time, all-NULL waits, ties, flat fits, tight limits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from queuecast import jobs
from queuecast.operators import overview, roster, staff, staffing, timing
from queuecast.schema import ROSTER_SCHEMA
from tests.fixtures import tickets_small

CELL = "location_name = 'North' and queue_name = 'Coaching' and day_of_week = 'Monday' and hour = 11"


@pytest.fixture(scope="module")
def t(spark):
    return tickets_small(spark).cache()


@pytest.fixture(scope="module")
def empty(t):
    return t.where(F.lit(False))


@pytest.mark.parametrize("op", [overview.weekly_trend, overview.source_mix, overview.top_queues, timing.hourly_flow,
                                timing.volume_heatmap, timing.hourly_volume, staff.supply_demand_trend,
                                staff.staff_hour_bands, staffing.staffing_plan, staffing.staffing_curve,
                                staffing.staffing_plan_backtest, overview.kpi_scorecard_by_scope])
def test_empty_input_gives_no_rows(empty, op):
    assert op(empty).count() == 0


def test_empty_input_kpis_and_distribution(empty):
    k = overview.kpi_completed(empty).collect()
    assert len(k) == 1 and k[0].value is None and k[0].delta is None
    d = timing.wait_distribution(empty).first()
    assert d["count"] == 0 and d.mean is None and d.p50 is None


def test_empty_roster_still_has_seven_days(spark):
    slots = roster.roster_slots(spark.createDataFrame([], ROSTER_SCHEMA))
    days = roster.slots_by_day(slots).orderBy("day_num").collect()
    assert [d.day_of_week for d in days][:2] == ["Monday", "Tuesday"] and all(d.slots == 0 for d in days)


def test_single_week_has_no_previous(t):
    one = t.where(F.col("week_start") == "2024-01-08")
    k = overview.kpi_completion_rate(one).first()
    assert k.value == 100 and k.previous is None and k.delta is None
    p = overview.kpi_peak_queue(one).first()
    assert p.previous is None and p.delta is None


def test_zero_service_time_is_insufficient_data(t):
    zero = t.withColumn("service_mins", F.when(F.col("service_mins").isNotNull(), F.lit("0")))
    row = staffing.staffing_plan(zero).where(CELL).first()
    assert row.service_rate is None and row.plan_status == "insufficient_data"
    assert row.min_staff is None and row.optimal_staff is None


def test_all_null_waits_give_null_baseline(t):
    row = staffing.staffing_plan(t.withColumn("wait_mins", F.lit(None).cast("double"))).where(CELL).first()
    assert row.avg_wait is None and row.plan_status == "ok"


def test_junk_and_padded_service_minutes(t):
    junk = t.withColumn("service_mins", F.when(F.col("ticket_id") == 2, F.lit(" 20 "))
                        .when(F.col("ticket_id") == 3, F.lit("1,5")).otherwise(F.col("service_mins")))
    rate = staffing.service_rate(junk).where(CELL).first().service_rate
    # Tickets 2, 5, 6 and 9 give 20, 10, 20 and 20 minutes; '1,5' is not a number.
    assert rate == pytest.approx(3.4)


def test_ties_break_by_name(spark, t):
    tied = t.withColumn("service_type", F.when(F.col("ticket_id") <= 6, F.lit("B")).otherwise(F.lit("A")))
    top = overview.top_service_types(tied, k=1).collect()
    assert [(r.service_type, r.volume) for r in top] == [("A", 6)]


def test_flat_staff_counts_give_no_line(t):
    flat = t.withColumn("staff", F.lit("solo"))
    assert staff.supply_demand_trend(flat).where("slope is not null").count() == 0


def test_min_staff_above_limit_is_infeasible(t):
    busy = t.withColumn("service_mins", F.lit("600"))
    row = staffing.staffing_plan(busy, max_staff=49).where(CELL).first()
    assert row.min_staff > 0 and row.plan_status in ("ok", "infeasible")
    tight = staffing.staffing_plan(busy, max_staff=0).where(CELL).first()
    assert tight.plan_status == "infeasible" and tight.optimal_staff is None


def test_gap_between_weeks_uses_weeks_present(t):
    gap = t.where(F.col("week_start") != "2024-01-15")
    hist = staffing.recent_history(gap).where(CELL)
    assert sorted(r.ticket_id for r in hist.collect()) == [1, 2, 3, 5, 6, 7, 9]


def test_requests_with_bad_fields(spark, t):
    # Made-up planning-form requests: valid, no hour, unknown model, lowercase weekday, a repeat.
    req = spark.createDataFrame(
        [(1, None, "North", "Coaching", "Monday", 11, 15, None, None),
         (2, None, "North", "Coaching", "Monday", None, 15, None, None),
         (3, None, "North", "Coaching", "Monday", 11, 15, None, "magic"),
         (4, None, "North", "Coaching", "monday", 11, 15, None, "erlang_c"),
         (5, None, "North", "Coaching", "Monday", 11, 15, None, None)],
        "request_id long, requested_at timestamp_ntz, location_name string, queue_name string, day_of_week string,"
        " hour int, sla_mins int, max_staff int, model string")
    got = {r.request_id: r for r in staffing.answer_staffing_requests(req, t).collect()}
    assert got[1].plan_status == "ok" and got[1].optimal_staff == 2
    assert got[2].plan_status == got[3].plan_status == "invalid_request"
    assert got[4].plan_status == "insufficient_data" and got[4].arrival_rate is None
    assert got[5].asDict() | {"request_id": 1} == got[1].asDict()


def test_jobs_module_has_a_report_per_name():
    names = [n for n in dir(jobs) if n.endswith("_report")]
    assert len(names) >= 80


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    yield lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scorecard_without_broadcast_matches(spark, data_root, no_broadcast):
    from queuecast.sources import tables
    from tests.compare import same_rows, spark_rows
    t = tables.tickets(spark, f"{data_root}/odd")
    before = spark_rows(overview.kpi_scorecard_by_scope(t))[1]
    no_broadcast()
    ok, why = same_rows(spark_rows(overview.kpi_scorecard_by_scope(t))[1], before)
    assert ok, why


def test_no_week_column_makes_every_row_latest(t):
    lw = overview.latest_weeks(t.drop("week_start")).collect()
    assert len(lw) == 1 and lw[0].recency == 1 and lw[0].total == 12 and lw[0].completed == 9
    k = overview.kpi_completed(t.drop("week_start")).first()
    assert k.value == 9 and k.previous is None
