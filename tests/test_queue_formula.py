"""The queue formula against hand-computed vectors, and properties of the staff search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from queuecast.functions import queueing
from queuecast.functions.rounding import round_half_even

VECTORS = [  # lam, mu, c, rho, bound p, bound wait, erlang_c p, erlang_c wait
    (2, 3, 1, 0.666667, 1.2, 72, 0.666667, 40),
    (2, 3, 2, 0.333333, 0.176471, 2.647059, 0.166667, 2.5),
    (10, 4, 2, 1.25, 1, 200, 1, 200),
    (10, 4, 3, 0.833333, 1.693002, 50.790068, 0.702247, 21.067416),
    (10, 4, 4, 0.625, 0.399776, 3.997761, 0.319857, 3.198567),
    (12, 4, 3, 1, 1, 200, 1, 200),
    (12, 4, 4, 0.75, 0.824427, 12.366412, 0.509434, 7.641509),
    (100, 4, 26, 0.961538, 3.158752, 47.381283, 0.7824, 11.735995),
    (100, 4, 27, 0.925926, 1.365072, 10.238042, 0.602959, 4.522192),
]


@pytest.fixture(scope="module")
def scenarios(spark):
    return spark.createDataFrame([(float(v[0]), float(v[1]), v[2]) for v in VECTORS], "lam double, mu double, c int")


@pytest.mark.parametrize("model,p_at,w_at", [("bound", 4, 5), ("erlang_c", 6, 7)])
def test_vectors(scenarios, model, p_at, w_at):
    m = queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c"), model)
    got = scenarios.select("lam", "mu", "c", m.alias("m")).collect()
    for row, v in zip(sorted(got, key=lambda r: (r.lam, r.mu, r.c)), sorted(VECTORS)):
        assert row.m.rho == pytest.approx(v[3], abs=1e-6)
        assert row.m.p_wait == pytest.approx(v[p_at], abs=1e-6)
        assert row.m.wait_mins == pytest.approx(v[w_at], abs=1e-6)
        assert row.m.status == ("Unstable" if v[3] >= 1 else "Stable")


def test_invalid_inputs_give_null(spark):
    df = spark.createDataFrame([(None, 3.0, 2), (2.0, 0.0, 2), (2.0, 3.0, 0), (2.0, 3.0, -1), (-1.0, 3.0, 2)],
                               "lam double, mu double, c int")
    got = df.select(queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c")).alias("m")).collect()
    assert all(r.m.rho is None and r.m.status is None for r in got)


def test_large_staff_counts_stay_finite(spark):
    df = spark.createDataFrame([(400.0, 2.5, 200)], "lam double, mu double, c int")
    m = df.select(queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c")).alias("m")).first().m
    assert m.status == "Stable" and 0 <= m.p_wait and m.wait_mins < 200


def test_search_matches_brute_force(spark):
    rows = [(float(lam), mu / 10.0) for lam in (1, 2, 5, 12, 22.5, 40, 100) for mu in (5, 14, 25, 28, 40)]
    df = spark.createDataFrame(rows, "lam double, mu double")
    lowest = queueing.min_staff(F.col("lam"), F.col("mu"))
    for model in queueing.MODELS:
        found = df.select("lam", "mu", lowest.alias("lo"),
                          queueing.first_staff_meeting_target(F.col("lam"), F.col("mu"), lowest, 49, 15, model)
                          .alias("f")).collect()
        cands = df.select("lam", "mu", F.explode(F.sequence(lowest, F.lit(49))).alias("c"))
        cands = cands.select("lam", "mu", "c", queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c"), model)
                             .alias("m")).where(queueing.meets_target(F.col("m"), 15))
        best = {(r.lam, r.mu): r for r in cands.groupBy("lam", "mu").agg(
            F.min("c").alias("c"), F.min_by("m.wait_mins", "c").alias("w")).collect()}
        for r in found:
            b = best.get((r.lam, r.mu))
            assert (r.f.staff, r.f.wait_mins) == ((b.c, b.w) if b else (None, None))


def test_bound_never_below_erlang_c(spark):
    df = spark.createDataFrame([(float(l), 3.0, c) for l in range(1, 30) for c in range(1, 15)],
                               "lam double, mu double, c int")
    b = queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c"), "bound")
    e = queueing.queue_metrics(F.col("lam"), F.col("mu"), F.col("c"), "erlang_c")
    bad = df.select(b.alias("b"), e.alias("e")).where("b.status = 'Stable' and b.p_wait < e.p_wait - 1e-12")
    assert bad.count() == 0


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.5, 0), (2.45, 1), (1.015, 2), (0.545, 2)], "x double, d int")
    got = [df.where(F.col("d") == d).select(round_half_even(F.col("x"), d).alias("r")).collect()
           for d in (0, 1, 2)]
    assert [r.r for r in got[0]] == [2.0]
    assert [r.r for r in got[1]] == [2.4]
    assert sorted(r.r for r in got[2]) == [0.55, 1.01]
