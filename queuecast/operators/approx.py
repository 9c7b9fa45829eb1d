"""Sketch-based statistics for histories too large for exact medians and distinct counts.

``percentile_approx`` (a Greenwald-Khanna summary per group, merged map-side)
returns an actual value whose rank is within ``n / accuracy`` of the target,
in every group separately; ``approx_count_distinct`` is HyperLogLog++.
Both use bounded memory per group whatever the group's size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, if_known, is_done, not_null, wait
from queuecast.schema import CELL

# Rank error bound of 1 / PERCENTILE_ACCURACY of the group size (0.01%).
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01


def approx_wait_quantiles_by_cell(t: DataFrame) -> DataFrame:
    """Per staffing cell: exact count and approximate 50th, 90th and 99th percentile waits of served tickets."""
    t = complete_columns(t, *CELL)
    w = wait()
    q = F.percentile_approx(w, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (t.where(is_done() & not_null(*CELL) & w.isNotNull())
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*CELL, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_customers_by_week(t: DataFrame) -> DataFrame:
    """Per week: estimated distinct customers and the exact number of visits."""
    t = complete_columns(t, "week_start")
    return (t.where(F.col("week_start").isNotNull()).groupBy("week_start")
            .agg(if_known(t, "customer_id", F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")).alias("customers"),
                 F.count(F.lit(1)).alias("visits")))


def approx_median_wait_by_week(t: DataFrame) -> DataFrame:
    """Per week: exact number of served waits and an approximate median."""
    t = complete_columns(t, "week_start")
    w = wait()
    return (t.where(is_done() & F.col("week_start").isNotNull() & w.isNotNull()).groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(w, 0.5, PERCENTILE_ACCURACY).alias("median_wait")))
