"""Workload bands for hourly completion counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Completions per staff member and hour: 0 is idle, 1 to 9 low, 10 or more high.
HIGH_FROM = 10


def workload_band(tickets: Column) -> Column:
    return (F.when(tickets == 0, F.lit("idle"))
            .when((tickets >= 1) & (tickets < HIGH_FROM), F.lit("low"))
            .when(tickets >= HIGH_FROM, F.lit("high")))
