"""Forecasts from earlier weeks: served arrivals per staffing cell, and each visitor's wait on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, is_done, not_null, wait
from queuecast.schema import CELL

# How much the newest week counts against the weeks before it; 1 repeats the newest week.
SMOOTHING = (1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.08)
TRIAL_WEEKS = 6
# Earlier waits that a location needs at a place in the queue before its own median counts.
LEAST_WAITS = 30


def _weights(age, oldest):
    """Exponential weights of a week ``age`` weeks before the newest, for each degree of smoothing; they add up to 1."""
    return {f"f{n}": F.lit(a) * F.pow(F.lit(1 - a), age) / (1 - F.pow(F.lit(1 - a), oldest + 1)) if a < 1 else (age == 0).cast("double")
            for n, a in enumerate(SMOOTHING)}


def demand_forecast(t: DataFrame, trial_weeks: int = TRIAL_WEEKS) -> DataFrame:
    """Served arrivals expected per cell in the latest known week and in the week after it.

    The forecast is an exponentially weighted mean of the cell's weekly counts,
    weeks without a ticket counting as 0.  How fast older weeks fade is not
    fixed: each degree of smoothing first forecasts the ``trial_weeks`` weeks
    before the target from what was known then, over all cells, and the one
    with the least squared error is used; without such weeks, the newest week
    is repeated.  Nothing of a target week or later enters its forecast.

    Tickets are counted once per cell and week.  Each count is then dealt to
    the few target weeks it helps to forecast, all by equality on the week.
    """
    t = complete_columns(t, *CELL, "week_start")
    weekly = (t.where(is_done() & not_null(*CELL, "week_start")).groupBy(*CELL, "week_start")
              .agg(F.count(F.lit(1)).alias("n")))
    # Weeks are a short list, bounded by the calendar: windows over them never see tickets.
    weeks = weekly.select("week_start").distinct()
    every = Window.partitionBy()
    first, latest = F.min("week_start").over(every), F.max("week_start").over(every)
    back = F.sequence(F.lit(-trial_weeks - 1), F.lit(1))
    targets = (weeks.select("week_start", first.alias("first_week"), latest.alias("latest_week"))
               .select("*", F.explode(F.transform(back, lambda n: F.date_add("latest_week", n * 7))).alias("target_week"))
               .where((F.col("week_start") <= F.col("target_week")) & (F.col("first_week") < F.col("target_week"))))
    weeks_before = lambda day: F.floor((F.datediff("target_week", day) - 1) / 7)
    roles = targets.select("week_start", "target_week", "latest_week", weeks_before("week_start").alias("age"), weeks_before("first_week").alias("oldest"))

    known = F.col("age") >= 0
    weighted = _weights(F.col("age"), F.col("oldest"))
    cells = (weekly.join(roles, "week_start").groupBy(*CELL, "target_week", "latest_week")
             .agg(F.count_if(known).alias("weeks_known"), F.coalesce(F.sum(F.when(F.col("week_start") == F.col("target_week"), F.col("n"))), F.lit(0)).alias("actual"),
                  *[F.coalesce(F.sum(F.when(known, F.col("n") * w)), F.lit(0.0)).alias(name) for name, w in weighted.items()])
             .where(F.col("weeks_known") > 0))

    errors = cells.where(F.col("target_week") <= F.col("latest_week")).groupBy("target_week").agg(
        *[F.sum(F.pow(F.col(name) - F.col("actual"), 2)).alias(name) for name in weighted])
    # the trials of a target are the weeks just before it; errors has one row per target week
    trials = (errors.select(F.col("target_week").alias("tried"), *weighted)
              .withColumn("target_week", F.explode(F.transform(F.sequence(F.lit(1), F.lit(trial_weeks)), lambda n: F.date_add("tried", n * 7))))
              .groupBy("target_week").agg(F.array(*[F.sum(name) for name in weighted]).alias("errors")))
    best = trials.select("target_week", (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("best"))
    forecast = F.get(F.array(*weighted), F.coalesce(F.col("best"), F.lit(0)))
    return (cells.where(F.col("target_week") >= F.col("latest_week")).join(F.broadcast(best), "target_week", "left")
            .select("target_week", *CELL, forecast.alias("forecast"),
                    F.when(F.col("target_week") == F.col("latest_week"), F.col("actual")).alias("actual")))


def predict_wait_at_arrival(t: DataFrame, least_waits: int = LEAST_WAITS) -> DataFrame:
    """Every ticket of the latest week with the wait to expect on arrival, beside the recorded one.

    Visitors are told the median wait of those served in earlier weeks from the
    same place in the queue: at their own location if it has ``least_waits`` of
    them, else anywhere, and the median of all where the place is unknown or
    new.  Nothing recorded in the latest week enters a prediction.  Without an
    earlier wait there are no rows.
    """
    t = complete_columns(t, "week_start")
    latest = t.agg(F.max("week_start")).scalar()
    known = t.where((F.col("week_start") < latest) & is_done()).select("location_name", "initial_position", wait().alias("w")).where("w is not null")
    anywhere = known.groupBy("initial_position").agg(F.median("w").alias("anywhere"))
    local = (known.groupBy("location_name", "initial_position").agg(F.median("w").alias("local"), F.count(F.lit(1)).alias("waits"))
             .where(F.col("waits") >= least_waits).drop("waits"))
    expected = F.coalesce("local", "anywhere", known.agg(F.median("w")).scalar())
    return (t.where(F.col("week_start") == latest).join(anywhere, "initial_position", "left").join(local, ["location_name", "initial_position"], "left")
            .withColumn("predicted_wait", expected).where("predicted_wait is not null")
            .withColumn("predicted_wait", F.greatest("predicted_wait", F.lit(0.0)))
            .select("ticket_id", "status", "location_name", "queue_name", "created_at", "initial_position", "predicted_wait", wait().alias("wait_mins")))
