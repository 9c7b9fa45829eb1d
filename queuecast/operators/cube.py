"""The dashboard's headline figures for every choice of its location, queue and week filters, in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, distinct_count, if_known, is_done, wait

FILTERS = ["location_name", "queue_name", "week_start"]


def dashboard_cube(t: DataFrame) -> DataFrame:
    """One row per choice of location, queue and week with any ticket; NULL means that the filter is left open.

    Medians and distinct counts cannot be added up from finer figures.  So each
    ticket is first reduced to the two facts they need, its wait and its staff
    member, and equal facts of a (location, queue, week) are counted together.
    Only these counted facts are repeated for the eight combinations of
    filters; the median then weighs every distinct wait by its count.  Rows with
    a NULL name or week count only where that filter is open.
    """
    t = complete_columns(t, *FILTERS)
    done = is_done()
    served_wait, served_by = F.when(done, wait()), F.when(done, F.col("staff"))
    facts = F.array(
        F.struct(F.lit(1).alias("tickets"), done.cast("int").alias("completed"), served_wait.alias("wait"),
                 F.lit(None).cast("string").alias("staff"), F.col("initial_position").alias("position")),
        F.struct(F.lit(0).alias("tickets"), F.lit(0).alias("completed"), F.lit(None).cast("double").alias("wait"),
                 served_by.alias("staff"), F.lit(None).cast("int").alias("position")))
    counted = (t.select(*FILTERS, F.inline(facts)).where((F.col("tickets") == 1) | F.col("staff").isNotNull())
               .groupBy(*FILTERS, "wait", "staff")
               .agg(F.sum("tickets").alias("tickets"), F.sum("completed").alias("completed"), F.max("position").alias("position")))
    cube = counted.cube(*FILTERS).agg(
        F.sum("tickets").alias("tickets"), F.sum("completed").alias("completed"),
        if_known(t, "staff", distinct_count("staff")).alias("staff_count"),
        F.percentile("wait", F.lit(0.5), F.when(F.col("wait").isNotNull(), F.col("completed")).otherwise(F.lit(0))).alias("median_wait"),
        F.max("position").alias("peak_queue"),
        *[F.grouping(c).alias(f"open_{c}") for c in FILTERS])
    # a NULL that is not an open filter is a missing value, which no choice can name
    named = [(F.col(f"open_{c}") == 1) | F.col(c).isNotNull() for c in FILTERS]
    return (cube.where(named[0] & named[1] & named[2])
            .select(*FILTERS, "tickets", "completed", (F.lit(100.0) * F.col("completed") / F.col("tickets")).alias("completion_rate"),
                    "staff_count", "median_wait", "peak_queue"))


# Reference SQL (DuckDB): the figures of each combination of filters from the ticket rows directly.

def _choice_sql(chosen: list[str]) -> str:
    keys = [c if c in chosen else f"null as {c}" for c in FILTERS]
    known = " and ".join([f"{c} is not null" for c in chosen] or ["true"])
    return f"""
select {', '.join(keys)}, count(*) as tickets, count(*) filter (where status = 'Completed') as completed,
       100.0 * count(*) filter (where status = 'Completed') / count(*) as completion_rate,
       count(distinct staff) filter (where status = 'Completed') as staff_count,
       median(case when status = 'Completed' and not isnan(wait_mins) then wait_mins end) as median_wait,
       max(initial_position) as peak_queue
from tickets where {known} {'group by ' + ', '.join(chosen) if chosen else 'having count(*) > 0'}
"""


DASHBOARD_CUBE_SQL = " union all ".join(
    _choice_sql([c for place, c in enumerate(FILTERS) if number >> place & 1]) for number in range(8))
