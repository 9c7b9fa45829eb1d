"""Faults in the ticket history that reports would silently miscount or leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.calendar import weekday_name
from queuecast.functions.digest import row_digest
from queuecast.functions.parsing import DECIMAL_LAYOUT
from queuecast.operators.common import complete_columns, if_known
from queuecast.schema import DONE_STATUS


def row_faults() -> dict[str, tuple[str, Column]]:
    """Each fault that a single row can show: the column it lies in and a condition (NULL counts as no fault)."""
    wait, service = F.col("wait_mins"), F.col("service_mins").cast("string")
    return {
        "missing_ticket_id": ("ticket_id", F.col("ticket_id").isNull()),
        "missing_week": ("week_start", F.col("week_start").isNull()),
        "status_spelling": ("status", (F.col("status") != DONE_STATUS) & (F.lower(F.trim("status")) == DONE_STATUS.lower())),
        "hour_mismatch": ("created_at", F.col("hour") != F.hour("created_at")),
        "weekday_mismatch": ("created_at", F.col("day_of_week") != weekday_name(F.col("created_at"))),
        "completed_before_created": ("completed_at", F.col("completed_at") < F.col("created_at")),
        "bad_wait": ("wait_mins", F.isnan(wait) | (wait < 0)),
        "bad_service_time": ("service_mins", (service != "") & ~service.rlike(DECIMAL_LAYOUT)),
    }


def ticket_history_audit(t: DataFrame) -> DataFrame:
    """Rows with each kind of fault and their share of all rows; every fault has a row, also in an empty table.

    Exact repeats are found by comparing short digests of whole rows, with NULL
    equal to NULL and NaN to NaN, so no task has to hold the rows themselves.
    The other faults are plain counts over a second scan.
    """
    t, faults = complete_columns(t), row_faults()
    different = t.select(row_digest(t.columns).alias("digest")).select("digest.*").distinct().agg(F.count("*").alias("different"))
    counts = t.agg(F.count("*").alias("rows"), *[
        if_known(t, column, F.count_if(fault)).alias(name) for name, (column, fault) in faults.items()])
    counts = counts.crossJoin(different).withColumn("repeated_row", F.col("rows") - F.col("different"))
    names = ["repeated_row", *faults]
    return counts.select("rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("fault"), F.col(name).alias("failing_rows")) for name in names]))).select(
        "fault", "failing_rows", F.try_divide(F.col("failing_rows"), F.col("rows")).alias("share"))


TICKET_HISTORY_AUDIT_SQL = """
with faults as (
  select 'repeated_row' as fault, (select count(*) from tickets) - (select count(*) from (select distinct * from tickets)) as n
  union all select 'missing_ticket_id', count(*) from tickets where ticket_id is null
  union all select 'missing_week', count(*) from tickets where week_start is null
  union all select 'status_spelling', count(*) from tickets where status <> 'Completed' and lower(trim(status)) = 'completed'
  union all select 'hour_mismatch', count(*) from tickets where hour <> extract(hour from created_at)
  union all select 'weekday_mismatch', count(*) from tickets where day_of_week <> dayname(created_at)
  union all select 'completed_before_created', count(*) from tickets where completed_at < created_at
  union all select 'bad_wait', count(*) from tickets where isnan(wait_mins) or wait_mins < 0
  union all select 'bad_service_time', count(*) from tickets
    where service_mins <> '' and not regexp_matches(service_mins, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$'))
select fault, n as failing_rows, n / nullif((select count(*) from tickets), 0) as share from faults
"""
