"""Column helpers used across the ticket analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.calendar import weekday_name
from queuecast.functions.parsing import as_minutes, no_nan
from queuecast.schema import DONE_STATUS, TICKET_COLUMNS, TICKET_FIELDS


def is_done() -> Column:
    """Served ticket: status exactly 'Completed' (NULL and other spellings are not)."""
    return F.coalesce(F.col("status") == F.lit(DONE_STATUS), F.lit(False))


def wait() -> Column:
    """Minutes waited, NaN as NULL."""
    return no_nan(F.col("wait_mins"))


def service_minutes(df: DataFrame) -> Column:
    """Service minutes as a number, from text or a numeric column."""
    return as_minutes(df, "service_mins")


def completion_hour(df: DataFrame) -> Column:
    """Clock hour of completion: the stored ``hour_completed`` or the hour of ``completed_at``."""
    if "hour_completed" in df.columns:
        return F.col("hour_completed")
    return F.hour("completed_at")


def distinct_count(c) -> Column:
    """Exact number of distinct non-null values, for small domains such as staff handles or hours.

    ``count_distinct`` next to other aggregates makes Spark re-aggregate per
    (group, value) and keep every other aggregate's buffer per pair, which is
    costly beside an exact median.  A set per group is bounded by the number of
    distinct values (the staff roster, 24 hours), not by the number of rows,
    and merges map-side.
    """
    return F.size(F.collect_set(c)).cast("bigint")


def not_null(*names: str) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def complete_columns(t: DataFrame, *keys: str) -> DataFrame:
    """``t`` with every ticket column, whichever of them its export carries, for an analysis that needs ``keys``.

    An absent ``hour`` or ``day_of_week`` is read from ``created_at``, and
    without a status every ticket counts as served.  Any other absent column is
    NULL, and so are the results that measure it (``if_known``).  An absent key
    leaves nothing to group by and is an error.
    """
    present = set(t.columns)
    absent = [name for name in TICKET_COLUMNS if name not in present]
    if not absent:
        return t
    derived = {"hour": F.hour("created_at"), "day_of_week": weekday_name(F.col("created_at"))} if "created_at" in present else {}
    missing = [name for name in keys if name not in present and name not in derived]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")
    types = dict(TICKET_FIELDS)
    filled = []
    for name in absent:
        if name in derived:
            filled.append(derived[name].alias(name))
        elif name == "status":
            filled.append(F.lit(DONE_STATUS).alias(name))
        else:
            filled.append(F.lit(None).cast(types[name]).alias(name, metadata={"absent": True}))
    return t.select("*", *filled)


def if_known(t: DataFrame, name: str, value: Column) -> Column:
    """``value``, or NULL when ``complete_columns`` had to fill in column ``name``: what was not exported is not 0."""
    return F.when(F.lit(not t.schema[name].metadata.get("absent", False)), value)
