"""The multi-server queue formula, as higher-order Spark SQL expressions.

For arrivals ``lam`` per hour, service rate ``mu`` per staff member per hour and
``c`` staff:

    rho = lam / (c * mu)                      load per server
    rho >= 1  ->  p_wait = 1, wait = 200 min, 'Unstable'
    otherwise, with a = lam / mu and B the Erlang B blocking probability,
        'bound'    : p_wait = B / (1 - rho)               (an upper bound, may exceed 1)
        'erlang_c' : p_wait = B / (1 - rho * (1 - B))     (textbook Erlang C)
        wait = 60 * p_wait / (c * mu - lam) minutes, 'Stable'

B comes from the recurrence B_0 = 1, B_n = a B_(n-1) / (n + a B_(n-1)), which
stays finite for any c (factorials overflow past 170).  It runs as Spark's
``aggregate`` over ``sequence(1, c)``: per row, JVM-side, no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODELS = ("bound", "erlang_c")
UNSTABLE_WAIT_MINS = 200.0


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def erlang_b_step(a: Column, b: Column, n: Column) -> Column:
    return a * b / (n + a * b)


def erlang_b(a: Column, c: Column) -> Column:
    """Erlang B for offered load ``a`` and ``c >= 1`` servers."""
    return F.aggregate(F.sequence(F.lit(1), c), F.lit(1.0).cast("double"),
                       lambda b, n: erlang_b_step(a, b, n))


def waiting_probability(b: Column, rho: Column, model) -> Column:
    """p_wait from Erlang B and the load; ``model`` is a model name or a column of names."""
    bound = b / (F.lit(1.0) - rho)
    erlang_c = b / (F.lit(1.0) - rho * (F.lit(1.0) - b))
    if isinstance(model, str):
        if model not in MODELS:
            return F.lit(None).cast("double")
        return erlang_c if model == "erlang_c" else bound
    return F.when(model == "erlang_c", erlang_c).when(model == "bound", bound)


def valid_inputs(lam: Column, mu: Column, c: Column) -> Column:
    return (lam.isNotNull() & mu.isNotNull() & c.isNotNull()
            & (c >= 1) & (mu > 0) & (lam >= 0))


def queue_metrics(lam: Column, mu: Column, c: Column, model="bound") -> Column:
    """Struct of rho, p_wait, wait_mins and status; all NULL for invalid inputs."""
    valid = valid_inputs(lam, mu, c)
    rho = lam / (c * mu)
    unstable = rho >= 1
    b = erlang_b(lam / mu, c)
    p_stable = waiting_probability(b, rho, model)
    w_stable = F.lit(60.0) * p_stable / (c * mu - lam)
    return F.struct(
        F.when(valid, rho).alias("rho"),
        F.when(valid, F.when(unstable, F.lit(1.0)).otherwise(p_stable)).alias("p_wait"),
        F.when(valid, F.when(unstable, F.lit(UNSTABLE_WAIT_MINS)).otherwise(w_stable)).alias("wait_mins"),
        F.when(valid, F.when(unstable, F.lit("Unstable")).otherwise(F.lit("Stable"))).alias("status"),
    )


def meets_target(metrics: Column, sla_mins) -> Column:
    """True when a queue_metrics struct is stable with a wait at most the target."""
    return F.coalesce((metrics["status"] == "Stable") & (metrics["wait_mins"] <= _as_col(sla_mins)), F.lit(False))


def first_staff_meeting_target(lam: Column, mu: Column, lowest: Column, highest, sla_mins, model="bound") -> Column:
    """Smallest staff count in [lowest, highest] that is stable with wait <= target.

    Returns a struct (staff, wait_mins), both NULL when no count qualifies.  The
    Erlang B recurrence first runs alone up to ``lowest - 1``; the search then
    carries it from ``lowest`` and, once a count qualifies, passes its state
    through untouched, so the cost is O(highest) cheap steps per row.  The values
    equal those of :func:`queue_metrics` for the same count.
    """
    highest = _as_col(highest)
    sla = _as_col(sla_mins)
    a = lam / mu
    first = F.greatest(lowest, F.lit(1))
    b_before = F.aggregate(F.sequence(F.lit(1), first - 1), F.lit(1.0).cast("double"),
                           lambda b, n: erlang_b_step(a, b, n))
    # sequence(1, 0) would count down; the recurrence starts at B_0 = 1 instead.
    b_start = F.when(first > 1, b_before).otherwise(F.lit(1.0))
    init = F.struct(b_start.alias("b"),
                    F.lit(None).cast("int").alias("staff"),
                    F.lit(None).cast("double").alias("wait_mins"))

    def step(state: Column, n: Column) -> Column:
        b = erlang_b_step(a, state["b"], n)
        rho = lam / (n * mu)
        p = waiting_probability(b, rho, model)
        wait = F.lit(60.0) * p / (n * mu - lam)
        hit = (rho < 1) & F.coalesce(wait <= sla, F.lit(False))
        checked = F.struct(b.alias("b"), F.when(hit, n).alias("staff"), F.when(hit, wait).alias("wait_mins"))
        return F.when(state["staff"].isNotNull(), state).otherwise(checked)

    searchable = (lam.isNotNull() & mu.isNotNull() & (mu > 0) & (lam >= 0) & lowest.isNotNull()
                  & highest.isNotNull() & (highest >= first) & sla.isNotNull())
    found = F.aggregate(F.sequence(first, F.greatest(highest, first)), init, step)
    return F.struct(F.when(searchable, found["staff"]).alias("staff"),
                    F.when(searchable, found["wait_mins"]).alias("wait_mins"))


def min_staff(lam: Column, mu: Column) -> Column:
    """Least whole staff count with capacity for the arrivals: ceil(lam / mu)."""
    return F.when(lam.isNotNull() & mu.isNotNull() & (mu != 0), F.ceil(lam / mu).cast("int"))
