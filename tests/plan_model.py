"""A plain-Python model of the staffing plan for one cell, used to check the Spark jobs."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

WEEKS = 4


def service_minutes(s):
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return None
    if not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", s):
        return None
    return float(s.strip())


def rates(done: pd.DataFrame, loc, queue, day, hour):
    """(arrival_rate, service_rate) of a cell from served tickets, None where undefined.

    A key given as None is not filtered on; without a weekday there is no week limit.
    """
    g = done
    for col, value in (("location_name", loc), ("queue_name", queue), ("day_of_week", day)):
        if value is not None:
            g = g[g[col] == value]
    if day is not None:
        g = g[g.week_start.notna()]
        weeks = sorted(g.week_start.unique(), reverse=True)[:WEEKS]
        g = g[g.week_start.isin(weeks)]
    hist = g[g.hour == hour] if hour is not None else g
    if hist.empty:
        return None, None
    svc = [v for v in (service_minutes(s) for s in hist.service_mins) if v is not None]
    mean = sum(svc) / len(svc) if svc else None
    mu = float(np.rint(60.0 / mean * 10) / 10) if mean else None
    dated = hist.dropna(subset=["location_name", "queue_name", "ticket_date", "hour"])
    counts = dated.groupby(["location_name", "queue_name", "ticket_date", "hour"]).size()
    lam = float(counts.mean()) if len(counts) else None
    return lam, mu


def wait_at(lam, mu, c, model):
    rho = lam / (c * mu)
    if rho >= 1:
        return None
    a, b = lam / mu, 1.0
    for n in range(1, c + 1):
        b = a * b / (n + a * b)
    p = b / (1 - rho) if model == "bound" else b / (1 - rho * (1 - b))
    return 60.0 * p / (c * mu - lam)


def plan(lam, mu, sla, max_staff, model):
    """(min_staff, optimal_staff, expected_wait, status)."""
    if lam is None or mu is None or mu == 0:
        return None, None, None, "insufficient_data"
    lowest = math.ceil(lam / mu)
    for c in range(max(lowest, 1), max_staff + 1):
        w = wait_at(lam, mu, c, model)
        if w is not None and w <= sla:
            return lowest, c, w, "ok"
    return lowest, None, None, "infeasible"
