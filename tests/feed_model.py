"""A plain pandas model of the feed rules, written row by row, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

from queuecast.schema import MISSING_TOKENS, PREPARED_TYPES, TICKET_COLUMNS

TOKENS = set(MISSING_TOKENS)


def clean(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return None if v in TOKENS else v


def strict_ts(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def strict_date(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def lenient_int(s, bits):
    if s is None or not re.fullmatch(r"\s*[+-]?\d+\s*", s):
        return None
    v = int(s.strip())
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def lenient_float(s):
    if s is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*", s):
        return None
    return float(s.strip())


def typed(name, s, keep_text=()):
    if name in keep_text:
        return s
    kind = PREPARED_TYPES[name].typeName()
    if kind == "timestamp_ntz":
        return strict_ts(s)
    if kind == "date":
        return strict_date(s)
    if kind == "long":
        return lenient_int(s, 64)
    if kind == "integer":
        return lenient_int(s, 32)
    if kind == "double":
        return lenient_float(s)
    return s


def reason(rec):
    if rec["created_at"] is not None and strict_ts(rec["created_at"]) is None:
        return "bad_created_at"
    if rec["ticket_date"] is not None and strict_date(rec["ticket_date"]) is None:
        return "bad_ticket_date"
    return None


def lines(feed: pd.DataFrame) -> list[dict]:
    out = []
    for rec in feed.drop_duplicates(["file_name", "line_no"]).to_dict("records"):
        r = {k: (clean(v) if k in TICKET_COLUMNS else v) for k, v in rec.items()}
        r["reason"] = reason(r)
        out.append(r)
    return out
