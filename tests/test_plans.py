"""Physical-plan checks: built-in operators only, no single-partition step over ticket rows, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from queuecast import jobs
from tests.oracle_cases import CASES

BATCH_REPORTS = sorted(set(CASES) | {"answer_staffing_requests", "staffing_plan_backtest",
                                     "approx_wait_quantiles_by_cell", "approx_distinct_customers_by_week",
                                     "approx_median_wait_by_week", "quarantine_ticket_feed", "feed_file_audit",
                                     "staffing_gap_vs_roster", "prepare_tickets", "read_tickets"})


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _report(name):
    return getattr(jobs, f"{name}_report")


def _single_partition_over_rows(text: str) -> list[str]:
    """Single-partition exchanges whose input reaches a file scan before any aggregation or limit."""
    lines = text.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            d = len(below) - len(below.lstrip(" :+-"))
            if d <= depth:
                break
            if re.search(r"HashAggregate|TakeOrderedAndProject|GlobalLimit|InMemoryTableScan|Scan ExistingRDD", below):
                break
            if "FileScan" in below:
                bad.append(line.strip())
                break
    return bad


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_batch_reports_use_builtin_operators_only(spark, data_root, name):
    text = plan_text(_report(name)(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", text), name
    assert not _single_partition_over_rows(text), name


def test_narrow_report_reads_only_its_columns(spark, data_root):
    text = plan_text(jobs.weekly_trend_report(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["staff", "status", "wait_mins", "week_start"]
    assert "IsNotNull(week_start)" in text


def test_staffing_plan_broadcasts_only_small_keys(spark, data_root):
    text = plan_text(jobs.staffing_plan_erlang_c_report(spark, f"{data_root}/sf0.001"))
    assert "BroadcastExchange" in text and "SortMergeJoin" not in text
