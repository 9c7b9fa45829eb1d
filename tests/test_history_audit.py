"""Exact repeats in the ticket history are found without moving or grouping whole rows."""

from __future__ import annotations

from queuecast.operators.audit import ticket_history_audit
from queuecast.schema import TICKET_COLUMNS, TICKET_SCHEMA


def _row(**values):
    return tuple(values.get(name) for name in TICKET_COLUMNS)


def test_repeats_are_judged_by_value_and_whole_rows_are_not_shuffled(spark):
    rows = [_row(ticket_id=1, wait_mins=float("nan")), _row(ticket_id=1, wait_mins=float("nan")),
            _row(ticket_id=2, total_mins=0.0), _row(ticket_id=2, total_mins=-0.0),
            # the same text in neighbouring columns, and a text divided otherwise
            _row(ticket_id=3, status="a"), _row(ticket_id=3, source="a"),
            _row(ticket_id=4, status="ab", source="c"), _row(ticket_id=4, status="a", source="bc")]
    audit = ticket_history_audit(spark.createDataFrame(rows, TICKET_SCHEMA))
    found = {row.fault: row.failing_rows for row in audit.collect()}
    assert found["repeated_row"] == 2 and found["bad_wait"] == 2 and found["missing_week"] == 8
    plan = audit._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("customer_id" in line for line in shuffles)
