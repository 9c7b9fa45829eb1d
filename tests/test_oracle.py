"""Every report with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import duck_rows, same_rows, spark_rows
from tests.oracle_cases import CASES

TABLES = ["tickets", "ticket_feed", "roster", "queue_scenarios", "staffing_requests"]
SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for sf in SCALES:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"create view {t} as select * from read_parquet('{data_root}/{sf}/{t}.parquet')")
        cons[sf] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, data_root, name, sf):
    report, sql = CASES[name]
    columns, got = spark_rows(report(spark, f"{data_root}/{sf}"))
    expected = duck_rows(duck[sf], sql, columns)
    ok, why = same_rows(got, expected)
    assert ok, f"{name} at {sf}: {why}"
