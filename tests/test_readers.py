"""CSV and Parquet exports read back exactly, binding columns by header name."""

from __future__ import annotations

import csv
import os

import pandas as pd
from pyspark.sql import functions as F

from queuecast.operators.roster import roster_slots
from queuecast.plans.ingest import ingest_feed_batch
from queuecast.schema import ROSTER_COLUMNS, TICKET_COLUMNS
from queuecast.sources import tables
from queuecast.sources.roster import read_roster
from queuecast.sources.tickets import combine_exports, read_tickets
from tests.compare import same_rows, spark_rows


def _write_csv_parts(frame: pd.DataFrame, folder: str, parts: int, columns) -> None:
    for i in range(parts):
        part = frame.iloc[i::parts]
        # Column order differs per file, so only binding by header name reads them right.
        cols = list(columns) if i % 2 == 0 else list(reversed(columns))
        path = os.path.join(folder, f"export {i} a.csv")
        part[cols].to_csv(path, index=False, na_rep="", quoting=csv.QUOTE_MINIMAL)


def test_roster_csv_and_parquet_read_the_same_rows(spark, data_root, scratch):
    src = f"{data_root}/odd/roster.parquet"
    expected = spark_rows(tables.roster(spark, f"{data_root}/odd"))[1]
    frame = pd.read_parquet(src)
    for c in ROSTER_COLUMNS[5:]:
        frame[c] = frame[c].astype("Int64")
    _write_csv_parts(frame, scratch, 3, ROSTER_COLUMNS)
    got = read_roster(spark, scratch, fmt="csv")
    assert got.columns == ROSTER_COLUMNS
    ok, why = same_rows(spark_rows(got)[1], expected)
    assert ok, why
    pq = os.path.join(scratch, "parquet")
    os.makedirs(pq)
    for i in range(3):
        frame.iloc[i::3].to_parquet(os.path.join(pq, f"part-{i}.parquet"), index=False)
    ok, why = same_rows(spark_rows(read_roster(spark, [pq], fmt="parquet"))[1], expected)
    assert ok, why


def test_ticket_csv_export_reads_as_text_with_tokens_as_null(spark, data_root, scratch):
    feed = pd.read_parquet(f"{data_root}/odd/ticket_feed.parquet")
    _write_csv_parts(feed, scratch, 4, TICKET_COLUMNS)
    got = read_tickets(spark, scratch, fmt="csv", multiline=True)
    expected = read_tickets(spark, f"{data_root}/odd/ticket_feed.parquet", fmt="parquet")
    assert got.columns == TICKET_COLUMNS == expected.columns
    ok, why = same_rows(spark_rows(got)[1], spark_rows(expected)[1])
    assert ok, why


def test_single_layout_exports_bind_by_name(spark, data_root, scratch):
    frame = pd.read_parquet(f"{data_root}/odd/roster.parquet")
    for c in ROSTER_COLUMNS[5:]:
        frame[c] = frame[c].astype("Int64")
    paths = []
    for i in range(3):
        path = os.path.join(scratch, f"same-{i}.csv")
        frame.iloc[i::3][list(reversed(ROSTER_COLUMNS))].to_csv(path, index=False, na_rep="")
        paths.append(path)
    ok, why = same_rows(spark_rows(read_roster(spark, paths, fmt="csv"))[1],
                        spark_rows(tables.roster(spark, f"{data_root}/odd"))[1])
    assert ok, why


def test_tokens_match_exactly(spark):
    # Made-up export rows: each field tests one token rule.
    rows = [("NA", " NA", "Null", "nan", "", "#N/A N/A")]
    df = spark.createDataFrame(rows, "status string, source string, service_type string, staff string, "
                                     "customer_id string, meet_method string")
    from queuecast.functions.parsing import null_tokens
    got = df.select([null_tokens(F.col(c)).alias(c) for c in df.columns]).first()
    assert (got.status, got.source, got.service_type, got.staff, got.customer_id, got.meet_method) == (
        None, " NA", "Null", None, None, None)


def test_long_roster_keeps_nulls_and_repeats(spark, data_root):
    wide = tables.roster(spark, f"{data_root}/odd")
    slots = roster_slots(wide)
    frame = pd.read_parquet(f"{data_root}/odd/roster.parquet")
    days = ROSTER_COLUMNS[5:]
    assert slots.count() == int(sum((frame[d] == 1).sum() for d in days))


def test_roster_files_may_differ_in_flag_width(spark, data_root, scratch):
    frame = pd.read_parquet(f"{data_root}/odd/roster.parquet")
    for i, width in enumerate(("Int32", "Int64")):
        part = frame.iloc[i::2].astype({day: width for day in ROSTER_COLUMNS[5:]})
        part.to_parquet(os.path.join(scratch, f"part-{i}.parquet"), index=False)
    ok, why = same_rows(spark_rows(read_roster(spark, scratch, fmt="parquet"))[1], spark_rows(tables.roster(spark, f"{data_root}/odd"))[1])
    assert ok, why


def test_feed_without_an_accepted_line_gives_an_empty_typed_table(spark, data_root, scratch):
    feed = tables.ticket_feed(spark, f"{data_root}/odd")
    rejected = feed.withColumn("created_at", F.lit("TBD"))
    loaded = ingest_feed_batch(spark, rejected, os.path.join(scratch, "rejected"))
    assert loaded.count() == 0 and dict(loaded.dtypes)["week_start"] == "date"
    no_week = ingest_feed_batch(spark, feed.withColumn("week_start", F.lit(None).cast("string")), os.path.join(scratch, "no-week"))
    assert no_week.count() > 0 and dict(no_week.dtypes)["week_start"] == "date"


def test_exports_that_lack_columns_are_filled_for_their_rows_only(spark, scratch):
    # made-up exports: the names of the first two are patterns that match the third
    files = {"a[1].csv": "\ufeffticket_id,created_at,status,hour\n1,2024-01-03 10:30:00,Cancelled,\n2,TBD,Completed,9\n",
             "a*.csv": 'notes,created_at,ticket_id,service_type\nx,2024-01-04 11:00:00,3,"two\nlines"\n,,4,NA\n',
             "a1.csv": "ticket_id,created_at\n5,2024-01-05 12:00:00\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    found = combine_exports(spark, [os.path.join(scratch, name) for name in list(files)[:2]], multiline=True)
    rows = sorted((row.ticket_id, row.status, row.hour, row.day_of_week, row.service_type) for row in found.collect())
    assert rows == [(1, "Cancelled", None, "Wednesday", None), (3, "Completed", 11, "Thursday", "two\nlines"), (4, "Completed", None, None, None)]
