"""Reading the stored tables with their declared schemas.

A data directory holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
Columns are bound by name to the declared schema, so a reordered or widened
export still reads correctly and only the columns a query uses are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def ticket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_feed")


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster")


def queue_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_scenarios")


def staffing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staffing_requests")
