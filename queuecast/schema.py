"""Declared schemas and fixed vocabularies of the ticket, feed and roster data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 ticket columns, in export order, with the types of the ticket table.
TICKET_FIELDS: list[tuple[str, T.DataType]] = [
    ("ticket_id", T.LongType()),
    ("status", T.StringType()),
    ("source", T.StringType()),
    ("service_type", T.StringType()),
    ("ticket_date", T.DateType()),
    ("customer_id", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("wait_started_at", T.StringType()),
    ("completed_at", T.TimestampNTZType()),
    ("wait_mins", T.DoubleType()),
    ("initial_position", T.IntegerType()),
    ("location_name", T.StringType()),
    ("queue_name", T.StringType()),
    ("staff", T.StringType()),
    ("meet_method", T.StringType()),
    ("day_of_week", T.StringType()),
    ("hour", T.IntegerType()),
    ("week", T.StringType()),
    ("week_start", T.DateType()),
    ("week_end", T.DateType()),
    ("service_started_at", T.TimestampNTZType()),
    ("service_mins", T.StringType()),
    ("total_mins", T.DoubleType()),
]
TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]
TICKET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICKET_FIELDS])

# Typed form of an export row: as the ticket table, but the two free-text
# measures are parsed, and the completion hour is added.
PREPARED_TYPES: dict[str, T.DataType] = {
    **dict(TICKET_FIELDS),
    "wait_started_at": T.TimestampNTZType(),
    "service_mins": T.DoubleType(),
}
PREPARED_COLUMNS = TICKET_COLUMNS + ["hour_completed"]

# Raw export feed: where each line came from, then every ticket field as text.
FEED_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("exported_at", T.TimestampNTZType()),
]
FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_META_FIELDS]
    + [T.StructField(n, T.StringType(), True) for n in TICKET_COLUMNS]
)
FEED_META_COLUMNS = [name for name, _ in FEED_META_FIELDS]
TEXT_TICKET_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TICKET_COLUMNS])

# Wide weekly roster: one row per staff time slot, one availability flag per weekday.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DAY_FLAG_COLUMNS = [d.lower() for d in WEEKDAYS]
ROSTER_FIELDS: list[tuple[str, T.DataType]] = [
    ("staff", T.StringType()),
    ("service_types", T.StringType()),
    ("queue_name", T.StringType()),
    ("start_time", T.StringType()),
    ("end_time", T.StringType()),
] + [(d, T.IntegerType()) for d in DAY_FLAG_COLUMNS]
ROSTER_COLUMNS = [name for name, _ in ROSTER_FIELDS]
ROSTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ROSTER_FIELDS])

QUEUE_SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType(), True),
    T.StructField("arrival_rate", T.DoubleType(), True),
    T.StructField("service_rate", T.DoubleType(), True),
    T.StructField("staff", T.IntegerType(), True),
])

STAFFING_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("location_name", T.StringType(), True),
    T.StructField("queue_name", T.StringType(), True),
    T.StructField("day_of_week", T.StringType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("sla_mins", T.IntegerType(), True),
    T.StructField("max_staff", T.IntegerType(), True),
    T.StructField("model", T.StringType(), True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tickets": TICKET_SCHEMA,
    "ticket_feed": FEED_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "queue_scenarios": QUEUE_SCENARIO_SCHEMA,
    "staffing_requests": STAFFING_REQUEST_SCHEMA,
}

# Text that the exports use for a missing value (pandas' default NA tokens);
# a field equal to one of these, exactly, is NULL.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The status that marks a served ticket; other spellings do not count.
DONE_STATUS = "Completed"

# Key of a staffing cell.
CELL = ["location_name", "queue_name", "day_of_week", "hour"]
