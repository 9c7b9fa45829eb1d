"""Weekday order and clock-hour labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.schema import WEEKDAYS


def weekday_number(day: Column) -> Column:
    """1 for 'Monday' up to 7 for 'Sunday'; NULL for any other text."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day)
    return F.when(pos > 0, pos.cast("int"))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of a date or timestamp."""
    return F.date_format(ts, "EEEE")


def hour_label(hour: Column) -> Column:
    """12-hour clock label: 0 is '12 AM', 12 is '12 PM', 15 is '3 PM'."""
    twelve = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    suffix = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.when(hour.between(0, 23), F.concat_ws(" ", twelve.cast("string"), suffix))


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a TIMESTAMP_NTZ, kept as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_number(ts: Column) -> Column:
    """Clock hours from 1970 to the hour of a TIMESTAMP_NTZ, whatever the session's time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def hour_of_number(number: Column) -> Column:
    """The TIMESTAMP_NTZ at which the hour of ``hour_number`` starts."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(number / F.lit(24)).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.pmod(number, F.lit(24)).cast("int"))


def micros_into_hour(ts: Column) -> Column:
    """Microseconds from the start of a timestamp's clock hour."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return F.minute(ts).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")
