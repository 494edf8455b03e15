"""Date and time helpers in exchange wall-clock time, independent of the session time zone."""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import Column
from pyspark.sql import functions as F

FRIDAY = 4
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minutes_interval(minutes: int) -> Column:
    """Build an interval literal of the given number of minutes."""
    return F.expr(f"INTERVAL {minutes:d} MINUTES")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal from a datetime, or from a date at midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def minutes_since_midnight(time_of_day: time) -> int:
    """Convert a time of day to minutes since midnight: 09:15 becomes 555."""
    return time_of_day.hour * 60 + time_of_day.minute


def is_time_between(ts: Column | str, start: time, end: time) -> Column:
    """Check whether the time of day is between `start` (inclusive) and `end` (exclusive)."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    return (minute >= minutes_since_midnight(start)) & (
        minute < minutes_since_midnight(end)
    )


def to_epoch_micros(col_name: str) -> Column:
    """Convert a date or timestamp column to wall-clock microseconds since the Unix epoch."""
    return F.expr(
        f"(CAST({col_name} AS timestamp_ntz) - {EPOCH}) div INTERVAL 1 MICROSECOND"
    )


def time_slot(ts: Column | str, window_minutes: int) -> Column:
    """Return the `start` and `end` of the tumbling window that contains `ts`."""
    return F.window(ts, f"{window_minutes} minutes")


def week_end(day: Column | str) -> Column:
    """Return the Friday on or after `day`. Weeks run from Saturday to Friday."""
    return F.next_day(F.date_sub(day, 1), "Fri")


def next_weekday(day: Column | str) -> Column:
    """Return the next Monday-to-Friday date. Does not account for holidays."""
    return F.when(F.weekday(day) >= FRIDAY, F.next_day(day, "Mon")).otherwise(
        F.date_add(day, 1)
    )
