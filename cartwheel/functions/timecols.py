"""Time expressions shared by every feature.

All ranges are half-open and end at a midnight cutoff ``e``. Two day counts
are used and must not be mixed up:

* ``age`` = floor((e - time) / 24 h): yesterday is 0, but yesterday at exactly
  00:00:00 is 1. Buckets of width n are floor(age / n).
* ``cday`` = days from the calendar date of the event to e: all of yesterday is 1.

Literals are typed as ``timestamp_ntz`` so that comparisons with the event
time fold to constants and are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel import config

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

Moment = "str | dt.date | dt.datetime"


def as_datetime(value) -> dt.datetime:
    """Normalise a cutoff given as text, date or datetime to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_datetime(value).date().isoformat()).cast("date")


def days_before(cutoff, days: int) -> dt.datetime:
    return as_datetime(cutoff) - dt.timedelta(days=days)


def in_range(start, end, col: str = "time") -> Column:
    """start <= time < end."""
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def history(cutoff) -> tuple[dt.datetime, dt.datetime]:
    """H = [start of the log, cutoff)."""
    return config.HISTORY_START, as_datetime(cutoff)


def feature_window(cutoff, days: int = config.FEATURE_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """F = [cutoff - 32 days, cutoff)."""
    return days_before(cutoff, days), as_datetime(cutoff)


def last_days(cutoff, days: int) -> tuple[dt.datetime, dt.datetime]:
    """[cutoff - n days, cutoff)."""
    return days_before(cutoff, days), as_datetime(cutoff)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def age_days(cutoff, col: str = "time") -> Column:
    """floor((cutoff - time) / 24 h) as an int."""
    return F.floor(seconds_between(F.col(col), ts_lit(cutoff)) / F.lit(SECONDS_PER_DAY)).cast("int")


def calendar_days(cutoff, col: str = "time") -> Column:
    """Days from the calendar date of the event to the cutoff date."""
    return F.datediff(date_lit(cutoff), F.to_date(F.col(col)))


def floor_hours(start: Column, end: Column) -> Column:
    """floor(hours from start to end), towards minus infinity, as a bigint."""
    return F.floor(seconds_between(start, end) / F.lit(float(SECONDS_PER_HOUR)))


def fractional_hours(start: Column, end: Column) -> Column:
    """Hours from start to end as a double, not floored."""
    return seconds_between(start, end) / F.lit(float(SECONDS_PER_HOUR))
