"""The daily roll-up of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.aggregates import count_where, events_where
from cartwheel.operators.events import counted

ROLLUP_KEYS = ["user_id", "sku_id", "cate", "brand", "type", "model_id", "date"]


def daily_rollup(events: DataFrame) -> DataFrame:
    """Events per user, item, category, brand, type, module and date, those at midnight, and the first and last time."""
    midnight = F.col("time") == F.date_trunc("day", "time").cast("timestamp_ntz")
    return events.withColumn("date", F.to_date("time")).groupBy(*ROLLUP_KEYS).agg(
        F.count("*").alias("events"), count_where(midnight).alias("midnight_events"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def add_to_rollup(rollup: DataFrame, added: DataFrame) -> DataFrame:
    """The roll-up with another's events added; both hold the same kind of rows."""
    return rollup.unionByName(added).groupBy(*ROLLUP_KEYS).agg(
        F.sum("events").alias("events"), F.sum("midnight_events").alias("midnight_events"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def daily_log(rollup: DataFrame, columns=tuple(c for c in ROLLUP_KEYS if c != "date")) -> DataFrame:
    """The roll-up in the shape of the event log, with at most two rows for each of its own.

    Each row stands for ``events`` events. One has the first time, with all events at midnight if there are any,
    the other the last time. So every feature that counts events, ages or dates, or looks for first and last
    times, gets from it what it gets from the log, as long as its time range begins and ends at midnight."""
    at_first = F.greatest("midnight_events", F.lit(1))
    first = F.struct(F.col("first_time").alias("time"), at_first.alias("events"))
    last = F.struct(F.col("last_time").alias("time"), (F.col("events") - at_first).alias("events"))
    return rollup.select(*columns, F.inline(F.array(first, last))).where(F.col("events") > 0)


def condensed_log(log: DataFrame, *columns: str) -> DataFrame:
    """A log, daily or not, as a daily log with only the named columns beside ``time`` and ``events``.

    Features that read no other column get from it what they get from the log, from far fewer rows."""
    midnight = F.col("time") == F.date_trunc("day", "time").cast("timestamp_ntz")
    days = counted(log).groupBy(*columns, F.to_date("time").alias("date")).agg(
        F.sum("events").alias("events"), events_where(midnight).alias("midnight_events"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return daily_log(days, columns)
