"""Stored summaries of the log, from which day-based figures follow for any look-back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import is_type
from cartwheel.functions.timecols import date_lit, days_before, history

TYPES = config.ACTION_TYPES
REACH_DAYS = (1, 7, 28)


def activity_calendar(actions: DataFrame) -> DataFrame:
    """(user_id, cate, type, days, midnights): the dates with events, and those with events at exactly midnight.

    Both lists are ascending and without repeats. Events at midnight stand apart, because their age in whole
    days is that of the day before. A list grows with the calendar, not with the log."""
    date, midnight = F.to_date("time"), F.col("time") == F.date_trunc("day", "time").cast("timestamp_ntz")
    dates = lambda chosen: F.array_sort(F.collect_set(F.when(chosen, date)))
    return actions.groupBy("user_id", "cate", "type").agg(dates(~midnight).alias("days"), dates(midnight).alias("midnights"))


def _within(dates: str | Column, start, end) -> Column:
    return F.filter(dates, lambda date: (date >= date_lit(start)) & (date < date_lit(end)))


def _all_dates(lists: Column) -> Column:
    """The dates of all lists in a group, once each."""
    return F.array_distinct(F.flatten(F.collect_list(lists)))


def active_days_from(calendar: DataFrame, cutoff, target: int = config.TARGET_CATEGORY) -> DataFrame:
    """``cadence.active_days`` of users, from the calendar alone."""
    dates = _within(F.array_union("days", "midnights"), *history(cutoff))
    counted = calendar.withColumn("_dates", dates).where(F.size("_dates") > 0).groupBy("user_id").agg(
        _all_dates(F.col("_dates")).alias("_all"),
        _all_dates(F.when(F.col("cate") == target, F.col("_dates"))).alias("_target"))
    return counted.select("user_id", F.size("_all").cast("bigint").alias("days_all"), F.size("_target").cast("bigint").alias("days_target"))


def active_days_by_type_from(calendar: DataFrame, cutoff, days: int = 7) -> DataFrame:
    """``cadence.active_days_by_type`` of users for any look-back, from the calendar alone."""
    span = days_before(cutoff, days), cutoff
    # an event at midnight is as old as those of the day before
    dates = F.array_union(_within("days", *span), F.transform(_within("midnights", *span), lambda date: F.date_sub(date, 1)))
    counted = calendar.withColumn("_dates", dates).where(F.size("_dates") > 0).groupBy("user_id").agg(
        *[F.size(_all_dates(F.when(is_type(code), F.col("_dates")))).cast("bigint").alias(f"days_{name}") for code, name in TYPES.items()])
    return counted


def daily_reach(actions: DataFrame) -> DataFrame:
    """(sku_id, date, days_since, users): an item's users of each date, by the days since they last touched it before.

    days_since is null for first-time users. A date's rows depend on earlier dates only, so later events never
    change them, and the users of any span of dates can be counted exactly from these rows."""
    visits = actions.select("sku_id", "user_id", F.to_date("time").alias("date")).distinct()
    before = F.lag("date").over(Window.partitionBy("sku_id", "user_id").orderBy("date"))
    return visits.withColumn("days_since", F.datediff("date", before)).groupBy("sku_id", "date", "days_since").agg(
        F.count(F.lit(1)).alias("users"))


def reach_trend(daily: DataFrame, spans: tuple[int, ...] = REACH_DAYS) -> DataFrame:
    """(sku_id, date, users_Nd ...): distinct users of an item in the N dates up to each date, for every N of ``spans``.

    There is a row for every date, up to the latest of all, on which the longest span holds an event. A user counts
    from the date on which the visit before has left the span until their own visit leaves it, so each visit adds
    one and takes one away, and running totals give the numbers."""
    since = F.coalesce(F.col("days_since"), F.lit(max(spans)))
    changes = [F.struct(F.date_add("date", shift).alias("from"), *[
        (F.col("users") * (sign if n == span else 0)).alias(f"users_{n}d") for n in spans])
        for span in spans for shift, sign in ((F.greatest(span - since, F.lit(0)), 1), (F.lit(span), -1))]
    names = [f"users_{n}d" for n in spans]
    steps = daily.select("sku_id", F.explode(F.array(*changes)).alias("step")).select("sku_id", "step.*").groupBy("sku_id", "from").agg(
        *[F.sum(name).alias(name) for name in names])
    item = Window.partitionBy("sku_id").orderBy("from")  # an item has at most a few rows for each date
    levels = steps.select("sku_id", "from", *[F.sum(name).over(item).cast("double").alias(name) for name in names],
                          F.lead("from").over(item).alias("next"))
    latest = daily.agg(F.max("date").alias("latest"))
    last = F.least(F.date_sub("next", 1), "latest")
    return (levels.where(F.col(f"users_{max(spans)}d") > 0).join(F.broadcast(latest)).where(F.col("from") <= F.col("latest"))
            .select("sku_id", F.explode(F.sequence("from", last)).alias("date"), *names))
