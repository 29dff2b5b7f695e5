"""Day-based features from the stored calendar equal those from the log, for any look-back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import activity, cadence
from cartwheel.sources import tables

from frames import assert_same_rows


@pytest.fixture(scope="module")
def log(spark, sf001):
    return tables.actions(spark, sf001)


@pytest.fixture(scope="module")
def calendar(log):
    return activity.activity_calendar(log).checkpoint()


@pytest.mark.parametrize(("cutoff", "days"), [("2016-04-11", 7), ("2016-04-16", 1), ("2016-03-05", 28)])
def test_calendar_answers_day_features(log, calendar, cutoff, days):
    by_type = activity.active_days_by_type_from(calendar, cutoff, days)
    assert_same_rows(by_type, cadence.active_days_by_type(log, "user", cutoff, days).toPandas())
    assert_same_rows(activity.active_days_from(calendar, cutoff), cadence.active_days(log, "user", cutoff).toPandas())


def test_later_events_leave_daily_reach_alone(log):
    early = log.where("time < '2016-03-20'")
    assert_same_rows(activity.daily_reach(log).where("date < '2016-03-20'"), activity.daily_reach(early).toPandas())


def test_daily_reach_answers_any_span(log):
    last = activity.reach_trend(activity.daily_reach(log), (3, 40)).where("date = '2016-04-10'")
    recent = F.when(F.col("time") >= F.lit("2016-04-08").cast("timestamp_ntz"), F.col("user_id"))
    exact = log.where("time >= '2016-03-02' AND time < '2016-04-11'").groupBy("sku_id").agg(
        F.countDistinct(recent).alias("recent"), F.countDistinct("user_id").alias("whole"))
    assert {r.sku_id: (r.users_3d, r.users_40d) for r in last.collect()} == {r.sku_id: (r.recent, r.whole) for r in exact.collect()}
