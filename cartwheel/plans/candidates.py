"""Candidates to score and the labels of the window after a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, is_type
from cartwheel.functions.timecols import as_datetime, days_before, history, last_days, ts_lit
from cartwheel.operators.events import events_in


def _in_target(target: int):
    return F.col("cate") == F.lit(target)


def pair_candidates(actions: DataFrame, cutoff, days: int = config.PAIR_CANDIDATE_DAYS,
                    target: int = config.TARGET_CATEGORY) -> DataFrame:
    """Distinct pairs with a target-category event in the last n days."""
    start, end = last_days(cutoff, days)
    return events_in(actions, start, end, "user_id", "sku_id", "cate").where(_in_target(target)) \
        .select("user_id", "sku_id").distinct()


def user_candidates(actions: DataFrame, cutoff, days: int = config.USER_CANDIDATE_DAYS,
                    target: int = config.TARGET_CATEGORY) -> DataFrame:
    """Distinct users with a target-category event in the last n days."""
    start, end = last_days(cutoff, days)
    return events_in(actions, start, end, "user_id", "cate").where(_in_target(target)).select("user_id").distinct()


def candidate_variants(actions: DataFrame, cutoff, days: int = config.USER_CANDIDATE_DAYS,
                       target: int = config.TARGET_CATEGORY) -> DataFrame:
    """Two alternative user sets in long format (variant, user_id):
    'no_buyers' = candidates without a recent target purchase;
    'with_intent' = candidates plus users with a target cart, buy or follow in the history.
    One aggregation per user answers all three membership questions."""
    start, end = history(cutoff)
    recent = F.col("time") >= ts_lit(days_before(cutoff, days))
    users = (events_in(actions, start, end, "user_id", "time", "type", "cate").where(_in_target(target))
             .groupBy("user_id").agg(
                 (count_where(recent) > 0).alias("candidate"),
                 (count_where(recent & is_type(config.BUY)) > 0).alias("recent_buyer"),
                 (count_where(F.col("type").isin(config.CART, config.BUY, config.FOLLOW)) > 0).alias("intent")))
    variants = F.array(
        F.when(F.col("candidate") & ~F.col("recent_buyer"), F.lit("no_buyers")),
        F.when(F.col("candidate") | F.col("intent"), F.lit("with_intent")))
    return (users.select("user_id", F.explode(variants).alias("variant"))
            .where(F.col("variant").isNotNull()).select("variant", "user_id"))


def label_window(cutoff, days: int = config.LABEL_DAYS) -> tuple[dt.datetime, dt.datetime]:
    start = as_datetime(cutoff)
    return start, start + dt.timedelta(days=days)


def pair_labels(actions: DataFrame, cutoff, days: int = config.LABEL_DAYS,
                target: int = config.TARGET_CATEGORY) -> DataFrame:
    """Pairs with a target-category purchase in [cutoff, cutoff + days), label 1."""
    start, end = label_window(cutoff, days)
    return (events_in(actions, start, end, "user_id", "sku_id", "type", "cate")
            .where(is_type(config.BUY) & _in_target(target))
            .select("user_id", "sku_id").distinct().withColumn("label", F.lit(1)))


def user_labels(actions: DataFrame, cutoff, days: int = config.LABEL_DAYS,
                target: int = config.TARGET_CATEGORY) -> DataFrame:
    """Users with a target-category purchase in [cutoff, cutoff + days), label 1."""
    start, end = label_window(cutoff, days)
    return (events_in(actions, start, end, "user_id", "type", "cate")
            .where(is_type(config.BUY) & _in_target(target))
            .select("user_id").distinct().withColumn("label", F.lit(1)))


def labelled(candidates: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates with their label, 0 when unlabelled; labelled non-candidates are left out."""
    return candidates.join(labels, keys, "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0)))
