"""Cadence, recency, bucket and decay features.

Gaps between successive distinct days need no ``lag``: the gaps sum to the
span, so the mean gap is (last - first) / (distinct days - 1). Distinct days
and buckets are deduplicated in a first aggregation keyed by (key, type,
day), which also spreads a hot key over many tasks, and then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, events_where, is_type, safe_ratio, side_by_side, type_counts_exprs
from cartwheel.functions.timecols import (
    age_days, calendar_days, feature_window, floor_hours, history, last_days, ts_lit,
)
from cartwheel.operators.events import events_in, grain_keys

TYPES = config.ACTION_TYPES
TARGET = config.TARGET_CATEGORY


def mean_visit_gap(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """floor((last active date - first active date) / (active dates - 1)) over the history;
    NULL with one active date."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    dates = events_in(actions, start, end, *keys, "time").select(*keys, F.to_date("time").alias("d")).distinct()
    spans = dates.groupBy(*keys).agg(F.min("d").alias("first"), F.max("d").alias("last"),
                                     F.count("*").alias("n"))
    gap = F.when(F.col("n") > 1, F.floor(F.datediff("last", "first") / (F.col("n") - 1)))
    return spans.select(*keys, gap.cast("bigint").alias("gap_days"))


def mean_visit_gap_by_type(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Per type, (max age - min age) / (distinct ages - 1), not floored; NULL with fewer
    than two distinct ages."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    ages = (events_in(actions, start, end, *keys, "type", "time")
            .select(*keys, "type", age_days(cutoff).alias("age")).distinct())
    exprs = []
    for code, name in TYPES.items():
        sel = is_type(code)
        n = count_where(sel)
        spread = F.max(F.when(sel, F.col("age"))) - F.min(F.when(sel, F.col("age")))
        exprs.append(F.when(n > 1, safe_ratio(spread, n - 1)).alias(f"gap_{name}"))
    return ages.groupBy(*keys).agg(*exprs)


def type_intensity(actions: DataFrame, grain: str, start, end) -> DataFrame:
    """Per type: span = 1 + floor(hours from first to last event), count, count / span;
    all 0 for an absent type."""
    keys = grain_keys(grain)
    exprs = []
    for code, name in TYPES.items():
        sel = is_type(code)
        exprs += [F.min(F.when(sel, F.col("time"))).alias(f"_first_{name}"),
                  F.max(F.when(sel, F.col("time"))).alias(f"_last_{name}"),
                  events_where(sel).alias(f"count_{name}")]
    agg = events_in(actions, start, end, *keys, "type", "time", "events").groupBy(*keys).agg(*exprs)
    cols = []
    for name in TYPES.values():
        span = F.coalesce(floor_hours(F.col(f"_first_{name}"), F.col(f"_last_{name}")) + 1, F.lit(0)).cast("bigint")
        cols += [span.alias(f"span_{name}"), F.col(f"count_{name}"),
                 F.coalesce(safe_ratio(F.col(f"count_{name}"), span), F.lit(0.0)).alias(f"rate_{name}")]
    return agg.select(*keys, *cols)


def recency_by_type(actions: DataFrame, grain: str, cutoff, missing: int = 30) -> DataFrame:
    """Per type, 1 + the smallest age over the history; ``missing`` (30) when absent. Not capped."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    events = events_in(actions, start, end, *keys, "type", "time").select(*keys, "type", age_days(cutoff).alias("age"))
    exprs = [F.coalesce(F.min(F.when(is_type(code), F.col("age"))) + 1, F.lit(missing)).cast("int").alias(f"rec_{name}")
             for code, name in TYPES.items()]
    return events.groupBy(*keys).agg(*exprs)


def latest_bucket_counts(actions: DataFrame, grain: str, cutoff, days: int = 1) -> DataFrame:
    """Events of each type with age < n, within F. Unlike the last-n-days counts, an event at
    exactly cutoff - n days is excluded."""
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    return (events_in(actions, start, end, *keys, "type", "time")
            .where(age_days(cutoff) < F.lit(days))
            .groupBy(*keys).agg(*type_counts_exprs("n_")))


def active_buckets(actions: DataFrame, grain: str, cutoff, width: int = 3) -> DataFrame:
    """Per type, distinct buckets floor(age / width) with an event, over F."""
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    buckets = (events_in(actions, start, end, *keys, "type", "time")
               .select(*keys, "type", F.floor(age_days(cutoff) / F.lit(width)).alias("b")).distinct())
    return buckets.groupBy(*keys).agg(*[count_where(is_type(c)).alias(f"buckets_{n}") for c, n in TYPES.items()])


def active_days_by_type(actions: DataFrame, grain: str, cutoff, days: int = 7) -> DataFrame:
    """Per type, distinct age values in the last n days (up to n + 1 with a midnight event)."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, days)
    ages = (events_in(actions, start, end, *keys, "type", "time")
            .select(*keys, "type", age_days(cutoff).alias("age")).distinct())
    return ages.groupBy(*keys).agg(*[count_where(is_type(c)).alias(f"days_{n}") for c, n in TYPES.items()])


PYRAMID_WIDTHS = (2, 3, 7, 14, 28)


def active_day_pyramid(actions: DataFrame, grain: str, cutoff, widths=PYRAMID_WIDTHS, window=feature_window) -> DataFrame:
    """Long format (key, type, width, bucket, active_days): distinct active calendar dates per
    type in each bucket floor(cday / width) over the window, for keys with a browse event in it."""
    keys = grain_keys(grain)
    start, end = window(cutoff)
    daily = (events_in(actions, start, end, *keys, "type", "time")
             .select(*keys, "type", calendar_days(cutoff).alias("cday")).distinct())
    browsers = daily.where(is_type(config.BROWSE)).select(*keys).distinct()
    cells = (daily.join(browsers, keys, "left_semi")
             .select(*keys, "type", "cday", F.explode(F.array(*[F.lit(w) for w in widths])).alias("width"))
             .withColumn("bucket", F.floor(F.col("cday") / F.col("width")).cast("int")))
    return (cells.groupBy(*keys, "type", "width", "bucket")
            .agg(F.count("*").alias("active_days")))


def active_day_pyramid_wide(actions: DataFrame, grain: str, cutoff, widths=PYRAMID_WIDTHS,
                            days: int = config.FEATURE_DAYS) -> DataFrame:
    """active_day_pyramid as one row per key with a column per (type, width, bucket), 0 when empty."""
    keys = grain_keys(grain)
    long = active_day_pyramid(actions, grain, cutoff, widths)
    cells = {(w, b): F.max(F.when((F.col("width") == w) & (F.col("bucket") == b), F.col("active_days"))).alias(f"w{w}_b{b}")
             for w in widths for b in range(days // w + 1)}
    wide = side_by_side(long.groupBy(*keys, "type").agg(*cells.values()), keys)
    return wide.select(*keys, *[F.coalesce(F.col(f"{name}.w{w}_b{b}"), F.lit(0)).alias(f"pyr_{name}_w{w}_b{b}")
                                for name in TYPES.values() for w, b in cells])


def purchase_histogram(actions: DataFrame, grain: str, cutoff, width: int = 5) -> DataFrame:
    """Purchases per bucket floor(age / width) of F, 0 when none; buyers only."""
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    n_buckets = (config.FEATURE_DAYS - 1) // width + 1
    bucket = F.floor(age_days(cutoff) / F.lit(width))
    return (events_in(actions, start, end, *keys, "type", "time", "events").where(is_type(config.BUY))
            .select(*keys, bucket.alias("b"), "events")
            .groupBy(*keys).agg(*[events_where(F.col("b") == k).alias(f"buys_b{k}") for k in range(n_buckets)]))


def _newest_buckets(actions: DataFrame, keys: list[str], cutoff, width: int, n_buckets: int) -> DataFrame:
    start, end = feature_window(cutoff)
    return (events_in(actions, start, end, *keys, "type", "time")
            .select(*keys, "type", F.floor(age_days(cutoff) / F.lit(width)).alias("b"))
            .where(F.col("b") < n_buckets))


def lagged_bucket_counts(actions: DataFrame, grain: str, cutoff, width: int = 3,
                         n_buckets: int = config.NEWEST_BUCKETS) -> DataFrame:
    """Events per type in each of the newest buckets of F: 0 when the key was active in the
    bucket without that type, NULL when it had no event at all in the bucket."""
    keys = grain_keys(grain)
    exprs = []
    for k in range(n_buckets):
        in_k = F.col("b") == k
        active = count_where(in_k) > 0
        for code, name in TYPES.items():
            exprs.append(F.when(active, count_where(in_k & is_type(code))).alias(f"b{k}_{name}"))
    return _newest_buckets(actions, keys, cutoff, width, n_buckets).groupBy(*keys).agg(*exprs)


def bucket_decay_score(actions: DataFrame, grain: str, cutoff, width: int = 3,
                       n_buckets: int = config.NEWEST_BUCKETS,
                       exponent: float = config.BUCKET_DECAY_EXPONENT) -> DataFrame:
    """Per type, the sum of (bucket + 1) ** exponent over events in the newest buckets."""
    keys = grain_keys(grain)
    weight = F.pow(F.col("b") + 1, F.lit(exponent))
    exprs = [F.sum(F.when(is_type(code), weight).otherwise(F.lit(0.0))).alias(f"decay_{name}")
             for code, name in TYPES.items()]
    return _newest_buckets(actions, keys, cutoff, width, n_buckets).groupBy(*keys).agg(*exprs)


def event_decay_score(actions: DataFrame, grain: str, cutoff, constants=None) -> DataFrame:
    """Per type, the sum over events in F of a * (age + 1) ** -b, with the per-type constants;
    plus the maxima of cate and brand over the key's events."""
    constants = constants or config.EVENT_DECAY
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    events = (events_in(actions, start, end, *keys, "type", "time", "cate", "brand", "events")
              .select(*keys, "type", "cate", "brand", "events", age_days(cutoff).alias("age")))
    exprs = []
    for code, name in TYPES.items():
        a, b = constants[code]
        score = F.lit(a) * F.pow(F.col("age") + 1, F.lit(-b))
        exprs.append(F.sum(F.when(is_type(code), score * F.col("events")).otherwise(F.lit(0.0))).alias(f"score_{name}"))
    return events.groupBy(*keys).agg(*exprs, F.max("cate").alias("cate"), F.max("brand").alias("brand"))


def hours_since(actions: DataFrame, grain: str, cutoff, which: str = "first", target: int = TARGET) -> DataFrame:
    """Whole hours from the first (or last) event to the cutoff over the history, overall and
    in the target category (0 when the key has no event there)."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    pick = F.min if which == "first" else F.max
    in_target = F.col("cate") == F.lit(target)
    agg = (events_in(actions, start, end, *keys, "time", "cate")
           .groupBy(*keys).agg(pick("time").alias("_all"), pick(F.when(in_target, F.col("time"))).alias("_target")))
    end_lit = ts_lit(cutoff)
    return agg.select(*keys,
                      floor_hours(F.col("_all"), end_lit).cast("bigint").alias("hours_all"),
                      F.coalesce(floor_hours(F.col("_target"), end_lit), F.lit(0)).cast("bigint").alias("hours_target"))


def active_days(actions: DataFrame, grain: str, cutoff, target: int = TARGET) -> DataFrame:
    """Distinct active calendar dates over the history, overall and in the target category."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    daily = (events_in(actions, start, end, *keys, "time", "cate")
             .groupBy(*keys, F.to_date("time").alias("d"))
             .agg(F.max((F.col("cate") == F.lit(target)).cast("int")).alias("t")))
    return daily.groupBy(*keys).agg(F.count("*").alias("days_all"), count_where(F.col("t") == 1).alias("days_target"))


__all__ = [
    "mean_visit_gap", "mean_visit_gap_by_type", "type_intensity", "recency_by_type",
    "latest_bucket_counts", "active_buckets", "active_days_by_type", "active_day_pyramid",
    "active_day_pyramid_wide", "purchase_histogram", "lagged_bucket_counts", "bucket_decay_score",
    "event_decay_score", "hours_since", "active_days",
]
