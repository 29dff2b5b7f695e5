"""Volume, conversion and breadth features.

Each function takes the event log and returns one row per key of its grain
(user, item or user-item pair). Counting features are a single conditional
``agg`` so the log is scanned once and shuffled once, after map-side partial
aggregation; a hot item or a very busy user only adds one partial row per
task. Distinct counts are deduplicated in stages instead of several
``countDistinct`` in one ``agg``, which would multiply rows with ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import (
    count_where, events_where, flag, is_type, ratio_or_zero, safe_ratio, type_counts_exprs,
)
from cartwheel.functions.timecols import days_before, feature_window, history, last_days, ts_lit
from cartwheel.operators.events import events_in, grain_keys

TYPES = config.ACTION_TYPES
TARGET = config.TARGET_CATEGORY


def type_counts(actions: DataFrame, grain: str, cutoff, days: int) -> DataFrame:
    """Events of each type per key over [cutoff - days, cutoff); keys with an event only."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, days)
    return events_in(actions, start, end, *keys, "type").groupBy(*keys).agg(*type_counts_exprs("n_"))


def type_flags(actions: DataFrame, grain: str, cutoff, lookbacks=config.FLAG_DAYS) -> DataFrame:
    """Per look-back n and type: 1 if the type occurred in the last n days, 0 if the key
    was active then without it, NULL if the key had no event at all in that range.
    Rows: keys with an event in the longest look-back."""
    keys = grain_keys(grain)
    longest = max(lookbacks)
    start, end = last_days(cutoff, longest)
    exprs = []
    for n in lookbacks:
        recent = F.col("time") >= ts_lit(days_before(cutoff, n))
        active = count_where(recent) > 0
        for code, name in TYPES.items():
            exprs.append(F.when(active, flag(count_where(recent & is_type(code)) > 0))
                         .alias(f"f_{name}_{n}d"))
    return events_in(actions, start, end, *keys, "time", "type").groupBy(*keys).agg(*exprs)


def type_presence(actions: DataFrame, grain: str, cutoff, days: int) -> DataFrame:
    """0/1 per type for keys active in [cutoff - days, cutoff)."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, days)
    exprs = [flag(count_where(is_type(code)) > 0).alias(f"f_{name}") for code, name in TYPES.items()]
    return events_in(actions, start, end, *keys, "type").groupBy(*keys).agg(*exprs)


def conversion_ratios(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Raw ratios between type counts over the history; NULL for a zero denominator."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    counts = events_in(actions, start, end, *keys, "type", "events").groupBy(*keys).agg(*type_counts_exprs("c_", count=events_where))
    c = {name: F.col(f"c_{name}") for name in TYPES.values()}
    return counts.select(
        *keys,
        safe_ratio(c["buy"], c["browse"]).alias("buy_per_browse"),
        safe_ratio(c["buy"], c["cart"]).alias("buy_per_cart"),
        safe_ratio(c["remove"], c["cart"]).alias("remove_per_cart"),
        safe_ratio(c["buy"], c["follow"]).alias("buy_per_follow"),
        safe_ratio(c["buy"], c["click"]).alias("buy_per_click"),
    )


# (numerator type, denominator type) pairs of the per-conversion features.
CONVERSION_PAIRS = [("browse", "buy"), ("browse", "cart"), ("browse", "follow"), ("cart", "buy"),
                    ("follow", "buy")]
_CODE = {name: code for code, name in TYPES.items()}


def days_per_conversion(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Distinct active dates of type a per event of type b, over the history.
    0.0 for a zero denominator. Rows: keys with a browse, cart or follow event."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    daily = (events_in(actions, start, end, *keys, "type", "time", "events")
             .groupBy(*keys, "type", F.to_date("time").alias("date")).agg(F.sum("events").alias("cnt")))
    exprs = []
    for a, b in CONVERSION_PAIRS:
        days_a = count_where(is_type(_CODE[a]))
        events_b = F.sum(F.when(is_type(_CODE[b]), F.col("cnt")).otherwise(F.lit(0)))
        exprs.append(ratio_or_zero(days_a, events_b).alias(f"{a}_days_per_{b}"))
    qualifies = count_where(F.col("type").isin(config.BROWSE, config.CART, config.FOLLOW)) > 0
    return (daily.groupBy(*keys).agg(qualifies.alias("_q"), *exprs)
            .where("_q").drop("_q"))


def events_per_conversion(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Events of type a per event of type b over the history; 0.0 for a zero denominator.
    Rows: keys with a browse, cart or follow event."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    counts = (events_in(actions, start, end, *keys, "type", "events")
              .groupBy(*keys).agg(*type_counts_exprs("c_", count=events_where)))
    exprs = [ratio_or_zero(F.col(f"c_{a}"), F.col(f"c_{b}")).alias(f"{a}_per_{b}") for a, b in CONVERSION_PAIRS]
    return (counts.where((F.col("c_browse") + F.col("c_cart") + F.col("c_follow")) > 0)
            .select(*keys, *exprs))


def type_mix(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Each type's share of the key's events over the history; NULL for an absent type."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    exprs = [safe_ratio(F.nullif(events_where(is_type(code)), F.lit(0)), F.sum("events")).alias(f"share_{name}")
             for code, name in TYPES.items()]
    return events_in(actions, start, end, *keys, "type", "events").groupBy(*keys).agg(*exprs)


# Types counted by the distinct-counterpart features.
COUNTERPART_TYPES = (config.BROWSE, config.CART, config.BUY, config.FOLLOW, config.CLICK)


def distinct_counterparts(actions: DataFrame, grain: str, cutoff, days: int = 30) -> DataFrame:
    """Distinct items per user (grain user) or users per item (grain item) for five types,
    over [cutoff - days, cutoff). Exact: deduplicate (user, item, type), then count."""
    if grain not in ("user", "item"):
        raise ValueError("distinct_counterparts is defined for the user and item grains")
    key = grain_keys(grain)[0]
    start, end = last_days(cutoff, days)
    touched = (events_in(actions, start, end, "user_id", "sku_id", "type")
               .where(F.col("type").isin(*COUNTERPART_TYPES)).distinct())
    exprs = [count_where(is_type(code)).alias(f"d_{TYPES[code]}") for code in COUNTERPART_TYPES]
    return touched.groupBy(key).agg(*exprs)


def approx_distinct_counterparts(actions: DataFrame, grain: str, cutoff, days: int = 30,
                                 precision: int = 14) -> DataFrame:
    """As distinct_counterparts, with HyperLogLog sketches merged map-side instead of a shuffle
    of distinct pairs. A sketch of few values is small and exact; at most it has 2 ** ``precision``
    registers, for an error of about 0.8%. A type that never occurs gives an exact 0."""
    if grain not in ("user", "item"):
        raise ValueError("approx_distinct_counterparts is defined for the user and item grains")
    key = grain_keys(grain)[0]
    other = "sku_id" if key == "user_id" else "user_id"
    start, end = last_days(cutoff, days)
    exprs = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_type(code), F.col(other)), F.lit(precision))), F.lit(0))
             .cast("bigint").alias(f"d_{TYPES[code]}") for code in COUNTERPART_TYPES]
    return (events_in(actions, start, end, key, other, "type")
            .where(F.col("type").isin(*COUNTERPART_TYPES)).groupBy(key).agg(*exprs))


def _purchased_pairs(actions: DataFrame, cutoff) -> DataFrame:
    start, end = history(cutoff)
    return (events_in(actions, start, end, "user_id", "sku_id", "type", "events").where(is_type(config.BUY))
            .groupBy("user_id", "sku_id").agg(F.sum("events").alias("buys")))


def repeat_purchase_rate(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Share of the key's purchased pairs bought at least twice in the history."""
    if grain not in ("user", "item"):
        raise ValueError("repeat_purchase_rate is defined for the user and item grains")
    key = grain_keys(grain)[0]
    return (_purchased_pairs(actions, cutoff).groupBy(key)
            .agg(F.avg((F.col("buys") >= 2).cast("double")).alias("rate")))


def returning_buyer_rate(actions: DataFrame, cutoff) -> DataFrame:
    """repeat_purchase_rate for items, NULL instead of 0 when nobody bought twice."""
    return repeat_purchase_rate(actions, "item", cutoff).select(
        "sku_id", F.nullif(F.col("rate"), F.lit(0.0)).alias("rate"))


def cart_follow_counts(actions: DataFrame, grain: str, cutoff, days: int = 7,
                       target: int = TARGET) -> DataFrame:
    """Cart adds and follows in the last n days, overall and in the target category."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, days)
    in_target = F.col("cate") == F.lit(target)
    return (events_in(actions, start, end, *keys, "type", "cate")
            .where(F.col("type").isin(config.CART, config.FOLLOW))
            .groupBy(*keys).agg(
                count_where(is_type(config.CART)).alias("carts"),
                count_where(is_type(config.CART) & in_target).alias("carts_target"),
                count_where(is_type(config.FOLLOW)).alias("follows"),
                count_where(is_type(config.FOLLOW) & in_target).alias("follows_target"),
            ))


def click_module_mix(actions: DataFrame, grain: str, cutoff, days: int = 3,
                     modules=config.TRACKED_MODULES) -> DataFrame:
    """Clicks per tracked page module in the last n days, clicks with any module, and
    each module's share of those (0.0 when no click has a module)."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, days)
    counts = (events_in(actions, start, end, *keys, "type", "model_id").where(is_type(config.CLICK))
              .groupBy(*keys).agg(
                  *[count_where(F.col("model_id") == F.lit(m)).alias(f"clicks_m{m}") for m in modules],
                  F.count("model_id").alias("clicks_with_module")))
    shares = [ratio_or_zero(F.col(f"clicks_m{m}"), F.col("clicks_with_module")).alias(f"share_m{m}")
              for m in modules]
    return counts.select(*keys, *[f"clicks_m{m}" for m in modules], "clicks_with_module", *shares)


def catalogue_share(actions: DataFrame, catalogue_items: DataFrame, cutoff, days: int = 14) -> DataFrame:
    """Per user over the last n days: events by type on all items and on catalogue items
    (NULL for every type when the user has no catalogue event), and for n > 7 the ratio
    catalogue / all (NULL when all is 0 or catalogue is NULL).

    Events are counted per (user, item, type) before the catalogue join, so the join sees
    one row per pair and type instead of every event."""
    start, end = last_days(cutoff, days)
    flagged = (events_in(actions, start, end, "user_id", "sku_id", "type")
               .groupBy("user_id", "sku_id", "type").agg(F.count("*").alias("n"))
               .join(catalogue_items.select("sku_id").distinct().withColumn("_cat", F.lit(True)),
                     "sku_id", "left"))
    is_cat = F.col("_cat").isNotNull()

    def events_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    has_cat = count_where(is_cat) > 0
    exprs = [events_where(is_type(code)).alias(f"all_{name}") for code, name in TYPES.items()]
    exprs += [F.when(has_cat, events_where(is_cat & is_type(code))).alias(f"cat_{name}")
              for code, name in TYPES.items()]
    out = flagged.groupBy("user_id").agg(*exprs)
    if days > 7:
        out = out.select("*", *[safe_ratio(F.col(f"cat_{name}"), F.col(f"all_{name}")).alias(f"ratio_{name}")
                                for name in TYPES.values()])
    return out


def category_counts(actions: DataFrame, grain: str, cutoff, categories=config.CATEGORIES, window=history) -> DataFrame:
    """Events of any type per category over the history, or another window that ends at the cutoff; categories
    outside the list are ignored."""
    keys = grain_keys(grain)
    start, end = window(cutoff)
    return (events_in(actions, start, end, *keys, "cate", "events").groupBy(*keys)
            .agg(*[events_where(F.col("cate") == F.lit(c)).alias(f"cate_{c}") for c in categories]))


def target_purchase_share(actions: DataFrame, grain: str, cutoff, target: int = TARGET) -> DataFrame:
    """A buyer's purchases in and outside the target category, and both shares."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    counts = (events_in(actions, start, end, *keys, "type", "cate", "events").where(is_type(config.BUY))
              .groupBy(*keys).agg(events_where(F.col("cate") == F.lit(target)).alias("buys_target"),
                                  F.sum("events").alias("_buys")))
    return counts.select(
        *keys, "buys_target", (F.col("_buys") - F.col("buys_target")).alias("buys_other"),
        safe_ratio(F.col("buys_target"), F.col("_buys")).alias("share_target"),
        safe_ratio(F.col("_buys") - F.col("buys_target"), F.col("_buys")).alias("share_other"))


def brand_breadth(actions: DataFrame, cutoff, target: int = TARGET) -> DataFrame:
    """Distinct brands a user touched in the target category and overall over F, and their ratio."""
    start, end = feature_window(cutoff)
    per_brand = (events_in(actions, start, end, "user_id", "brand", "cate")
                 .groupBy("user_id", "brand").agg(F.max((F.col("cate") == F.lit(target)).cast("int")).alias("t")))
    counts = per_brand.groupBy("user_id").agg(count_where(F.col("t") == 1).alias("brands_target"),
                                              F.count("*").alias("brands_all"))
    return counts.select("user_id", "brands_target", "brands_all",
                         safe_ratio(F.col("brands_target"), F.col("brands_all")).alias("ratio"))


def category_breadth(actions: DataFrame, cutoff, days: int = 7, target: int = TARGET) -> DataFrame:
    """Whether a user touched the target category in the last n days, distinct categories, ratio."""
    start, end = last_days(cutoff, days)
    per_cate = events_in(actions, start, end, "user_id", "cate").distinct()
    counts = per_cate.groupBy("user_id").agg(
        flag(count_where(F.col("cate") == F.lit(target)) > 0).alias("touched_target"),
        F.count("*").alias("n_categories"))
    return counts.select("user_id", "touched_target", "n_categories",
                         safe_ratio(F.col("touched_target"), F.col("n_categories")).alias("ratio"))


def brand_depth(actions: DataFrame, cutoff, target: int = TARGET) -> DataFrame:
    """In the target category over F: distinct brands, events, events per brand."""
    start, end = feature_window(cutoff)
    per_brand = (events_in(actions, start, end, "user_id", "brand", "cate", "events")
                 .where(F.col("cate") == F.lit(target))
                 .groupBy("user_id", "brand").agg(F.sum("events").alias("cnt")))
    counts = per_brand.groupBy("user_id").agg(F.count("*").alias("n_brands"), F.sum("cnt").alias("n_events"))
    return counts.select("user_id", "n_brands", "n_events",
                         safe_ratio(F.col("n_events"), F.col("n_brands")).alias("events_per_brand"))


__all__ = [
    "type_counts", "type_flags", "type_presence", "conversion_ratios", "days_per_conversion",
    "events_per_conversion", "type_mix", "distinct_counterparts", "approx_distinct_counterparts",
    "repeat_purchase_rate", "returning_buyer_rate", "cart_follow_counts", "click_module_mix",
    "catalogue_share", "category_counts", "target_purchase_share", "brand_breadth",
    "category_breadth", "brand_depth",
]
