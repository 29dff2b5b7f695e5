"""Feature matrices: candidates joined to every feature block of their user, item and pair.

Blocks that the models need for several look-back lengths are computed by one
aggregation per family with one conditional expression per length (``multi_*`` below),
so the six "last n days" versions of a feature cost one scan and one shuffle, not six.
Each grain's blocks are joined to that grain's candidate keys and checkpointed before
the grains are assembled, which keeps plans small and cuts lineage for the model fits.
Missing values become 0 after assembly.

The log may be the event log itself or the smaller daily log made from its roll-up
(``rollup.daily_log``); the features are the same.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, events_where, is_type, ratio_or_zero, safe_ratio, side_by_side
from cartwheel.functions.timecols import age_days, date_lit, days_before, feature_window, floor_hours, history, last_days, ts_lit
from cartwheel.operators import cadence, dimensions, pairwise, profile, volume
from cartwheel.operators.events import events_in, grain_keys
from cartwheel.operators.rollup import condensed_log
from cartwheel.operators.scaling import min_max_scale
from cartwheel.plans import candidates as cand
from cartwheel.session import at_once, checkpoint_root, on_disk

TYPES = config.ACTION_TYPES
N = config.LOOKBACK_DAYS
CLICK_MODULE_DAYS = (1, 2, 3, 7)
PAIR_COUNT_DAYS = (1, 2, 3, 5, 7, 10, 15, 21, 30)
# Rows of a matrix that one task makes (about 50 MB with 1,300 columns).
KEYS_PER_PARTITION = 5_000
# Feature blocks that are joined in one query.
BLOCKS_PER_JOIN = 8


def _recent(cutoff, n: int) -> Column:
    return F.col("time") >= ts_lit(days_before(cutoff, n))


def multi_type_counts(actions: DataFrame, grain: str, cutoff, lookbacks=N) -> DataFrame:
    """type_counts for several look-backs in one aggregation; NULL where the key had no
    event in that look-back, so that the row set of each length is kept."""
    keys = grain_keys(grain)
    start, end = last_days(cutoff, max(lookbacks))
    exprs = []
    for n in lookbacks:
        active = count_where(_recent(cutoff, n)) > 0
        exprs += [F.when(active, events_where(_recent(cutoff, n) & is_type(c))).alias(f"n_{name}_{n}d")
                  for c, name in TYPES.items()]
    return events_in(actions, start, end, *keys, "type", "time", "events").groupBy(*keys).agg(*exprs)


def multi_cart_follow(actions: DataFrame, grain: str, cutoff, lookbacks=N,
                      target: int = config.TARGET_CATEGORY) -> DataFrame:
    keys = grain_keys(grain)
    start, end = last_days(cutoff, max(lookbacks))
    in_target = F.col("cate") == F.lit(target)
    exprs = []
    for n in lookbacks:
        r = _recent(cutoff, n)
        exprs += [events_where(r & is_type(config.CART)).alias(f"carts_{n}d"),
                  events_where(r & is_type(config.CART) & in_target).alias(f"carts_target_{n}d"),
                  events_where(r & is_type(config.FOLLOW)).alias(f"follows_{n}d"),
                  events_where(r & is_type(config.FOLLOW) & in_target).alias(f"follows_target_{n}d")]
    return (events_in(actions, start, end, *keys, "type", "cate", "time", "events")
            .where(F.col("type").isin(config.CART, config.FOLLOW)).groupBy(*keys).agg(*exprs))


def multi_click_modules(actions: DataFrame, grain: str, cutoff, lookbacks=CLICK_MODULE_DAYS,
                        modules=config.TRACKED_MODULES) -> DataFrame:
    keys = grain_keys(grain)
    start, end = last_days(cutoff, max(lookbacks))
    counts = []
    for n in lookbacks:
        r = _recent(cutoff, n)
        counts += [events_where(r & (F.col("model_id") == m)).alias(f"clicks_m{m}_{n}d") for m in modules]
        counts.append(events_where(r & F.col("model_id").isNotNull()).alias(f"clicks_with_module_{n}d"))
    agg = (events_in(actions, start, end, *keys, "type", "model_id", "time", "events").where(is_type(config.CLICK))
           .groupBy(*keys).agg(*counts))
    shares = [ratio_or_zero(F.col(f"clicks_m{m}_{n}d"), F.col(f"clicks_with_module_{n}d")).alias(f"share_m{m}_{n}d")
              for n in lookbacks for m in modules]
    return agg.select("*", *shares)


def multi_latest_buckets(actions: DataFrame, grain: str, cutoff, lookbacks=N) -> DataFrame:
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    events = events_in(actions, start, end, *keys, "type", "time", "events").select(*keys, "type", "events", age_days(cutoff).alias("age"))
    exprs = [events_where((F.col("age") < n) & is_type(c)).alias(f"latest_{name}_{n}d")
             for n in lookbacks for c, name in TYPES.items()]
    return events.groupBy(*keys).agg(*exprs)


def multi_bucket_decay(actions: DataFrame, grain: str, cutoff, widths=N,
                       n_buckets: int = config.NEWEST_BUCKETS) -> DataFrame:
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    events = events_in(actions, start, end, *keys, "type", "time", "events").select(*keys, "type", "events", age_days(cutoff).alias("age"))
    exprs = []
    for w in widths:
        b = F.floor(F.col("age") / F.lit(w))
        weight = F.when(b < n_buckets, F.pow(b + 1, F.lit(config.BUCKET_DECAY_EXPONENT))).otherwise(F.lit(0.0))
        exprs += [F.sum(F.when(is_type(c), weight * F.col("events")).otherwise(F.lit(0.0))).alias(f"decay_{name}_w{w}")
                  for c, name in TYPES.items()]
    return events.groupBy(*keys).agg(*exprs)


def multi_distinct_counterparts(actions: DataFrame, grain: str, cutoff, lookbacks=N) -> DataFrame:
    """distinct_counterparts for several look-backs: the newest event per (user, item, type),
    then one conditional count per length."""
    key = grain_keys(grain)[0]
    start, end = last_days(cutoff, max(lookbacks))
    last = (events_in(actions, start, end, "user_id", "sku_id", "type", "time")
            .where(F.col("type").isin(*volume.COUNTERPART_TYPES))
            .groupBy("user_id", "sku_id", "type").agg(F.max("time").alias("time")))
    exprs = [count_where(_recent(cutoff, n) & is_type(c)).alias(f"d_{TYPES[c]}_{n}d")
             for n in lookbacks for c in volume.COUNTERPART_TYPES]
    return last.groupBy(key).agg(*exprs)


def multi_active_ages(actions: DataFrame, grain: str, cutoff, lookbacks=N) -> DataFrame:
    """Distinct ages (active_days_by_type) and distinct n-day buckets over F (active_buckets)
    for several lengths, from one table of distinct (key, type, age)."""
    keys = grain_keys(grain)
    start, end = feature_window(cutoff)
    ages = (events_in(actions, start, end, *keys, "type", "time")
            .groupBy(*keys, "type", age_days(cutoff).alias("age")).agg(F.max("time").alias("newest")))
    exprs = []
    for n in lookbacks:
        boundary = ts_lit(days_before(cutoff, n))
        in_last = (F.col("age") < n) | ((F.col("age") == n) & (F.col("newest") == boundary))
        exprs += [count_where(in_last & is_type(c)).alias(f"days_{name}_{n}d") for c, name in TYPES.items()]
        # the feature window has at most 33 buckets, so their set fits the bits of a bigint
        bucket = F.floor(F.col("age") / F.lit(n)).cast("int")
        exprs += [F.coalesce(F.bit_count(F.bit_or(F.when(is_type(c), F.call_function("shiftleft", F.lit(1).cast("bigint"), bucket)))),
                             F.lit(0)).cast("bigint").alias(f"buckets_{name}_w{n}") for c, name in TYPES.items()]
    return ages.groupBy(*keys).agg(*exprs)


def multi_catalogue_share(actions: DataFrame, catalogue: DataFrame, cutoff, lookbacks=N) -> DataFrame:
    """catalogue_share for several look-backs. Events are rolled up per (user, item, type,
    date) before the catalogue join; the look-backs start at midnights, so the date decides
    membership exactly."""
    start, end = last_days(cutoff, max(lookbacks))
    flagged = (events_in(actions, start, end, "user_id", "sku_id", "type", "time", "events")
               .groupBy("user_id", "sku_id", "type", F.to_date("time").alias("date")).agg(F.sum("events").alias("n"))
               .join(catalogue.select("sku_id").distinct().withColumn("_cat", F.lit(True)), "sku_id", "left"))
    since = {n: F.col("date") >= date_lit(days_before(cutoff, n)) for n in lookbacks}
    cells = flagged.groupBy("user_id", "type").agg(
        *[F.sum(F.when(r, F.col("n"))).alias(f"all_{n}") for n, r in since.items()],
        *[F.sum(F.when(r & F.col("_cat"), F.col("n"))).alias(f"cat_{n}") for n, r in since.items()])
    wide = side_by_side(cells, ["user_id"], *[F.max(f"cat_{n}").isNotNull().alias(f"has_cat_{n}") for n in lookbacks])
    counts, ratios = [], []
    for n in lookbacks:
        for name in TYPES.values():
            counts.append(F.coalesce(F.col(f"{name}.all_{n}"), F.lit(0)).cast("bigint").alias(f"all_{name}_{n}d"))
            counts.append(F.when(F.col(f"has_cat_{n}"), F.coalesce(F.col(f"{name}.cat_{n}"), F.lit(0)).cast("bigint")).alias(f"cat_{name}_{n}d"))
            if n > 7:
                ratios.append(safe_ratio(F.col(f"cat_{name}_{n}d"), F.col(f"all_{name}_{n}d")).alias(f"ratio_{name}_{n}d"))
    return wide.select("user_id", *counts).select("*", *ratios)


def multi_lagged_buckets(actions: DataFrame, cutoff, widths=N, n_buckets: int = config.NEWEST_BUCKETS) -> DataFrame:
    """lagged_bucket_counts for several widths in one aggregation."""
    start, end = feature_window(cutoff)
    events = events_in(actions, start, end, "user_id", "type", "time", "events").select("user_id", "type", "events", age_days(cutoff).alias("age"))
    cells = [(w, k) for w in widths for k in range(n_buckets)]
    sums = [F.sum(F.when(F.floor(F.col("age") / F.lit(w)) == k, F.col("events"))).alias(f"b{k}_w{w}") for w, k in cells]
    wide = side_by_side(events.groupBy("user_id", "type").agg(*sums), ["user_id"],
                        *[F.max(f"b{k}_w{w}").isNotNull().alias(f"active_b{k}_w{w}") for w, k in cells])
    return wide.select("user_id", *[
        F.when(F.col(f"active_b{k}_w{w}"), F.coalesce(F.col(f"{name}.b{k}_w{w}"), F.lit(0)).cast("bigint")).alias(f"b{k}_{name}_w{w}")
        for w, k in cells for name in TYPES.values()])


def multi_pre_purchase(actions: DataFrame, cutoff, lookbacks=N) -> DataFrame:
    """pre_purchase_activity for several look-backs in one pass over the log. Each purchase
    day is expanded to the longest look-back, keeping how many days before the purchase each
    date lies; a length counts only the dates within it, and a pair enters a length's per-user
    figures only when something matched within that length (as in the stand-alone block)."""
    longest = max(lookbacks)
    f_start, end = feature_window(cutoff)
    daily = (events_in(actions, days_before(f_start, longest), end, "user_id", "sku_id", "type", "time", "events")
             .groupBy("user_id", "sku_id", F.to_date("time").alias("date"), "type").agg(F.sum("events").alias("cnt")))
    buys = (daily.where(is_type(config.BUY) & (F.col("date") >= date_lit(f_start)))
            .select("user_id", "sku_id", F.col("date").alias("buy_date"), F.col("cnt").alias("n_buys")))
    targets = (buys.select("user_id", "sku_id", "buy_date", "n_buys",
                           F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("lag"))
               .select("user_id", "sku_id", "n_buys", "lag", F.date_sub("buy_date", F.col("lag")).alias("date")))
    matched = daily.join(targets, ["user_id", "sku_id", "date"])
    pair_aggs = []
    for n in lookbacks:
        within = F.col("lag") <= n
        pair_aggs.append(count_where(within).alias(f"m_{n}"))
        pair_aggs += [F.sum(F.when(within & is_type(code), F.col("cnt") * F.col("n_buys")).otherwise(F.lit(0)))
                      .alias(f"s_{name}_{n}") for code, name in TYPES.items()]
    per_pair = matched.groupBy("user_id", "sku_id").agg(*pair_aggs)
    exprs = []
    for n in lookbacks:
        hit = F.col(f"m_{n}") > 0
        for stat in ("min", "max", "mean"):
            for name in TYPES.values():
                col = F.when(hit, F.col(f"s_{name}_{n}"))
                value = {"min": F.min(col), "max": F.max(col), "mean": F.avg(col.cast("double"))}[stat]
                exprs.append(value.alias(f"{stat}_{name}_{n}d"))
    return per_pair.groupBy("user_id").agg(*exprs)


def multi_category_breadth(actions: DataFrame, cutoff, lookbacks=N) -> DataFrame:
    start, end = last_days(cutoff, max(lookbacks))
    per_cate = (events_in(actions, start, end, "user_id", "cate", "time")
                .groupBy("user_id", "cate").agg(F.max("time").alias("newest")))
    exprs = []
    for n in lookbacks:
        r = F.col("newest") >= ts_lit(days_before(cutoff, n))
        touched = F.max(F.when(r & (F.col("cate") == config.TARGET_CATEGORY), 1).otherwise(0))
        n_cat = count_where(r)
        exprs += [touched.alias(f"touched_target_{n}d"), n_cat.alias(f"n_categories_{n}d"),
                  safe_ratio(touched, F.nullif(n_cat, F.lit(0))).alias(f"breadth_ratio_{n}d")]
    return per_cate.groupBy("user_id").agg(*exprs)


def multi_type_intensity(actions: DataFrame, cutoff, lookbacks=N) -> DataFrame:
    """type_intensity for several look-backs in one aggregation; NULL where the user had no event in a look-back."""
    start, end = last_days(cutoff, max(lookbacks))
    aggs, cols = [], []
    for n in lookbacks:
        chosen = _recent(cutoff, n)
        aggs += [F.min(F.when(chosen, F.col("time"))).alias(f"first_{n}"), F.max(F.when(chosen, F.col("time"))).alias(f"last_{n}"),
                 F.sum(F.when(chosen, F.col("events"))).alias(f"count_{n}")]
        for name in TYPES.values():
            at, active = f"{name}_{n}d", F.col(f"active_{n}")
            span = F.coalesce(floor_hours(F.col(f"{name}.first_{n}"), F.col(f"{name}.last_{n}")) + 1, F.lit(0)).cast("bigint")
            count = F.coalesce(F.col(f"{name}.count_{n}"), F.lit(0)).cast("bigint")
            cols += [F.when(active, span).alias(f"span_{at}"), F.when(active, count).alias(f"count_{at}"),
                     F.when(active, ratio_or_zero(count, span)).alias(f"rate_{at}")]
    cells = events_in(actions, start, end, "user_id", "type", "time", "events").groupBy("user_id", "type").agg(*aggs)
    active = [F.max(f"count_{n}").isNotNull().alias(f"active_{n}") for n in lookbacks]
    return side_by_side(cells, ["user_id"], *active).select("user_id", *cols)


# Blocks per grain ---------------------------------------------------------------------------

# ``days`` is the log without what tells items, brands or modules apart (``rollup.condensed_log``), for the blocks that
# need only the key, type and time of events; ``everyone`` is the whole log where ``actions`` holds certain keys only.

def user_blocks_for_pairs(actions, shoppers, products, cutoff, days=None) -> list[tuple[str, DataFrame]]:
    h = history(cutoff)
    days = actions if days is None else days
    return [
        ("onehot", dimensions.user_one_hot(shoppers)),
        ("flags", volume.type_flags(days, "user", cutoff)),
        ("conv", volume.conversion_ratios(days, "user", cutoff)),
        ("dpc", volume.days_per_conversion(days, "user", cutoff)),
        ("epc", volume.events_per_conversion(days, "user", cutoff)),
        ("mix", volume.type_mix(days, "user", cutoff)),
        ("repeat", volume.repeat_purchase_rate(actions, "user", cutoff)),
        ("cate", volume.category_counts(actions, "user", cutoff)),
        ("tshare", volume.target_purchase_share(actions, "user", cutoff)),
        ("gap", cadence.mean_visit_gap(days, "user", cutoff)),
        ("gaptype", cadence.mean_visit_gap_by_type(days, "user", cutoff)),
        ("intensity", cadence.type_intensity(days, "user", *h)),
        ("recency", cadence.recency_by_type(days, "user", cutoff)),
        ("lastday", pairwise.last_day_counts(days, "user", cutoff)),
        ("c2p", pairwise.click_to_purchase_hours(actions, "user", cutoff)),
        ("buyhist", cadence.purchase_histogram(days, "user", cutoff)),
        ("counts", multi_type_counts(days, "user", cutoff)),
        ("distinct", multi_distinct_counterparts(actions, "user", cutoff)),
        ("cartfollow", multi_cart_follow(actions, "user", cutoff)),
        ("modules", multi_click_modules(actions, "user", cutoff)),
        ("catshare", multi_catalogue_share(actions, products, cutoff)),
        ("latest", multi_latest_buckets(days, "user", cutoff)),
        ("ages", multi_active_ages(days, "user", cutoff)),
        ("decay", multi_bucket_decay(days, "user", cutoff)),
    ]


def item_blocks(actions, products, comments, cutoff, days=None) -> list[tuple[str, DataFrame]]:
    h = history(cutoff)
    days = actions if days is None else days
    return [
        ("onehot", dimensions.item_one_hot(products)),
        ("comments", dimensions.comment_snapshot(comments, cutoff)),
        ("flags", volume.type_flags(days, "item", cutoff)),
        ("conv", volume.conversion_ratios(days, "item", cutoff)),
        ("dpc", volume.days_per_conversion(days, "item", cutoff)),
        ("epc", volume.events_per_conversion(days, "item", cutoff)),
        ("mix", volume.type_mix(days, "item", cutoff)),
        ("repeat", volume.repeat_purchase_rate(actions, "item", cutoff)),
        ("returning", volume.returning_buyer_rate(actions, cutoff)),
        ("gap", cadence.mean_visit_gap(days, "item", cutoff)),
        ("gaptype", cadence.mean_visit_gap_by_type(days, "item", cutoff)),
        ("intensity", cadence.type_intensity(days, "item", *h)),
        ("recency", cadence.recency_by_type(days, "item", cutoff)),
        ("lastday", pairwise.last_day_counts(days, "item", cutoff)),
        ("c2p", pairwise.click_to_purchase_hours(actions, "item", cutoff)),
        ("buyhist", cadence.purchase_histogram(days, "item", cutoff)),
        ("counts", multi_type_counts(days, "item", cutoff)),
        ("distinct", multi_distinct_counterparts(actions, "item", cutoff)),
        ("cartfollow", multi_cart_follow(actions, "item", cutoff)),
        ("modules", multi_click_modules(actions, "item", cutoff)),
        ("latest", multi_latest_buckets(days, "item", cutoff)),
        ("ages", multi_active_ages(days, "item", cutoff)),
        ("decay", multi_bucket_decay(days, "item", cutoff)),
    ]


def pair_blocks(actions, cutoff, everyone=None) -> list[tuple[str, DataFrame]]:
    h = history(cutoff)
    everyone = actions if everyone is None else everyone
    return [
        ("intensity", cadence.type_intensity(actions, "pair", *h)),
        ("recency", cadence.recency_by_type(actions, "pair", cutoff)),
        ("lastday", pairwise.last_day_counts(actions, "pair", cutoff)),
        ("share", pairwise.pair_share_by_type(everyone, cutoff)),
        ("buyhist", cadence.purchase_histogram(actions, "pair", cutoff)),
        ("decay", cadence.event_decay_score(actions, "pair", cutoff).drop("cate", "brand")),
        ("fshare", pairwise.pair_share(everyone, cutoff)),
        ("flags", volume.type_flags(actions, "pair", cutoff, N)),
        ("modules", multi_click_modules(actions, "pair", cutoff)),
        ("latest", multi_latest_buckets(actions, "pair", cutoff)),
        ("ages", multi_active_ages(actions, "pair", cutoff).select(
            "user_id", "sku_id", *[f"buckets_{name}_w{n}" for n in N for name in TYPES.values()])),
        ("counts", multi_type_counts(actions, "pair", cutoff, PAIR_COUNT_DAYS)),
    ]


def user_model_blocks(actions, shoppers, products, cutoff, days=None, everyone=None) -> dict[int, list[tuple[str, DataFrame]]]:
    """The three nested user feature sets: 0, then 1 = 0 plus brand breadth and pre-purchase
    activity, then 2 = 1 plus brand depth, category breadth and type intensity by window."""
    h = history(cutoff)
    days = actions if days is None else days
    everyone = actions if everyone is None else everyone
    set0 = [
        ("flags", volume.type_flags(days, "user", cutoff)),
        ("dpc", volume.days_per_conversion(days, "user", cutoff)),
        ("epc", volume.events_per_conversion(days, "user", cutoff)),
        ("mix", volume.type_mix(days, "user", cutoff)),
        ("repeat", volume.repeat_purchase_rate(actions, "user", cutoff)),
        ("tshare", volume.target_purchase_share(actions, "user", cutoff)),
        ("gap", cadence.mean_visit_gap(days, "user", cutoff)),
        ("gaptype", cadence.mean_visit_gap_by_type(days, "user", cutoff)),
        ("intensity", cadence.type_intensity(days, "user", *h)),
        ("recency", cadence.recency_by_type(days, "user", cutoff)),
        ("lastday", pairwise.last_day_counts(days, "user", cutoff)),
        ("profile", profile.user_profile(everyone, products, shoppers, cutoff)),
        ("cate", volume.category_counts(actions, "user", cutoff, window=feature_window)),
        ("pyramid", cadence.active_day_pyramid_wide(days, "user", cutoff)),
        ("buyhist", cadence.purchase_histogram(days, "user", cutoff)),
        ("c2p", pairwise.click_to_purchase_hours(actions, "user", cutoff, window=feature_window)),
        ("counts", multi_type_counts(days, "user", cutoff)),
        ("distinct_all", volume.distinct_counterparts(actions, "user", cutoff, (h[1] - h[0]).days)),
        ("distinct", multi_distinct_counterparts(actions, "user", cutoff)),
        ("cartfollow", multi_cart_follow(actions, "user", cutoff)),
        ("modules", multi_click_modules(actions, "user", cutoff)),
        ("catshare", multi_catalogue_share(actions, products, cutoff)),
        ("latest", multi_latest_buckets(days, "user", cutoff)),
        ("ages", multi_active_ages(days, "user", cutoff)),
        ("lagged", multi_lagged_buckets(days, cutoff)),
        ("decay", multi_bucket_decay(days, "user", cutoff)),
    ]
    set1 = [("brands", volume.brand_breadth(actions, cutoff)), ("prebuy", multi_pre_purchase(actions, cutoff))]
    set2 = [("depth", volume.brand_depth(actions, cutoff)), ("breadth", multi_category_breadth(actions, cutoff)),
            ("intensity_n", multi_type_intensity(days, cutoff))]
    return {0: set0, 1: set0 + set1, 2: set0 + set1 + set2}


# Blocks that the pair model and the user models define alike.
COMMON_USER_BLOCKS = (
    "flags", "dpc", "epc", "mix", "repeat", "tshare", "gap", "gaptype", "intensity", "recency", "lastday", "buyhist",
    "counts", "distinct", "cartfollow", "modules", "catshare", "latest", "ages", "decay")


# Assembly ---------------------------------------------------------------------------------

def spread_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The distinct keys of some rows, on disk in as many partitions as their number needs (``KEYS_PER_PARTITION`` each)."""
    checkpoint_root(rows.sparkSession)
    found = rows.select(*keys).distinct().checkpoint(eager=True)
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(found.count() / KEYS_PER_PARTITION))
    return on_disk(found.repartition(partitions, *keys))


def events_of(actions: DataFrame, keys_df: DataFrame, cutoff) -> DataFrame:
    """The events before the cutoff of the keys that ``spread_keys`` gave, partitioned like these: aggregating them by key
    and joining the outcome to the keys moves no rows, and no work is spent on keys that a matrix leaves out."""
    keys = keys_df.columns
    mine = actions.where(F.col("time") < ts_lit(cutoff)).join(keys_df, keys, "left_semi")
    return on_disk(mine.repartition(keys_df.rdd.getNumPartitions(), *keys))


def released(result: DataFrame, *inputs: DataFrame) -> DataFrame:
    """A finished result, after giving back the disk that its inputs took."""
    for rows in inputs:
        rows.unpersist()
    return result


def packed_join(keys_df: DataFrame, keys: list[str], blocks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Left-join named blocks onto a table of keys, with one struct column for each block.

    So a join plans and copies a column per block, not one per feature."""
    out = keys_df
    for name, block in blocks:
        out = out.join(block.select(*keys, F.struct(*[c for c in block.columns if c not in keys]).alias(name)), keys, "left")
    return out


def join_blocks(keys_df: DataFrame, keys: list[str], blocks: list[tuple[str, DataFrame]], prefix: str,
                ready: DataFrame | None = None) -> DataFrame:
    """Left-join named blocks onto a table of keys, a few in each of several joins that run at the same time.

    Blocks whose columns ``ready`` holds already are taken from there instead of being computed."""
    checkpoint_root(keys_df.sparkSession)
    distinct = keys_df.select(*keys).distinct()
    held = set() if ready is None else set(ready.columns)
    columns, missing = [], []
    for name, block in blocks:
        features = {c: f"{prefix}{name}__{c}" for c in block.columns if c not in keys}
        known = held.issuperset(features.values())
        columns += [(F.col("_ready")[full] if known else F.col(name)[c]).alias(full) for c, full in features.items()]
        if not known:
            missing.append((name, block))
    groups = [missing[i:i + BLOCKS_PER_JOIN] for i in range(0, len(missing), BLOCKS_PER_JOIN)]
    parts = at_once(*[lambda g=g: on_disk(packed_join(distinct, keys, g)) for g in groups]) if groups else []
    out = distinct
    for part in parts:
        out = out.join(part, keys, "left")
    if ready is not None:
        out = packed_join(out, keys, [("_ready", ready)])
    return released(out.select(*keys, *columns).checkpoint(eager=True), *parts)


def fill_numeric(df: DataFrame, value=0) -> DataFrame:
    """Replace missing and NaN numeric values by ``value``; trees reject them in vectors."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.coalesce(F.nanvl(F.col(f.name), F.lit(None)), F.lit(float(value))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).fillna(value)


def _user_logs(actions, users, cutoff) -> tuple[DataFrame, DataFrame]:
    """The events of certain users, and the same without what tells items, brands or modules apart."""
    mine = events_of(actions, users, cutoff)
    return mine, on_disk(condensed_log(mine, "user_id", "type"))


def _joined_users(actions, shoppers, products, cutoff, known, common=None) -> DataFrame:
    users = spread_keys(known, "user_id")
    mine, days = _user_logs(actions, users, cutoff)
    blocks = user_blocks_for_pairs(mine, shoppers, products, cutoff, days)
    return released(join_blocks(users, ["user_id"], blocks, "u_", common), users, mine, days)


def _joined_items(actions, products, comments, cutoff, known) -> DataFrame:
    """As one item may have a large share of all events, only its few rows a day and type are brought together."""
    items = spread_keys(known, "sku_id")
    mine = actions.where(F.col("time") < ts_lit(cutoff)).join(items, "sku_id", "left_semi").checkpoint(eager=True)
    days = events_of(condensed_log(mine, "sku_id", "type"), items, cutoff)
    return released(join_blocks(items, ["sku_id"], item_blocks(mine, products, comments, cutoff, days), "i_"), items, days)


def _joined_pairs(actions, cutoff, known) -> DataFrame:
    pairs = spread_keys(known, "user_id", "sku_id")
    mine = events_of(actions, pairs, cutoff)
    return released(join_blocks(pairs, ["user_id", "sku_id"], pair_blocks(mine, cutoff, actions), "p_"), pairs, mine)


def common_user_blocks(actions, shoppers, products, cutoff) -> DataFrame:
    """The blocks that both matrices need, for every user candidate; users of pair candidates are among them."""
    users = spread_keys(cand.user_candidates(actions, cutoff), "user_id")
    mine, days = _user_logs(actions, users, cutoff)
    blocks = [(name, block) for name, block in user_blocks_for_pairs(mine, shoppers, products, cutoff, days) if name in COMMON_USER_BLOCKS]
    return released(join_blocks(users, ["user_id"], blocks, "u_"), users, mine, days)


def pair_matrix(actions, shoppers, products, comments, cutoff, with_labels: bool = True, common: DataFrame | None = None) -> DataFrame:
    """One row per pair candidate at the cutoff with user, item and pair blocks (and the
    label of the following window when ``with_labels``). ``common`` is what ``common_user_blocks`` gave."""
    pairs = cand.pair_candidates(actions, cutoff).checkpoint(eager=True)
    users, items, both = at_once(
        lambda: _joined_users(actions, shoppers, products, cutoff, pairs, common),
        lambda: _joined_items(actions, products, comments, cutoff, pairs),
        lambda: _joined_pairs(actions, cutoff, pairs))
    matrix = both.join(users, "user_id", "left").join(items, "sku_id", "left")
    if with_labels:
        matrix = cand.labelled(matrix, cand.pair_labels(actions, cutoff), ["user_id", "sku_id"])
    return fill_numeric(matrix)


def scaled_pair_matrix(actions, shoppers, products, comments, cutoff) -> DataFrame:
    """The labelled pair matrix with every feature between 0 and 1, for models that need features of one size.

    A feature's smallest and largest value are those over every user, item or pair known before the cutoff,
    candidates or not. A constant feature and a missing value give 0."""
    seen = events_in(actions, *history(cutoff), "user_id", "sku_id")
    users = seen.select("user_id").unionByName(shoppers.select("user_id"))
    items = seen.select("sku_id").unionByName(products.select("sku_id")).unionByName(comments.select("sku_id"))
    of_user, of_item, of_pair = at_once(
        lambda: min_max_scale(_joined_users(actions, shoppers, products, cutoff, users), ["user_id"]),
        lambda: min_max_scale(_joined_items(actions, products, comments, cutoff, items), ["sku_id"]),
        lambda: min_max_scale(_joined_pairs(actions, cutoff, seen), ["user_id", "sku_id"]))
    matrix = (cand.pair_candidates(actions, cutoff).join(of_pair, ["user_id", "sku_id"], "left")
              .join(of_user, "user_id", "left").join(of_item, "sku_id", "left"))
    return fill_numeric(cand.labelled(matrix, cand.pair_labels(actions, cutoff), ["user_id", "sku_id"]))


def user_matrix(actions, shoppers, products, cutoff, with_labels: bool = True, common: DataFrame | None = None) -> DataFrame:
    """One row per user candidate with the widest user feature set (set 2); the narrower
    sets are column subsets (see ``user_feature_sets``). ``common`` is what ``common_user_blocks`` gave."""
    users = spread_keys(cand.user_candidates(actions, cutoff), "user_id")
    mine, days = _user_logs(actions, users, cutoff)
    blocks = user_model_blocks(mine, shoppers, products, cutoff, days, actions)[2]
    matrix = released(join_blocks(users, ["user_id"], blocks, "u_", common), users, mine, days)
    if with_labels:
        matrix = cand.labelled(matrix, cand.user_labels(actions, cutoff), ["user_id"])
    return fill_numeric(matrix)


def user_feature_sets(matrix: DataFrame) -> dict[int, list[str]]:
    """Feature columns of user models 0, 1 and 2 within a user matrix."""
    extra1 = ("u_brands__", "u_prebuy__")
    extra2 = ("u_depth__", "u_breadth__", "u_intensity_n__")
    cols = [c for c in matrix.columns if c.startswith("u_")]
    set2 = cols
    set1 = [c for c in cols if not c.startswith(extra2)]
    set0 = [c for c in set1 if not c.startswith(extra1)]
    return {0: set0, 1: set1, 2: set2}
