"""The user profile: counts, conversion, span, rates, item popularity and catalogue share.

Catalogue events are the events of known shoppers on catalogue items; full events are all
events of the same shoppers. The log is first rolled up per (user, item, type, date) with
the count and the first and last time: every window here starts at a midnight, so the date
decides window membership exactly and the rollup loses nothing the profile needs. Only
rolled-up rows meet the shopper and catalogue joins. Conditional aggregations per user and date, then per user,
produce every count and time extreme (``profile_base``); the individual blocks are
projections of it, plus the two pair-level aggregations of ``per_item_depth`` and
``touched_item_popularity`` over the same rollup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import is_type, smoothed_ratio
from cartwheel.functions.timecols import date_lit, days_before, fractional_hours, ts_lit
from cartwheel.operators.dimensions import clean_shoppers
from cartwheel.operators.events import counted
from cartwheel.session import checkpoint_root

TYPES = config.ACTION_TYPES
SEVEN = [*TYPES.values(), "total"]
ROWS_PER_PARTITION = 1_000_000
WINDOWS = {"all": None, "30d": 30, "5d": 5, "3d": 3, "1d": 1}


def _type_condition(name: str):
    if name == "total":
        return F.lit(True)
    code = {v: k for k, v in TYPES.items()}[name]
    return is_type(code)


def daily_rollup(actions: DataFrame, cutoff) -> DataFrame:
    """Events before the cutoff per (user, item, type, date): count, first and last time.

    A user's events are brought together first, in as many partitions as the log's rows need, so that the memory of a
    task depends neither on how much of the log it reads nor on the size of the log."""
    partitions = max(actions.sparkSession.sparkContext.defaultParallelism, math.ceil(actions.count() / ROWS_PER_PARTITION))
    return (counted(actions).where(F.col("time") < ts_lit(cutoff))
            .select("user_id", "sku_id", "type", "time", "events").repartition(partitions, "user_id")
            .groupBy("user_id", "sku_id", "type", F.to_date("time").alias("date"))
            .agg(F.sum("events").alias("n"), F.min("time").alias("first"), F.max("time").alias("last")))


def flag_catalogue_events(actions: DataFrame, products: DataFrame, shoppers: DataFrame, cutoff) -> DataFrame:
    """The daily rollup of known shoppers' events, with ``is_cat`` marking catalogue items."""
    items = products.select("sku_id").distinct().withColumn("is_cat", F.lit(True))
    users = shoppers.select("user_id").distinct()
    return (daily_rollup(actions, cutoff)
            .join(users, "user_id", "left_semi")
            .join(items, "sku_id", "left")
            .withColumn("is_cat", F.coalesce(F.col("is_cat"), F.lit(False))))


def _since(cutoff, days: int):
    """Rollup rows inside [cutoff - days, cutoff): the cutoff is a midnight, so by date."""
    return F.col("date") >= date_lit(days_before(cutoff, days))


def _events_where(condition) -> F.Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).cast("bigint")


def profile_base(actions: DataFrame, products: DataFrame, shoppers: DataFrame, cutoff) -> DataFrame:
    """Per shopper with a catalogue event before the cutoff: catalogue and full counts per
    type and window, catalogue active dates, and first/last catalogue event times."""
    return base_from_rollup(flag_catalogue_events(actions, products, shoppers, cutoff), cutoff)


def base_from_rollup(events: DataFrame, cutoff) -> DataFrame:
    """``profile_base`` over an already flagged rollup (see ``flag_catalogue_events``).

    Events are summed per user and date first, so that the many columns of the windows exist once per user only."""
    is_cat = F.col("is_cat")
    sums = [_events_where(_type_condition(name) & cond).alias(f"{kind}_{name}")
            for name in SEVEN for kind, cond in (("cat", is_cat), ("full", F.lit(True)))]
    days = events.groupBy("user_id", "date").agg(
        *sums, F.min(F.when(is_cat, F.col("first"))).alias("first"), F.max(F.when(is_cat, F.col("last"))).alias("last"))
    exprs = []
    for window, length in WINDOWS.items():
        in_window = F.lit(True) if length is None else _since(cutoff, length)
        exprs += [F.sum(F.when(in_window, F.col(f"{kind}_{name}")).otherwise(F.lit(0))).alias(f"{kind}_{name}_{window}")
                  for name in SEVEN for kind in ("cat", "full")]
    recent = _since(cutoff, 5)
    exprs += [
        F.count_if(F.col("cat_total") > 0).alias("active_dates"),
        F.min("first").alias("first_all"),
        F.max("last").alias("last_all"),
        F.min(F.when(recent, F.col("first"))).alias("first_5d"),
        F.max(F.when(recent, F.col("last"))).alias("last_5d"),
    ]
    return days.groupBy("user_id").agg(*exprs).where(F.col("cat_total_all") > 0)


def _counts_columns() -> list[F.Column]:
    cols = [F.col(f"cat_{n}_{w}") for w in ("all", "30d", "5d", "1d") for n in SEVEN]
    cols.append(F.col("cat_total_3d"))
    for w in ("30d", "5d"):
        active = F.col(f"cat_total_{w}") > 0
        cols += [F.when(active, F.col(f"full_{n}_{w}")).otherwise(F.lit(0)).alias(f"full_{n}_{w}") for n in SEVEN]
    return cols


def profile_counts(base: DataFrame) -> DataFrame:
    """Catalogue counts for all, 30, 5 and 1 days and the 3-day total; full-log counts for 30
    and 5 days where the user has catalogue events in that window, else 0."""
    return base.select("user_id", *_counts_columns())


def smoothed_conversion(base: DataFrame) -> DataFrame:
    """100 x purchases / (x + epsilon) for browse, cart, click, follow; 100 x removes / (carts + epsilon)."""
    return base.select("user_id", *_conversion_columns())


def _conversion_columns() -> list[F.Column]:
    c = {n: F.col(f"cat_{n}_all") for n in SEVEN}
    return [
        smoothed_ratio(c["buy"], c["browse"], 100.0).alias("buy_browse"),
        smoothed_ratio(c["buy"], c["cart"], 100.0).alias("buy_cart"),
        smoothed_ratio(c["buy"], c["click"], 100.0).alias("buy_click"),
        smoothed_ratio(c["buy"], c["follow"], 100.0).alias("buy_follow"),
        smoothed_ratio(c["remove"], c["cart"], 100.0).alias("remove_cart")]


def _span_all() -> F.Column:
    return fractional_hours(F.col("first_all"), F.col("last_all"))


def activity_span(base: DataFrame, cutoff) -> DataFrame:
    """Distinct catalogue dates; unfloored hours first to last (all, 5 days); hours from the
    last 5-day event to the cutoff. 5-day values are 0.0 without an event there."""
    return base.select("user_id", *_span_columns(cutoff))


def _span_columns(cutoff) -> list[F.Column]:
    return [
        F.col("active_dates").cast("bigint").alias("active_dates"),
        _span_all().alias("span_hours_all"),
        F.coalesce(fractional_hours(F.col("first_5d"), F.col("last_5d")), F.lit(0.0)).alias("span_hours_5d"),
        F.coalesce(fractional_hours(F.col("last_5d"), ts_lit(cutoff)), F.lit(0.0)).alias("idle_hours_5d")]


def _rates() -> list[F.Column]:
    return [(F.col(f"cat_{n}_all").cast("double") / (_span_all() + F.lit(config.EPSILON))).alias(f"rate_{n}")
            for n in SEVEN]


def hourly_rates(base: DataFrame) -> DataFrame:
    """All-time catalogue counts divided by (span in hours + epsilon)."""
    return base.select("user_id", *_rates())


SHARE_5D = ("browse", "cart", "remove", "click")


def smoothed_catalogue_share(base: DataFrame) -> DataFrame:
    """100 x catalogue count / (full count + epsilon) per type for all and 30 days, and for
    browse, cart, remove and click over 5 days; 0.0 for a window without catalogue events."""
    return base.select("user_id", *_share_columns())


def _share_columns() -> list[F.Column]:
    cols = []
    for w, names in (("all", SEVEN), ("30d", SEVEN), ("5d", SHARE_5D)):
        active = F.col(f"cat_total_{w}") > 0
        for n in names:
            share = smoothed_ratio(F.col(f"cat_{n}_{w}"), F.col(f"full_{n}_{w}"), 100.0)
            cols.append(F.when(active, share).otherwise(F.lit(0.0)).alias(f"share_{n}_{w}"))
    return cols


def activity_momentum(base: DataFrame) -> DataFrame:
    """5-day catalogue total / (all-time total + epsilon), and each 1-day count minus the
    hourly rate of the same type (the mixed units are part of the definition)."""
    return base.select("user_id", *_momentum_columns())


def _momentum_columns() -> list[F.Column]:
    rates = {n: (F.col(f"cat_{n}_all").cast("double") / (_span_all() + F.lit(config.EPSILON))) for n in SEVEN}
    return [smoothed_ratio(F.col("cat_total_5d"), F.col("cat_total_all")).alias("momentum"),
            *[(F.col(f"cat_{n}_1d").cast("double") - rates[n]).alias(f"diff_{n}") for n in SEVEN]]


def level_tenure_ratio(shoppers: DataFrame, as_of=config.TENURE_AS_OF) -> DataFrame:
    """Level, tenure months and band, 100 x level / (months + epsilon), level / (band + epsilon)."""
    users = clean_shoppers(shoppers, as_of)
    return users.select(
        "user_id", "user_lv_cd", "reg_months", "reg_band",
        smoothed_ratio(F.col("user_lv_cd"), F.col("reg_months"), 100.0).alias("lv_per_month"),
        smoothed_ratio(F.col("user_lv_cd"), F.col("reg_band")).alias("lv_per_band"))


def catalogue_pairs(flagged: DataFrame, cutoff) -> DataFrame:
    """Per (user, catalogue item): the seven counts over all time (``all_*``) and over the
    last 5 days (``5d_*``), from a flagged rollup."""
    recent = _since(cutoff, 5)
    exprs = []
    for n in SEVEN:
        exprs.append(_events_where(_type_condition(n)).alias(f"all_{n}"))
        exprs.append(_events_where(recent & _type_condition(n)).alias(f"5d_{n}"))
    return flagged.where("is_cat").groupBy("user_id", "sku_id").agg(*exprs)


def depth_from_pairs(pairs: DataFrame) -> DataFrame:
    """Mean and max per user of the pair counts of ``catalogue_pairs``."""
    recent_pair = F.col("5d_total") > 0
    out = [F.avg(F.col(f"all_{n}").cast("double")).alias(f"all_mean_{n}") for n in SEVEN]
    out += [F.max(F.col(f"all_{n}")).cast("double").alias(f"all_max_{n}") for n in SEVEN if n not in ("buy", "remove")]
    out += [F.coalesce(F.avg(F.when(recent_pair, F.col(f"5d_{n}").cast("double"))), F.lit(0.0)).alias(f"5d_mean_{n}")
            for n in SEVEN]
    out += [F.coalesce(F.max(F.when(recent_pair, F.col(f"5d_{n}"))).cast("double"), F.lit(0.0)).alias(f"5d_max_{n}")
            for n in SEVEN]
    return pairs.groupBy("user_id").agg(*out)


def popularity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per user, mean and minimum over touched items of each item's all-user counts. Item
    totals are sums of pair counts, joined back on the item: one row per item meets each pair."""
    items = pairs.groupBy("sku_id").agg(*[F.sum(f"all_{n}").alias(f"i_{n}") for n in SEVEN])
    joined = pairs.select("user_id", "sku_id").join(items, "sku_id")
    exprs = [F.avg(F.col(f"i_{n}").cast("double")).alias(f"mean_{n}") for n in SEVEN]
    exprs += [F.min(F.col(f"i_{n}")).cast("double").alias(f"min_{n}") for n in SEVEN]
    return joined.groupBy("user_id").agg(*exprs)


def per_item_depth(actions: DataFrame, products: DataFrame, shoppers: DataFrame, cutoff) -> DataFrame:
    """Seven counts per pair, then their mean and max per user, for all time and 5 days.
    The all-time maximum omits buy and remove; a user without 5-day events gets 0.0 there."""
    return depth_from_pairs(catalogue_pairs(flag_catalogue_events(actions, products, shoppers, cutoff), cutoff))


def touched_item_popularity(actions: DataFrame, products: DataFrame, shoppers: DataFrame, cutoff) -> DataFrame:
    """Per user, the mean and minimum over the distinct catalogue items they touched of each
    item's seven counts over all users."""
    return popularity_from_pairs(catalogue_pairs(flag_catalogue_events(actions, products, shoppers, cutoff), cutoff))


def user_profile(actions: DataFrame, products: DataFrame, shoppers: DataFrame, cutoff,
                 as_of=config.TENURE_AS_OF) -> DataFrame:
    """Every cleaned shopper with the profile blocks left-joined and missing values set to 0.

    The flagged rollup is checkpointed to the shared folder once and feeds every block, so
    the log is scanned and rolled up a single time. The blocks derived from the per-user
    base are one projection of it, and item depth and item popularity share one per-pair
    aggregation: three user-keyed tables meet the shoppers instead of eight."""
    checkpoint_root(actions.sparkSession)
    flagged = flag_catalogue_events(actions, products, shoppers, cutoff).checkpoint(eager=True)
    base = base_from_rollup(flagged, cutoff)
    pairs = catalogue_pairs(flagged, cutoff)
    groups = [_counts_columns(), _conversion_columns(), _span_columns(cutoff), _rates(), _share_columns(),
              _momentum_columns()]
    from_base = base.select("user_id", *[c for g in groups for c in g])
    depth = depth_from_pairs(pairs)
    popularity = popularity_from_pairs(pairs)

    def names(frame: DataFrame) -> list[str]:
        return [c for c in frame.columns if c != "user_id"]

    counts, conversion, span, rates, share, momentum = (base.select(*g).columns for g in groups)
    users = level_tenure_ratio(shoppers, as_of)
    out = (users.join(from_base, "user_id", "left").join(depth, "user_id", "left")
           .join(popularity, "user_id", "left"))
    ordered = [*counts, *conversion, *names(depth), *span, *rates, *names(popularity), *share, *momentum]
    return out.select(*users.columns, *[F.col(c).alias(f"prof_{c}") for c in ordered]).fillna(0)
