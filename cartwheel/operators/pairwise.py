"""Features that relate a user-item pair to its user, its item or its own purchases.

Shares of a user's or an item's total are computed by aggregating to pairs
first and joining the per-user and per-item totals back on their key, never
by a window over the item: one item can hold a large share of all events and
a window would put all of them in one task. The joins are between aggregated
tables; adaptive execution broadcasts a side that turns out small and splits
a skewed key otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, events_where, flag, is_type, safe_ratio
from cartwheel.functions.timecols import age_days, date_lit, days_before, feature_window, floor_hours, history
from cartwheel.operators.events import events_in, grain_keys

TYPES = config.ACTION_TYPES


def last_day_counts(actions: DataFrame, grain: str, cutoff) -> DataFrame:
    """Per type, the number of events at that type's smallest age over the history; 0 if absent.
    Counts per (key, type, age) first, then ``min_by`` picks the newest age's count."""
    keys = grain_keys(grain)
    start, end = history(cutoff)
    per_age = (events_in(actions, start, end, *keys, "type", "time", "events")
               .groupBy(*keys, "type", age_days(cutoff).alias("age")).agg(F.sum("events").alias("cnt")))
    exprs = [F.coalesce(F.min_by("cnt", F.when(is_type(code), F.col("age"))), F.lit(0)).alias(f"last_{name}")
             for code, name in TYPES.items()]
    return per_age.groupBy(*keys).agg(*exprs)


SHARE_TYPES = (config.BROWSE, config.CART, config.BUY, config.FOLLOW)


def _keyed_events(actions: DataFrame, start, end, *columns: str) -> DataFrame:
    """Events with both keys present. Stating the non-null keys up front gives the pair,
    user and item branches of a share the same scan and aggregation, so Spark reuses one
    shuffle of pair counts for all three instead of aggregating the log three times."""
    return (events_in(actions, start, end, "user_id", "sku_id", "events", *columns)
            .where(F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()))


def pair_share_by_type(actions: DataFrame, cutoff, types=SHARE_TYPES) -> DataFrame:
    """For each listed type over the history: the pair's events / the user's events of that
    type, and / the item's; NULL where the pair lacks the type."""
    start, end = history(cutoff)
    names = [TYPES[t] for t in types]
    pairs = (_keyed_events(actions, start, end, "type").where(F.col("type").isin(*types))
             .groupBy("user_id", "sku_id").agg(*[events_where(is_type(t)).alias(f"p_{TYPES[t]}") for t in types]))
    users = pairs.groupBy("user_id").agg(*[F.sum(f"p_{n}").alias(f"u_{n}") for n in names])
    items = pairs.groupBy("sku_id").agg(*[F.sum(f"p_{n}").alias(f"i_{n}") for n in names])
    joined = pairs.join(users, "user_id").join(items, "sku_id")
    cols = []
    for n in names:
        present = F.col(f"p_{n}") > 0
        cols += [F.when(present, safe_ratio(F.col(f"p_{n}"), F.col(f"u_{n}"))).alias(f"of_user_{n}"),
                 F.when(present, safe_ratio(F.col(f"p_{n}"), F.col(f"i_{n}"))).alias(f"of_item_{n}")]
    return joined.select("user_id", "sku_id", *cols)


def pair_share(actions: DataFrame, cutoff) -> DataFrame:
    """The pair's events over F divided by its user's and by its item's events."""
    start, end = feature_window(cutoff)
    pairs = (_keyed_events(actions, start, end)
             .groupBy("user_id", "sku_id").agg(F.sum("events").alias("p")))
    users = pairs.groupBy("user_id").agg(F.sum("p").alias("u"))
    items = pairs.groupBy("sku_id").agg(F.sum("p").alias("i"))
    return (pairs.join(users, "user_id").join(items, "sku_id")
            .select("user_id", "sku_id", safe_ratio(F.col("p"), F.col("u")).alias("of_user"),
                    safe_ratio(F.col("p"), F.col("i")).alias("of_item")))


def click_to_purchase_hours(actions: DataFrame, grain: str, cutoff, window=history) -> DataFrame:
    """Per pair with a click and a purchase in the history (or another window that ends at the cutoff), floor(hours from the first click to
    the last purchase) + 1 (zero or negative when the purchase came first); min and max per key."""
    if grain not in ("user", "item"):
        raise ValueError("click_to_purchase_hours summarises pairs per user or per item")
    key = grain_keys(grain)[0]
    start, end = window(cutoff)
    pairs = (events_in(actions, start, end, "user_id", "sku_id", "type", "time")
             .where(F.col("type").isin(config.CLICK, config.BUY))
             .groupBy("user_id", "sku_id").agg(
                 F.min(F.when(is_type(config.CLICK), F.col("time"))).alias("first_click"),
                 F.max(F.when(is_type(config.BUY), F.col("time"))).alias("last_buy"))
             .where(F.col("first_click").isNotNull() & F.col("last_buy").isNotNull())
             .select(key, (floor_hours(F.col("first_click"), F.col("last_buy")) + 1).cast("bigint").alias("delay")))
    return pairs.groupBy(key).agg(F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"))


def pre_purchase_activity(actions: DataFrame, cutoff, days: int = 3) -> DataFrame:
    """Activity of a pair in the n calendar days before each of its purchases in F.

    Each purchase day is expanded to the n days before it, which turns the date band
    into an equi-join on (user, item, date) between daily purchase counts and daily event
    counts; a match contributes events x purchases, so an event counts once per matching
    purchase. Sums per pair and type, then min, max and mean per user over matched pairs.
    """
    f_start, end = feature_window(cutoff)
    lookback_start = days_before(f_start, days)
    daily = (events_in(actions, lookback_start, end, "user_id", "sku_id", "type", "time")
             .groupBy("user_id", "sku_id", F.to_date("time").alias("date"), "type").agg(F.count("*").alias("cnt")))
    # Daily purchase counts are rows of the same rollup: F starts at a midnight, so its
    # purchases are exactly the purchase rows dated from its first day (one scan of the log).
    buys = (daily.where(is_type(config.BUY) & (F.col("date") >= date_lit(f_start)))
            .select("user_id", "sku_id", F.col("date").alias("buy_date"), F.col("cnt").alias("n_buys")))
    targets = buys.select("user_id", "sku_id", "n_buys",
                          F.explode(F.sequence(F.date_sub("buy_date", days), F.date_sub("buy_date", 1))).alias("date"))
    matched = daily.join(targets, ["user_id", "sku_id", "date"])
    per_pair = (matched.groupBy("user_id", "sku_id")
                .agg(*[F.sum(F.when(is_type(code), F.col("cnt") * F.col("n_buys")).otherwise(F.lit(0)))
                       .alias(f"s_{name}") for code, name in TYPES.items()]))
    exprs = []
    for stat in ("min", "max", "mean"):
        for name in TYPES.values():
            col = F.col(f"s_{name}")
            value = {"min": F.min(col), "max": F.max(col), "mean": F.avg(col.cast("double"))}[stat]
            exprs.append(value.alias(f"{stat}_{name}"))
    return per_pair.groupBy("user_id").agg(*exprs)


def open_intent_flag(actions: DataFrame, cutoff, recent_days: int = 10) -> DataFrame:
    """Per pair with a cart or click in the history: 1 when the pair never bought in the
    history and one of its cart or click events has age <= recent_days, else 0."""
    start, end = history(cutoff)
    intent = F.col("type").isin(config.CART, config.CLICK)
    pairs = (events_in(actions, start, end, "user_id", "sku_id", "type", "time")
             .select("user_id", "sku_id", "type", age_days(cutoff).alias("age"))
             .groupBy("user_id", "sku_id").agg(
                 count_where(intent).alias("_intent"),
                 count_where(is_type(config.BUY)).alias("_buys"),
                 F.min(F.when(intent, F.col("age"))).alias("_age")))
    return (pairs.where(F.col("_intent") > 0)
            .select("user_id", "sku_id",
                    flag((F.col("_buys") == 0) & (F.col("_age") <= recent_days)).alias("flag")))
