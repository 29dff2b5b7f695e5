"""Shopper and catalogue dimensions: deduplication, codes, one-hot columns, review snapshots,
and the catalogue log that the user models read.

Deduplication keeps one whole input row per key with ``max(struct(...))``: it is
deterministic whatever the partitioning, aggregates partially before the shuffle,
and never gathers a key's rows into one list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import flag
from cartwheel.functions.timecols import date_lit


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one whole row per key: the largest row by its non-key columns."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def dedup_products(products: DataFrame) -> DataFrame:
    """One row per catalogue item, equal to one of its input rows."""
    return one_row_per_key(products.select("sku_id", "a1", "a2", "a3", "cate", "brand"), ["sku_id"])


def dedup_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per shopper, equal to one of their input rows."""
    return one_row_per_key(shoppers.select("user_id", "age", "sex", "user_lv_cd", "user_reg_tm"), ["user_id"])


def _label_map(labels: dict[str, int]) -> Column:
    return F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])


def feature_age_code(age: Column) -> Column:
    """Age coding of the one-hot features: '-1' -> 0, the six labels -> 1..6, anything else -1."""
    labels = {config.AGE_UNKNOWN: 0, **{label: i + 1 for i, label in enumerate(config.AGE_LABELS)}}
    return F.coalesce(F.try_element_at(_label_map(labels), age), F.lit(-1)).cast("int")


def cleaned_age_code(age: Column) -> Column:
    """Age coding of the cleaned shopper table: the six labels -> 0..5, anything else -1."""
    labels = {label: i for i, label in enumerate(config.AGE_LABELS)}
    return F.coalesce(F.try_element_at(_label_map(labels), age), F.lit(-1)).cast("int")


def registration_months(reg: Column, as_of=config.TENURE_AS_OF) -> Column:
    """floor(days from registration to as_of / 30); -1 when missing or not before as_of."""
    as_of_col = date_lit(as_of)
    months = F.floor(F.datediff(as_of_col, reg) / F.lit(30))
    return F.when(reg.isNotNull() & (reg < as_of_col), months).otherwise(F.lit(-1)).cast("int")


def tenure_band(months: Column, edges=config.TENURE_BAND_EDGES) -> Column:
    """Negative -> -1; 0..edge1 -> 1; ...; above the last edge -> len(edges) + 1."""
    out = F.when(months < 0, F.lit(-1))
    for band, edge in enumerate(edges, start=1):
        out = out.when(months <= edge, F.lit(band))
    return out.otherwise(F.lit(len(edges) + 1)).cast("int")


def age_codes(shoppers: DataFrame) -> DataFrame:
    """Every shopper row with its feature age code."""
    return shoppers.select("user_id", "age", feature_age_code(F.col("age")).alias("age_code"))


def registration_tenure(shoppers: DataFrame, as_of=config.TENURE_AS_OF) -> DataFrame:
    """Every shopper row with tenure in 30-day months at as_of and its band."""
    months = registration_months(F.col("user_reg_tm"), as_of)
    return shoppers.select("user_id", "user_reg_tm", months.alias("reg_months"),
                           tenure_band(months).alias("reg_band"))


def clean_shoppers(shoppers: DataFrame, as_of=config.TENURE_AS_OF) -> DataFrame:
    """One row per shopper with coded age, tenure months and tenure band."""
    users = dedup_shoppers(shoppers)
    months = registration_months(F.col("user_reg_tm"), as_of)
    return users.select("user_id", cleaned_age_code(F.col("age")).alias("age_code"), "sex", "user_lv_cd",
                        months.alias("reg_months"), tenure_band(months).alias("reg_band"))


def indicators(col: str, values, names=None) -> list[Column]:
    """0/1 columns, one per declared value; a NULL value gives 0 everywhere."""
    names = names or [str(v) for v in values]
    return [flag(F.col(col).eqNullSafe(F.lit(v))).alias(n) for v, n in zip(values, names)]


def _value_name(prefix: str, v: int) -> str:
    return f"{prefix}_m{-v}" if v < 0 else f"{prefix}_{v}"


def user_one_hot(shoppers: DataFrame, sexes=(0, 1, 2), levels=(1, 2, 3, 4, 5)) -> DataFrame:
    """Indicators of age code (-1, 0..6), sex and level, one row per shopper."""
    users = dedup_shoppers(shoppers).withColumn("age_code", feature_age_code(F.col("age")))
    ages = [-1, *range(0, len(config.AGE_LABELS) + 1)]
    return users.select(
        "user_id",
        *indicators("age_code", ages, [_value_name("age", v) for v in ages]),
        *indicators("sex", sexes, [f"sex_{v}" for v in sexes]),
        *indicators("user_lv_cd", levels, [f"lv_{v}" for v in levels]))


ITEM_ATTRIBUTE_VALUES = {"a1": (-1, 1, 2, 3), "a2": (-1, 1, 2), "a3": (-1, 1, 2)}


def item_one_hot(products: DataFrame, attribute_values=None) -> DataFrame:
    """Indicators of a1, a2 and a3 per catalogue item; cate and brand pass through."""
    attribute_values = attribute_values or ITEM_ATTRIBUTE_VALUES
    items = dedup_products(products)
    cols = []
    for attr, values in attribute_values.items():
        cols += indicators(attr, values, [_value_name(attr, v) for v in values])
    return items.select("sku_id", *cols, "cate", "brand")


def latest_snapshot_date(comments: DataFrame, cutoff) -> dt.date | None:
    """The latest snapshot date strictly before the cutoff (a one-row aggregate)."""
    row = comments.where(F.col("dt") < date_lit(cutoff)).agg(F.max("dt").alias("d")).first()
    return row["d"] if row else None


def comment_snapshot(comments: DataFrame, cutoff, comment_bands=(1, 2, 3, 4)) -> DataFrame:
    """Review figures of the one snapshot date that is the latest before the cutoff, per item.

    The snapshot date is a scalar, so it becomes a literal filter that reaches the scan.
    """
    d = latest_snapshot_date(comments, cutoff)
    cols = ["sku_id", "has_bad_comment", "bad_comment_rate", "comment_num"]
    if d is None:
        rows = comments.where(F.lit(False)).select(*cols)
    else:
        rows = comments.where((F.col("dt") >= F.lit(d)) & (F.col("dt") < date_lit(cutoff))).select(*cols)
    picked = one_row_per_key(rows, ["sku_id"])
    return picked.select("sku_id", "has_bad_comment", "bad_comment_rate",
                         *indicators("comment_num", comment_bands, [f"cn_{b}" for b in comment_bands]))


def catalogue_actions(actions: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Events of known shoppers on catalogue items, with the event date; repeats kept.

    Membership is tested with semi joins against the distinct keys, so repeated dimension
    rows never multiply events.
    """
    items = products.select("sku_id").distinct()
    users = shoppers.select("user_id").distinct()
    return (actions.join(items, "sku_id", "left_semi").join(users, "user_id", "left_semi")
            .select("user_id", "sku_id", "time", "model_id", "type", "cate", "brand",
                    F.to_date("time").alias("date")))


__all__ = [
    "one_row_per_key", "dedup_products", "dedup_shoppers", "feature_age_code", "cleaned_age_code",
    "registration_months", "tenure_band", "age_codes", "registration_tenure", "clean_shoppers",
    "indicators", "user_one_hot", "item_one_hot", "latest_snapshot_date", "comment_snapshot",
    "catalogue_actions",
]
