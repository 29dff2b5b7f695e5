"""How browsing leads to carts and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, is_type, safe_ratio


def cart_to_purchase_funnel(actions: DataFrame, days: int = config.LABEL_DAYS) -> DataFrame:
    """Per item and date, how many of the users who browse it put it in the cart and buy it within ``days`` days.

    The span starts with a user's first browse of that date. cart_buyers bought at or after their first cart add in it."""
    browses = actions.where(is_type(config.BROWSE)).groupBy("user_id", "sku_id", F.to_date("time").alias("date")).agg(F.min("time").alias("start"))
    steps = actions.where(F.col("type").isin(config.CART, config.BUY)).select("user_id", "sku_id", "type", "time").distinct()
    followed = (F.col("time") >= F.col("start")) & (F.col("time") < F.col("start") + F.expr(f"INTERVAL {int(days)} DAYS"))
    same = [browses[c] == steps[c] for c in ("user_id", "sku_id")]
    users = browses.join(steps, [*same, followed], "left").groupBy(browses["user_id"], browses["sku_id"], "date").agg(
        F.min(F.when(is_type(config.CART), F.col("time"))).alias("cart"), F.max(F.when(is_type(config.BUY), F.col("time"))).alias("buy"))
    counts = users.groupBy("sku_id", "date").agg(
        F.count(F.lit(1)).alias("browsers"), F.count("cart").alias("carters"), F.count("buy").alias("buyers"),
        count_where(F.col("buy") >= F.col("cart")).alias("cart_buyers"))
    share = lambda part, whole: safe_ratio(F.col(part), F.col(whole))
    return counts.select("*", share("carters", "browsers").alias("cart_share"), share("buyers", "browsers").alias("buy_share"),
                         share("cart_buyers", "carters").alias("cart_buy_share"))


def purchase_click_attribution(actions: DataFrame) -> DataFrame:
    """Each purchase with the user's last click on the item up to it: click_time and the click's page module.

    Of clicks in the same second the smallest module counts. Purchases without a click stay. Only clicks of pairs
    that bought are sorted by time."""
    events = lambda code: actions.where(is_type(code)).groupBy("user_id", "sku_id", "time")
    purchases = events(config.BUY).agg(F.lit(None).cast("int").alias("model_id")).withColumn("buys", F.lit(True))
    clicks = events(config.CLICK).agg(F.min("model_id").alias("model_id")).withColumn("buys", F.lit(False))
    clicks = clicks.join(purchases.select("user_id", "sku_id").distinct(), ["user_id", "sku_id"], "left_semi")
    so_far = Window.partitionBy("user_id", "sku_id").orderBy("time", "buys").rowsBetween(Window.unboundedPreceding, 0)
    click = F.last(F.when(~F.col("buys"), F.struct("time", "model_id")), ignorenulls=True).over(so_far)
    return purchases.unionByName(clicks).withColumn("click", click).where("buys").select(
        "user_id", "sku_id", F.col("time").alias("purchase_time"), F.col("click.time").alias("click_time"),
        F.col("click.model_id").alias("model_id"))
