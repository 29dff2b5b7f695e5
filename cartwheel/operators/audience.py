"""Visits of shoppers, items with a common audience, and items to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import count_where, is_type
from cartwheel.functions.timecols import feature_window
from cartwheel.operators.events import events_in


def user_sessions(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events that follow each other by at most ``gap_minutes``.

    Events of one second are counted first, so that repeated rows of a busy user don't reach the
    window over the user's time line."""
    ticks = actions.groupBy("user_id", "time").agg(
        F.count("*").alias("events"), count_where(is_type(config.CART)).alias("carts"),
        count_where(is_type(config.BUY)).alias("buys"), F.collect_set("sku_id").alias("skus"))
    line = Window.partitionBy("user_id").orderBy("time")
    fresh = F.col("time") > F.lag("time").over(line) + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    numbered = ticks.withColumn("fresh", F.coalesce(fresh, F.lit(False)).cast("int")).withColumn("visit", F.sum("fresh").over(line))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("skus")))).cast("bigint").alias("items"),
        F.sum("carts").alias("carts"), F.sum("buys").alias("buys")).drop("visit")


def related_items(actions: DataFrame, catalogue: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """For each catalogue item, the k others whose users overlap most with its own (Jaccard similarity).

    Pairs are counted per user. The catalogue bounds a user's distinct items, and equal sets of items are
    counted once for all users that have them, so a common taste costs no more than a rare one."""
    start, end = feature_window(cutoff)
    items = catalogue.select("sku_id").distinct()
    seen = events_in(actions, start, end, "user_id", "sku_id").join(items, "sku_id", "left_semi").distinct()
    baskets = (seen.groupBy("user_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
               .groupBy("skus").agg(F.count("*").alias("users")))
    audience = seen.groupBy("sku_id").agg(F.count("*").alias("audience"))
    one = baskets.select("skus", "users", F.explode("skus").alias("sku_id"))
    shared = (one.select("sku_id", "users", F.explode("skus").alias("related_sku_id")).where("sku_id <> related_sku_id")
              .groupBy("sku_id", "related_sku_id").agg(F.sum("users").alias("shared_users")))
    sized = (shared.join(audience, "sku_id")
             .join(audience.select(F.col("sku_id").alias("related_sku_id"), F.col("audience").alias("other")), "related_sku_id"))
    similarity = F.col("shared_users") / (F.col("audience") + F.col("other") - F.col("shared_users"))
    best = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "related_sku_id")
    return (sized.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("sku_id", "rank", "related_sku_id", "shared_users", "similarity"))


def recommend_items(actions: DataFrame, catalogue: DataFrame, users: DataFrame, cutoff, k: int = 10) -> DataFrame:
    """The k catalogue items that suit each user best, from what all users did in the feature window.

    Three sources follow each other, and their scores lie in (2, 3], (1, 2] and (0, 1]:

    * items that the user touched, by the number of days with events on them;
    * items liked by the audience of the brands and categories that the user looks at, catalogue items or not: the
      share of that audience that touched the item, averaged over the user's brands;
    * the items with the most users, so that every list is full.

    Only items with an event in the window are recommended. A brand passes on its best ``k`` items alone, so a
    user's rows grow with their brands, not with the catalogue.
    """
    start, end = feature_window(cutoff)
    segment = ["cate", "brand"]
    seen = (events_in(actions, start, end, "user_id", "sku_id", *segment, "time")
            .groupBy("user_id", "sku_id", *segment).agg(F.count_distinct(F.to_date("time")).alias("days")))
    listed = seen.join(catalogue.select("sku_id").distinct(), "sku_id", "left_semi")
    touched = listed.groupBy("user_id", "sku_id").agg(F.sum("days").alias("days"))
    own = touched.select("user_id", "sku_id", (3 - 1 / (F.col("days") + 1)).alias("score"))

    tastes = seen.select("user_id", *segment).distinct()
    sizes = tastes.groupBy(*segment).agg(F.count("*").alias("audience"))
    liked = tastes.join(touched, "user_id").groupBy(*segment, "sku_id").agg(F.count("*").alias("fans"))
    best_first = Window.partitionBy(*segment).orderBy(F.desc("fans"), "sku_id")
    favourites = (liked.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k).join(sizes, segment)
                  .groupBy(*segment).agg(F.collect_list(F.struct("sku_id", (F.col("fans") / F.col("audience")).alias("share"))).alias("items")))
    wanted = users.select("user_id").distinct()
    mine = tastes.join(wanted, "user_id", "left_semi")
    brands = mine.groupBy("user_id").agg(F.count("*").alias("brands"))
    by_taste = (mine.join(favourites, segment).select("user_id", F.explode("items").alias("i"))
                .groupBy("user_id", "i.sku_id").agg(F.sum("i.share").alias("shares")).join(brands, "user_id")
                .select("user_id", "sku_id", (1 + F.col("shares") / F.col("brands")).alias("score")))

    fans = touched.groupBy("sku_id").agg(F.count("*").alias("fans"))
    popular = (fans.orderBy(F.desc("fans"), "sku_id").limit(k)
               .agg(F.collect_list(F.struct("sku_id", (F.col("fans") / (F.col("fans") + 1)).alias("score"))).alias("items")))
    for_all = wanted.join(F.broadcast(popular)).select("user_id", F.explode("items").alias("i")).select("user_id", "i.sku_id", "i.score")

    offers = (own.join(wanted, "user_id", "left_semi").unionByName(by_taste).unionByName(for_all)
              .groupBy("user_id", "sku_id").agg(F.max("score").alias("score")))
    ranking = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return offers.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select("user_id", "rank", "sku_id", "score")
