"""Data-quality report of the event log, one row per event date.

Membership checks (unknown shopper, item outside the catalogue) are done on daily
rollups keyed by (date, user) and (date, item) rather than on raw events, so the joins
see one row per key and day however hot an item or a user is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.aggregates import is_type
from cartwheel.sources.tables import ACTIONS_SCHEMA

ALL_COLUMNS = [f.name for f in ACTIONS_SCHEMA.fields]


def validate_action_log(actions: DataFrame, shoppers: DataFrame, products: DataFrame,
                        late_hours: int = config.LATE_AFTER_HOURS) -> DataFrame:
    """Rows, repeated rows, unknown shoppers, off-catalogue items, clicks without module,
    midnight events and late arrivals per calendar date of the event time."""
    # One shuffle of distinct rows with their copy counts serves every figure: the repeat
    # count needs it anyway, and the other counts are sums of copies over it. The three
    # branches below read the same exchange, so the log is scanned once.
    rows = (actions.select(*ALL_COLUMNS).withColumn("date", F.to_date("time"))
            .groupBy(*ALL_COLUMNS, "date").agg(F.count("*").alias("copies")))
    late = F.col("received") > F.col("time") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    midnight = F.col("time") == F.col("date").cast("timestamp_ntz")

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    plain = rows.groupBy("date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        copies_where(is_type(config.CLICK) & F.col("model_id").isNull()).alias("n_click_no_module"),
        copies_where(midnight).alias("n_midnight"),
        copies_where(late).alias("n_late"))
    users = shoppers.select("user_id").distinct().withColumn("known", F.lit(True))
    unknown = (rows.groupBy("date", "user_id").agg(F.sum("copies").alias("n"))
               .join(users, "user_id", "left")
               .groupBy("date").agg(F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("n_unknown_user")))
    items = products.select("sku_id").distinct().withColumn("listed", F.lit(True))
    off = (rows.groupBy("date", "sku_id").agg(F.sum("copies").alias("n"))
           .join(items, "sku_id", "left")
           .groupBy("date").agg(F.sum(F.when(F.col("listed").isNull(), F.col("n")).otherwise(0)).alias("n_off_catalogue")))
    return (plain.join(unknown, "date").join(off, "date")
            .select("date", "n_rows", F.col("n_repeats").cast("bigint").alias("n_repeats"),
                    F.col("n_unknown_user").cast("bigint").alias("n_unknown_user"),
                    F.col("n_off_catalogue").cast("bigint").alias("n_off_catalogue"),
                    "n_click_no_module", "n_midnight", "n_late"))
