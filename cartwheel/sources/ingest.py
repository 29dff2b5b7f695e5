"""Loading delivered files: raw action CSV lines and the GBK-encoded shopper file.

Parsing is done with column expressions against a fixed schema. Every line either
becomes a typed row or goes to a quarantine table with the first reason it failed, so
nothing is dropped silently. Each load of files is written apart and becomes current as a
whole: a re-run never duplicates a file, and a run stopped half-way is repaired by running
it again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cartwheel.session import path_exists
from cartwheel.sources.tables import EVENT_COLUMNS

ACTION_HEADER = "user_id,sku_id,time,model_id,type,cate,brand"
SHOPPER_HEADER = "user_id,age,sex,user_lv_cd,user_reg_tm"

WHOLE_NUMBER = r"^-?[0-9]+(\.0)?$"
INTEGER = r"^-?[0-9]+$"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(col: Column) -> Column:
    """Remove white space (not only blanks) at both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def whole_number(text: Column) -> Column:
    """A bigint from '123' or '123.0'; NULL for anything else or on overflow."""
    return F.when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, r"\.0$", "").try_cast("bigint"))


def integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def calendar_timestamp(text: Column) -> Column:
    """A timestamp_ntz from 'yyyy-MM-dd HH:mm:ss' when it names a real calendar time."""
    part = [F.regexp_extract(text, TIMESTAMP_TEXT, i).try_cast("int") for i in range(1, 7)]
    in_bounds = (part[3] <= 23) & (part[4] <= 59) & (part[5] <= 59)
    return F.when(text.rlike(TIMESTAMP_TEXT) & in_bounds,
                  F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]))


def calendar_date(text: Column) -> Column:
    """A date from 'yyyy-MM-dd' when it names a real calendar day."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def parse_action_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, line_no, line) rows; header rows (line 1) are dropped.

    Returns file_name, line_no, the seven typed event fields, ``date`` and ``reason``, which
    is NULL for a valid line and names the first failed check otherwise."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.split(text, ",", -1)
    body = lines.where(F.col("line_no") != 1).select("file_name", "line_no", "line", fields.alias("_f"))
    raw = [strip_space(F.get(F.col("_f"), i)) for i in range(7)]
    parsed = body.select(
        "file_name", "line_no", "line", F.size("_f").alias("_n"),
        *[r.alias(f"_{name}") for r, name in zip(raw, EVENT_COLUMNS)])
    typed = parsed.select(
        "file_name", "line_no", "line", "_n", *[f"_{c}" for c in EVENT_COLUMNS],
        whole_number(F.col("_user_id")).alias("user_id"),
        whole_number(F.col("_sku_id")).alias("sku_id"),
        calendar_timestamp(F.col("_time")).alias("time"),
        F.when(F.col("_model_id") == "", F.lit(None).cast("int")).otherwise(integer(F.col("_model_id"))).alias("model_id"),
        integer(F.col("_type")).alias("type"),
        integer(F.col("_cate")).alias("cate"),
        integer(F.col("_brand")).alias("brand"))
    reason = (F.when(F.col("_n") != 7, F.lit("field_count"))
              .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
              .when(F.col("sku_id").isNull(), F.lit("bad_sku_id"))
              .when(F.col("time").isNull(), F.lit("bad_time"))
              .when((F.col("_model_id") != "") & F.col("model_id").isNull(), F.lit("bad_model_id"))
              .when(F.col("type").isNull() | ~F.col("type").between(1, 6), F.lit("bad_type"))
              .when(F.col("cate").isNull(), F.lit("bad_cate"))
              .when(F.col("brand").isNull(), F.lit("bad_brand")))
    return typed.select("file_name", "line_no", "line", *EVENT_COLUMNS,
                        F.to_date("time").alias("date"), reason.alias("reason"))


def valid_action_lines(lines: DataFrame) -> DataFrame:
    """The valid data lines as typed events keyed by (file_name, line_no)."""
    return (parse_action_lines(lines).where(F.col("reason").isNull())
            .select("file_name", "line_no", *EVENT_COLUMNS, "date"))


def quarantined_action_lines(lines: DataFrame) -> DataFrame:
    return parse_action_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def write_replacing(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write partitioned Parquet, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


# Lines of one delivered file that one write task takes at most from one date (about 100 MB
# of text); a file or a day holding a large share of all lines is cut into chunks of this size.
LINES_PER_WRITE_CHUNK = 2_000_000


def load_action_files(lines: DataFrame, root: str) -> None:
    """Load delivered action lines into ``root``: good lines to log, the others to quarantine.

    Each load writes new ``load`` partitions and then lists its files in deliveries, which makes
    it current. A file delivered again thus replaces all its earlier rows, whatever dates they
    had, and a load that was stopped half-way never counts. Earlier loads stay, so results
    read from them stay readable.

    The log is hash-partitioned on (date, file, chunk of line numbers): however much of the
    data one delivery or one day holds, no task takes more than a chunk of it. The parsed
    delivery is persisted (memory and disk) for the two writes, since the parse costs more
    than reading its blocks back; blocks lost with an executor are recomputed."""
    spark = lines.sparkSession
    load = 1
    if path_exists(spark, f"{root}/deliveries"):
        load += spark.read.parquet(f"{root}/deliveries").agg(F.max("load")).first()[0] or 0
    parsed = parse_action_lines(lines).withColumn("load", F.lit(load)).persist()
    try:
        chunk = F.floor(F.col("line_no") / F.lit(LINES_PER_WRITE_CHUNK))
        good = (parsed.where(F.col("reason").isNull())
                .select("file_name", "line_no", *EVENT_COLUMNS, "date", "load")
                .repartition(F.col("date"), F.col("file_name"), chunk)
                .sortWithinPartitions("date", "file_name", "line_no"))
        write_replacing(good, f"{root}/log", ["load", "date"])
        bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason", "load")
        write_replacing(bad, f"{root}/quarantine", ["load"])
        lines.select("file_name").distinct().withColumn("load", F.lit(load)).write.mode("append").parquet(f"{root}/deliveries")
    finally:
        parsed.unpersist()


def delivered_rows(spark: SparkSession, root: str, table: str = "log") -> DataFrame:
    """The rows of every delivered file's latest load, from log or quarantine."""
    current = spark.read.parquet(f"{root}/deliveries").groupBy("file_name").agg(F.max("load").alias("load"))
    return spark.read.parquet(f"{root}/{table}").join(current, ["file_name", "load"], "left_semi").drop("load")


# Shopper file -----------------------------------------------------------------------------

@pandas_udf(T.StringType())
def decode_gbk(payload: pd.Series) -> pd.Series:
    """Bytes decoded as GBK, NULL where they are not valid GBK (Arrow batches)."""
    def one(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("gbk")
        except UnicodeDecodeError:
            return None
    return payload.map(one)


def parse_shopper_lines(payloads: DataFrame) -> DataFrame:
    """Decode and parse (line_id, payload) rows; header lines are dropped.

    Returns line_id, the five typed shopper fields and ``reason`` (NULL when valid)."""
    decoded = payloads.select("line_id", decode_gbk(F.col("payload")).alias("text"))
    body = decoded.where(F.col("text").isNull() | (F.col("text") != F.lit(SHOPPER_HEADER)))
    f = F.split(F.col("text"), ",", -1)
    fields = body.select("line_id", "text", F.size(f).alias("_n"), *[F.get(f, i).alias(f"_{i}") for i in range(5)])

    def nullable(c: str) -> Column:
        return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))

    typed = fields.select(
        "line_id", "text", "_n", *[f"_{i}" for i in range(5)],
        whole_number(F.col("_0")).alias("user_id"),
        nullable("_1").alias("age"),
        F.when(F.col("_2") == "", F.lit(None).cast("int")).otherwise(integer(F.col("_2"))).alias("sex"),
        integer(F.col("_3")).alias("user_lv_cd"),
        F.when(F.col("_4") == "", F.lit(None).cast("date")).otherwise(calendar_date(F.col("_4"))).alias("user_reg_tm"))
    reason = (F.when(F.col("text").isNull(), F.lit("not_gbk"))
              .when(F.col("_n") != 5, F.lit("field_count"))
              .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
              .when((F.col("_2") != "") & F.col("sex").isNull(), F.lit("bad_sex"))
              .when(F.col("user_lv_cd").isNull(), F.lit("bad_user_lv_cd"))
              .when((F.col("_4") != "") & F.col("user_reg_tm").isNull(), F.lit("bad_user_reg_tm")))
    return typed.select("line_id", "user_id", "age", "sex", "user_lv_cd", "user_reg_tm", reason.alias("reason"))


def valid_shopper_lines(payloads: DataFrame) -> DataFrame:
    return (parse_shopper_lines(payloads).where(F.col("reason").isNull())
            .select("line_id", "user_id", "age", "sex", "user_lv_cd", "user_reg_tm"))


def quarantined_shopper_lines(payloads: DataFrame) -> DataFrame:
    return parse_shopper_lines(payloads).where(F.col("reason").isNotNull()).select("line_id", "reason")


def upsert_shoppers(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The shopper table after merging a delivery by user_id.

    A delivered user takes every field of their newest delivered line (highest line_id),
    NULLs included; other users keep one of their current rows whole. Merging the same
    delivery again gives the same table."""
    newest = (delivered.groupBy("user_id")
              .agg(F.max_by(F.struct("age", "sex", "user_lv_cd", "user_reg_tm"), F.col("line_id")).alias("r"))
              .select("user_id", "r.age", "r.sex", "r.user_lv_cd", "r.user_reg_tm"))
    kept = (current.select("user_id", "age", "sex", "user_lv_cd", "user_reg_tm")
            .join(newest.select("user_id"), "user_id", "left_anti")
            .groupBy("user_id").agg(F.max(F.struct("age", "sex", "user_lv_cd", "user_reg_tm")).alias("r"))
            .select("user_id", "r.age", "r.sex", "r.user_lv_cd", "r.user_reg_tm"))
    return kept.unionByName(newest)
