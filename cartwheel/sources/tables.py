"""Typed readers for the purchase-intent tables.

Each table is stored as Parquet under a data folder as ``<name>.parquet``.
Schemas are declared, never inferred, so that a malformed file fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("cate", T.IntegerType()),
    T.StructField("brand", T.IntegerType()),
    T.StructField("received", T.TimestampNTZType()),
])

# The seven event columns shared by the log, the delivered files and the cleaned log.
EVENT_COLUMNS = ["user_id", "sku_id", "time", "model_id", "type", "cate", "brand"]

SHOPPERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("user_lv_cd", T.IntegerType()),
    T.StructField("user_reg_tm", T.DateType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("a1", T.IntegerType()),
    T.StructField("a2", T.IntegerType()),
    T.StructField("a3", T.IntegerType()),
    T.StructField("cate", T.IntegerType()),
    T.StructField("brand", T.IntegerType()),
])

COMMENTS_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("comment_num", T.IntegerType()),
    T.StructField("has_bad_comment", T.IntegerType()),
    T.StructField("bad_comment_rate", T.DoubleType()),
])

ACTION_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SHOPPER_BYTES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "actions": ACTIONS_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_comments": COMMENTS_SCHEMA,
    "action_csv_lines": ACTION_LINES_SCHEMA,
    "shopper_csv_bytes": SHOPPER_BYTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "actions")


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def product_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_comments")


def action_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_csv_lines")


def shopper_csv_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_csv_bytes")


# Raw CSV deliveries -----------------------------------------------------------------------

def _csv_text_schema(schema: T.StructType, wide_ids: tuple[str, ...]) -> T.StructType:
    """The CSV read schema: ids that may be written as '123.0' are read as doubles first."""
    return T.StructType([T.StructField(f.name, T.DoubleType() if f.name in wide_ids else f.dataType)
                         for f in schema.fields])


def read_action_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Monthly action CSV files with a header row, typed like the log.

    Ids are read as doubles and cast, because an id written as ``1.0`` would otherwise read
    as NULL under a bigint schema; times are parsed once, as wall-clock timestamps."""
    schema = _csv_text_schema(T.StructType(ACTIONS_SCHEMA.fields[:7]), ("user_id", "sku_id"))
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))
    return raw.select(*[raw[c].cast(f.dataType).alias(c) if c in ("user_id", "sku_id") else raw[c]
                        for c, f in zip(EVENT_COLUMNS, ACTIONS_SCHEMA.fields)])


def read_shopper_csv(spark: SparkSession, paths: list[str] | str, encoding: str = "GBK") -> DataFrame:
    """The shopper CSV file (GBK text by default) with a header row.

    Spark's CSV reader only accepts legacy Java charsets such as GBK when
    ``spark.sql.legacy.javaCharsets`` is true; the reader raises a clear error otherwise."""
    if encoding.upper() not in ("UTF-8", "UTF8") and spark.conf.get("spark.sql.legacy.javaCharsets", "false") != "true":
        raise ValueError(f"reading {encoding} needs spark.sql.legacy.javaCharsets=true in the session")
    schema = _csv_text_schema(SHOPPERS_SCHEMA, ("user_id",))
    raw = (spark.read.schema(schema).option("header", True).option("encoding", encoding)
           .option("dateFormat", "yyyy-MM-dd").csv(paths))
    return raw.select(raw["user_id"].cast("bigint").alias("user_id"), "age", "sex", "user_lv_cd", "user_reg_tm")


def read_product_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    raw = spark.read.schema(_csv_text_schema(PRODUCTS_SCHEMA, ("sku_id",))).option("header", True).csv(paths)
    return raw.select(raw["sku_id"].cast("bigint").alias("sku_id"), "a1", "a2", "a3", "cate", "brand")


def read_comment_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    raw = (spark.read.schema(_csv_text_schema(COMMENTS_SCHEMA, ("sku_id",))).option("header", True)
           .option("dateFormat", "yyyy-MM-dd").csv(paths))
    return raw.select("dt", raw["sku_id"].cast("bigint").alias("sku_id"), "comment_num", "has_bad_comment",
                      "bad_comment_rate")
