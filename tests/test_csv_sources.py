"""CSV readers: exact round trips of the typed tables through CSV files, ids written as
'123.0', and GBK-encoded shopper text."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cartwheel.sources import tables

from frames import assert_same_rows


def test_action_csv_round_trip(spark, sf001):
    actions = tables.actions(spark, sf001).select(*tables.EVENT_COLUMNS)
    path = tempfile.mkdtemp(prefix="actions-csv-") + "/months"
    (actions.withColumn("month", F.month("time")).write.partitionBy("month").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    back = tables.read_action_csv(spark, [f"{path}/month={m}" for m in (2, 3, 4)])
    assert_same_rows(back, actions.toPandas())


def test_ids_written_with_decimal_point(spark):
    path = tempfile.mkdtemp(prefix="ids-") + "/a.csv"
    with open(path, "w") as out:
        out.write("user_id,sku_id,time,model_id,type,cate,brand\n")
        out.write("123.0,45.0,2016-04-01 10:00:00,,1,8,5\n")
    row = tables.read_action_csv(spark, path).first()
    assert (row.user_id, row.sku_id, row.model_id) == (123, 45, None)


def test_gbk_shopper_file(spark):
    # A made-up shopper file in GBK.
    path = tempfile.mkdtemp(prefix="gbk-") + "/users.csv"
    with open(path, "wb") as out:
        out.write("user_id,age,sex,user_lv_cd,user_reg_tm\n7.0,26-35岁,1,3,2015-01-02\n8,,,2,\n".encode("gbk"))
    previous = spark.conf.get("spark.sql.legacy.javaCharsets", "false")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    try:
        rows = {r.user_id: r for r in tables.read_shopper_csv(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.legacy.javaCharsets", previous)
    assert rows[7].age == "26-35岁" and str(rows[7].user_reg_tm) == "2015-01-02"
    assert rows[8].age is None and rows[8].sex is None and rows[8].user_reg_tm is None
