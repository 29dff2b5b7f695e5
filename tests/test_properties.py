"""Properties that have no single reference answer: sampling shares, determinism across
partitionings, approximation error, stream results equal to batch results, idempotent
loads and merges, and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel import config, tasks
from cartwheel.operators import volume
from cartwheel.plans import learning
from cartwheel.sources import ingest, tables
from cartwheel.sources.tables import ACTIONS_SCHEMA

from frames import assert_same_rows


def test_holdout_share_and_determinism(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "user_id").withColumn("label", F.lit(0))
    a = learning.holdout_split(rows.repartition(3), ["user_id"], seed=7)
    b = learning.holdout_split(rows.repartition(11), ["user_id"], seed=7)
    share = a.agg(F.avg(F.col("holdout").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    diff = a.join(b.withColumnRenamed("holdout", "h2"), "user_id").where(F.col("holdout") != F.col("h2")).count()
    assert diff == 0


def test_rebalance(spark):
    rows = spark.range(40_000).select(F.col("id").alias("user_id"),
                                      F.when(F.col("id") % 100 == 0, 1).otherwise(0).alias("label"))
    out = learning.rebalance(rows, ["user_id"], seed=3)
    per_positive = out.where("label = 1").groupBy("user_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(per_positive) == (16, 16)
    negatives = rows.where("label = 0").count()
    kept = out.where("label = 0")
    assert kept.select("user_id").distinct().count() == kept.count()
    assert abs(kept.count() / negatives - 0.15) <= 0.01


def test_approximate_distinct_users_within_tolerance(spark, sf001):
    exact = {r.sku_id: r for r in tasks.distinct_counterparts_item(spark, sf001).collect()}
    approx = {r.sku_id: r for r in tasks.approx_distinct_users_item(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for sku, e in exact.items():
        for col in ("d_browse", "d_cart", "d_buy", "d_follow", "d_click"):
            ev, av = e[col], approx[sku][col]
            assert (ev == 0 and av == 0) or abs(av - ev) <= 0.05 * ev


def test_input_order_does_not_change_features(spark, sf001):
    actions = tables.actions(spark, sf001)
    shuffled = actions.repartition(13, "time").sortWithinPartitions(F.rand(5))
    assert_same_rows(volume.type_flags(shuffled, "user", config.TRAIN_CUTOFF),
                     volume.type_flags(actions, "user", config.TRAIN_CUTOFF).toPandas())


def test_events_at_or_after_cutoff_change_nothing(spark, sf001):
    actions = tables.actions(spark, sf001)
    before = actions.where(F.col("time") < F.lit("2016-04-11 00:00:00").cast("timestamp_ntz"))
    assert_same_rows(tasks.cadence.recency_by_type(before, "pair", config.TRAIN_CUTOFF),
                     tasks.cadence.recency_by_type(actions, "pair", config.TRAIN_CUTOFF).toPandas())


def test_stream_counts_equal_batch_counts(spark, sf001):
    batch = (tables.actions(spark, sf001).groupBy("user_id", F.to_date("time").alias("date"))
             .agg(*[F.count_if(F.col("type") == c).alias(f"n_{n}") for c, n in config.ACTION_TYPES.items()]))
    assert_same_rows(tasks.streaming_user_day_counts(spark, sf001), batch.toPandas())


def test_stream_dedup_equals_distinct(spark, sf001):
    assert_same_rows(tasks.streaming_dedup_events(spark, sf001), tables.actions(spark, sf001).distinct().toPandas())


def _two_deliveries():
    """Made-up events; the later delivery repeats one of the first and also holds an older one."""
    t = dt.datetime(2016, 4, 1, 10, 0, 0)
    hour = dt.timedelta(hours=1)
    first = [(1, 10, t, None, 1, 8, 100, t), (1, 10, t, None, 1, 8, 100, t), (1, 10, t, None, 2, 8, 100, t),
             (1, 11, t, 14, 6, 8, 100, t), (1, 11, t, 14, 6, 8, 100, t + 30 * hour), (2, 12, t, None, 2, 8, 100, t)]
    second = [(1, 10, t, None, 1, 8, 100, t), (1, 11, t - 300 * hour, 14, 6, 8, 100, t - 300 * hour),
              (2, 12, t + 24 * hour, None, 4, 8, 100, t + 24 * hour), (3, 13, t + 90 * hour, None, 1, 8, 100, t + 90 * hour)]
    return first, second


@pytest.mark.parametrize("name", ["user_day_counts", "hourly_module_clicks", "dedup_events", "abandoned_carts"])
def test_stopped_stream_goes_on(spark, name):
    """A table of part files that grows between two runs gives what one run over all of it gives."""
    job = getattr(tasks, f"streaming_{name}")
    grown, whole = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    for rows in _two_deliveries():
        for folder in (grown, whole):
            spark.createDataFrame(rows, ACTIONS_SCHEMA).repartition(2).write.mode("append").parquet(f"{folder}/actions.parquet")
        after = job(spark, grown).toPandas()
    assert_same_rows(job(spark, grown), after)
    assert_same_rows(job(spark, whole), after)
    first, second = _two_deliveries()
    expected = {"user_day_counts": 5, "hourly_module_clicks": 2, "dedup_events": len({*first, *second}), "abandoned_carts": 1}
    assert len(after) == expected[name]


def test_action_lines_parse_and_quarantine(spark):
    # Made-up delivered lines covering each kind of defect.
    lines = [
        ("f.csv", 1, "user_id,sku_id,time,model_id,type,cate,brand"),
        ("f.csv", 2, "1,2,2016-04-01 10:00:00,,1,8,5\r"),
        ("f.csv", 3, "1.0 , 2 , 2016-04-01 10:00:00 , 14 , 6 , 8 , 5"),
        ("f.csv", 4, "1,2,2016-02-30 10:00:00,,1,8,5"),
        ("f.csv", 5, "1,2,04/12/2016 10:00,,1,8,5"),
        ("f.csv", 6, "1,2,2016-04-01 10:00:00,,7,8,5"),
        ("f.csv", 7, "1,2,2016-04-01 10:00:00,,1"),
        ("f.csv", 8, "x" * 5000),
    ]
    df = spark.createDataFrame(lines, tables.ACTION_LINES_SCHEMA)
    parsed = {r.line_no: r for r in ingest.parse_action_lines(df).collect()}
    assert 1 not in parsed
    assert parsed[2].reason is None and parsed[2].model_id is None
    assert parsed[3].reason is None and (parsed[3].user_id, parsed[3].model_id, parsed[3].type) == (1, 14, 6)
    assert [parsed[n].reason for n in (4, 5, 6, 7, 8)] == ["bad_time", "bad_time", "bad_type", "field_count",
                                                          "field_count"]


def test_action_load_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="load-")
    lines = tables.action_csv_lines(spark, sf001)
    ingest.load_action_files(lines, root)
    before = ingest.delivered_rows(spark, root)
    first = before.count()
    ingest.load_action_files(lines.where(F.col("file_name").contains("resend")), root)
    ingest.load_action_files(lines, root)
    assert ingest.delivered_rows(spark, root).count() == first == ingest.valid_action_lines(lines).count()
    assert before.count() == first


def test_corrected_delivery_replaces_the_old_one(spark):
    """Made-up deliveries: a line moves to another date and a rejected line is mended."""
    root = tempfile.mkdtemp(prefix="load-")
    head = ("f.csv", 1, "user_id,sku_id,time,model_id,type,cate,brand")
    for lines in ([head, ("f.csv", 2, "1,2,2016-04-01 10:00:00,,1,8,5"), ("f.csv", 3, "1,2,never,,1,8,5")],
                  [head, ("f.csv", 2, "1,2,2016-04-02 10:00:00,,1,8,5"), ("f.csv", 3, "1,2,2016-04-02 11:00:00,,1,8,5")]):
        ingest.load_action_files(spark.createDataFrame(lines, tables.ACTION_LINES_SCHEMA), root)
    log = ingest.delivered_rows(spark, root).orderBy("line_no").collect()
    assert [(r.line_no, str(r.date)) for r in log] == [(2, "2016-04-02"), (3, "2016-04-02")]
    assert ingest.delivered_rows(spark, root, "quarantine").count() == 0


def test_results_stay_when_the_job_runs_again(spark, sf001):
    first = tasks.clean_shoppers(spark, sf001)
    rows = first.count()
    tasks.clean_shoppers(spark, sf001)
    assert first.count() == rows


def test_log_is_sorted_by_time_within_each_date(spark, sf001):
    log = tasks.consolidate_action_log(spark, sf001)
    files = sorted({f for f in log.inputFiles() if "date=2016-04-05" in f})
    times = [r.time for f in files for r in spark.read.parquet(f).select("time").toLocalIterator()]
    assert times and times == sorted(times)


def test_consolidated_log_row_count(spark, sf001):
    expected = tables.actions(spark, sf001).count() + ingest.valid_action_lines(tables.action_csv_lines(spark, sf001)).count()
    assert tasks.consolidate_action_log(spark, sf001).count() == expected


def test_shopper_bytes(spark):
    # Made-up delivered shopper lines; the last one holds bytes that are not GBK.
    raw = [(0, "user_id,age,sex,user_lv_cd,user_reg_tm".encode("gbk")),
           (1, "7,26-35岁,1,3,2015-01-02".encode("gbk")),
           (2, "8.0, 15岁以下,,2,".encode("gbk")),
           (3, "9,-1,x,2,2015-01-02".encode("gbk")),
           (4, "10,-1,1,2,2015-02-30".encode("gbk")),
           (5, b"\x81\x20,-1,1,2,2015-01-02")]
    df = spark.createDataFrame(raw, tables.SHOPPER_BYTES_SCHEMA)
    parsed = {r.line_id: r for r in ingest.parse_shopper_lines(df).collect()}
    assert 0 not in parsed
    assert parsed[1].reason is None and parsed[1].age == "26-35岁"
    assert parsed[2].reason is None and (parsed[2].user_id, parsed[2].age, parsed[2].sex, parsed[2].user_reg_tm) == (
        8, " 15岁以下", None, None)
    assert [parsed[n].reason for n in (3, 4, 5)] == ["bad_sex", "bad_user_reg_tm", "not_gbk"]


def test_upsert_is_idempotent(spark, sf001):
    current = tables.shoppers(spark, sf001)
    delivered = ingest.valid_shopper_lines(tables.shopper_csv_bytes(spark, sf001))
    once = ingest.upsert_shoppers(current, delivered)
    twice = ingest.upsert_shoppers(once, delivered)
    assert_same_rows(twice, once.toPandas())
    assert once.count() == once.select("user_id").distinct().count()


def test_snapshot_store_replaces_one_cutoff(spark, sf001):
    stored = tasks.feature_snapshot_store(spark, sf001)
    counts = {str(r.cutoff): r["count"] for r in stored.groupBy("cutoff").count().collect()}
    assert counts == {"2016-04-11": tasks.type_counts_user(spark, sf001).count(),
                      "2016-04-16": volume.type_counts(tables.actions(spark, sf001), "user", "2016-04-16", 7).count()}


def test_global_rank_is_dense_and_ordered(spark, sf001):
    ranked = tasks.rank_users(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all((a.score, -a.user_id) >= (b.score, -b.user_id) for a, b in zip(ranked, ranked[1:]))


@pytest.mark.parametrize("name", ["type_counts_user", "pair_share_by_type", "last_day_counts_user"])
def test_plans_have_no_python_and_prune_columns(spark, sf001, name):
    plan = getattr(tasks, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "received" not in plan


def test_user_profile_holds_its_blocks(spark, data_root):
    """Every figure of the profile equals that of the stand-alone block; shoppers outside a block have 0 or nothing."""
    folder = f"{data_root}/odd"
    whole = tasks.user_profile(spark, folder).toPandas().set_index("user_id").sort_index()
    for name in ("profile_counts", "smoothed_conversion", "activity_momentum", "per_item_depth", "hourly_rates"):
        block = getattr(tasks, f"{name}_user")(spark, folder).toPandas().set_index("user_id").sort_index()
        users = block.index.intersection(whole.index)
        assert len(users)
        for column in block.columns:
            got, want = whole.loc[users, f"prof_{column}"].astype(float).fillna(0), block.loc[users, column].astype(float).fillna(0)
            assert np.allclose(got, want), column
