"""The multi-window blocks of the model matrices equal the stand-alone feature blocks for
every look-back length (on the small data with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import math

import pytest

from cartwheel.functions.timecols import last_days
from cartwheel.operators import cadence, pairwise, profile, rollup, volume
from cartwheel.plans import candidates, matrices
from cartwheel.sources import tables

from frames import assert_same_rows

E = "2016-04-11"


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return tables.actions(spark, folder), tables.products(spark, folder)


def _same(multi, single, keys, renames, where=None):
    picked = multi.select(*keys, *[multi[m].alias(s) for s, m in renames.items()])
    if where is not None:
        picked = picked.where(where)
    single = single.select(*keys, *renames)
    assert picked.exceptAll(single).count() == 0
    assert single.exceptAll(picked).count() == 0


def _any_not_null(cols):
    return " OR ".join(f"{c} IS NOT NULL" for c in cols)


@pytest.mark.parametrize("n", [1, 3, 7, 28])
def test_type_counts(odd, n):
    actions, _ = odd
    single = volume.type_counts(actions, "user", E, n)
    cols = [c for c in single.columns if c != "user_id"]
    _same(matrices.multi_type_counts(actions, "user", E), single, ["user_id"],
          {c: f"{c}_{n}d" for c in cols}, _any_not_null([f"{c}_{n}d" for c in cols]))


@pytest.mark.parametrize("n", [2, 14])
def test_cart_follow(odd, n):
    actions, _ = odd
    single = volume.cart_follow_counts(actions, "user", E, n)
    cols = [c for c in single.columns if c != "user_id"]
    _same(matrices.multi_cart_follow(actions, "user", E), single, ["user_id"],
          {c: f"{c}_{n}d" for c in cols}, f"carts_{n}d + follows_{n}d > 0")


@pytest.mark.parametrize("n", [1, 7])
def test_click_modules(odd, n):
    actions, _ = odd
    single = volume.click_module_mix(actions, "pair", E, n)
    cols = [c for c in single.columns if c not in ("user_id", "sku_id")]
    multi = matrices.multi_click_modules(actions, "pair", E)
    total = " + ".join(f"clicks_m{m}_{n}d" for m in (14, 21, 28, 110, 210))
    has_click = matrices.events_in(actions, *matrices.last_days(E, n), "user_id", "sku_id", "type") \
        .where("type = 6").select("user_id", "sku_id").distinct()
    _same(multi.join(has_click, ["user_id", "sku_id"], "left_semi"), single, ["user_id", "sku_id"],
          {c: f"{c}_{n}d" for c in cols}, f"{total} + clicks_with_module_{n}d >= 0")


@pytest.mark.parametrize("n", [3, 28])
def test_distinct_counterparts(odd, n):
    actions, _ = odd
    single = volume.distinct_counterparts(actions, "item", E, n)
    cols = [c for c in single.columns if c != "sku_id"]
    _same(matrices.multi_distinct_counterparts(actions, "item", E), single, ["sku_id"],
          {c: f"{c}_{n}d" for c in cols}, " + ".join(f"{c}_{n}d" for c in cols) + " > 0")


@pytest.mark.parametrize("n", [2, 7])
def test_active_ages(odd, n):
    actions, _ = odd
    multi = matrices.multi_active_ages(actions, "user", E)
    days = cadence.active_days_by_type(actions, "user", E, n)
    cols = [c for c in days.columns if c != "user_id"]
    _same(multi, days, ["user_id"], {c: f"{c}_{n}d" for c in cols}, " + ".join(f"{c}_{n}d" for c in cols) + " > 0")
    buckets = cadence.active_buckets(actions, "user", E, n)
    bcols = [c for c in buckets.columns if c != "user_id"]
    _same(multi, buckets, ["user_id"], {c: f"{c}_w{n}" for c in bcols})


@pytest.mark.parametrize("n", [1, 3])
def test_latest_buckets_and_decay(odd, n):
    actions, _ = odd
    latest = cadence.latest_bucket_counts(actions, "user", E, n)
    cols = [c for c in latest.columns if c != "user_id"]
    renames = {c: "latest_" + c[len("n_"):] + f"_{n}d" for c in cols}
    _same(matrices.multi_latest_buckets(actions, "user", E), latest, ["user_id"], renames,
          " + ".join(renames.values()) + " > 0")
    decay = cadence.bucket_decay_score(actions, "user", E, n)
    dcols = [c for c in decay.columns if c != "user_id"]
    multi = matrices.multi_bucket_decay(actions, "user", E)
    in_buckets = cadence._newest_buckets(actions, ["user_id"], E, n, 6).select("user_id").distinct()
    picked = multi.join(in_buckets, "user_id", "left_semi").select(
        "user_id", *[multi[f"{c}_w{n}"].alias(c) for c in dcols])
    got = {r.user_id: r for r in picked.collect()}
    want = {r.user_id: r for r in decay.collect()}
    assert set(got) == set(want)
    for user, row in want.items():
        for c in dcols:
            assert got[user][c] == pytest.approx(row[c])


@pytest.mark.parametrize("n", [3, 14, 28])
def test_catalogue_share(odd, n):
    actions, products = odd
    single = volume.catalogue_share(actions, products, E, n)
    cols = [c for c in single.columns if c != "user_id"]
    _same(matrices.multi_catalogue_share(actions, products, E), single, ["user_id"],
          {c: f"{c}_{n}d" for c in cols}, " + ".join(f"all_{t}_{n}d" for t in
                                                    ("browse", "cart", "remove", "buy", "follow", "click")) + " > 0")


@pytest.fixture(scope="module")
def pre_purchase_all(odd):
    return matrices.multi_pre_purchase(odd[0], E).toPandas()


@pytest.mark.parametrize("n", [1, 2, 3, 7, 14, 28])
def test_pre_purchase(odd, pre_purchase_all, n):
    # Compared through pandas: exceptAll over this many double columns exhausts the heap.
    single = pairwise.pre_purchase_activity(odd[0], E, n)
    cols = [c for c in single.columns if c != "user_id"]
    picked = pre_purchase_all[["user_id", *[f"{c}_{n}d" for c in cols]]]
    picked = picked[picked[[f"{c}_{n}d" for c in cols]].notna().any(axis=1)].reset_index(drop=True)
    picked.columns = ["user_id", *cols]
    assert_same_rows(single, picked)


@pytest.mark.parametrize("width", [1, 3, 28])
def test_lagged_buckets(odd, width):
    actions, _ = odd
    single = cadence.lagged_bucket_counts(actions, "user", E, width)
    cols = [c for c in single.columns if c != "user_id"]
    _same(matrices.multi_lagged_buckets(actions, E), single, ["user_id"],
          {c: f"{c}_w{width}" for c in cols}, _any_not_null([f"{c}_w{width}" for c in cols]))


@pytest.mark.parametrize("n", [2, 14])
def test_type_intensity(odd, n):
    actions, _ = odd
    single = cadence.type_intensity(actions, "user", *last_days(E, n))
    cols = [c for c in single.columns if c != "user_id"]
    _same(matrices.multi_type_intensity(actions, E), single, ["user_id"],
          {c: f"{c}_{n}d" for c in cols}, _any_not_null([f"{c}_{n}d" for c in cols]))


def test_no_block_copies_rows_for_distinct_counts(odd):
    """Counting many distinct things at once must not expand every event once per count."""
    actions, _ = odd
    for block in (matrices.multi_active_ages(actions, "pair", E), matrices.multi_distinct_counterparts(actions, "user", E)):
        assert "Expand" not in block._jdf.queryExecution().executedPlan().toString()


def test_daily_log_keeps_what_features_read(spark):
    """Made-up events of one pair: each day's count, first and last time and events at midnight stay apart."""
    times = ["2016-04-01 00:00:00", "2016-04-01 00:00:00", "2016-04-01 09:00:00", "2016-04-01 18:00:00",
             "2016-04-02 07:00:00", "2016-04-02 08:00:00", "2016-04-02 09:00:00", "2016-04-03 05:00:00", "2016-04-04 00:00:00"]
    log = spark.createDataFrame([(1, 2, t, None, 1, 8, 3) for t in times],
                                "user_id long, sku_id long, time string, model_id int, type int, cate int, brand int")
    log = log.withColumn("time", log.time.cast("timestamp_ntz"))
    daily = rollup.daily_log(rollup.daily_rollup(log)).orderBy("time").collect()
    assert [(str(r.time), r.events) for r in daily] == [
        ("2016-04-01 00:00:00", 2), ("2016-04-01 18:00:00", 2), ("2016-04-02 07:00:00", 1), ("2016-04-02 09:00:00", 2),
        ("2016-04-03 05:00:00", 1), ("2016-04-04 00:00:00", 1)]


def test_blocks_are_the_same_from_the_daily_log(spark, odd, data_root):
    """The features of users and pairs, with nulls, repeated rows and events at midnight."""
    actions, products = odd
    shoppers = tables.read_table(spark, f"{data_root}/odd", "shoppers")
    daily = rollup.daily_log(rollup.daily_rollup(actions)).checkpoint()
    assert daily.count() < actions.count()
    pairs = candidates.pair_candidates(actions, E)
    for build in (lambda log: matrices.join_blocks(pairs, ["user_id", "sku_id"], matrices.pair_blocks(log, E), "p_"),
                  lambda log: matrices.user_matrix(log, shoppers, products, E)):
        assert_same_rows(build(daily), build(actions).toPandas())


def test_profile_spreads_users_by_the_size_of_the_log(spark, odd, monkeypatch):
    """A longer log means more partitions of users, not larger ones."""
    actions, _ = odd
    monkeypatch.setattr(profile, "ROWS_PER_PARTITION", 50)
    spread = profile.daily_rollup(actions, E)
    assert spread.rdd.getNumPartitions() == math.ceil(actions.count() / 50) > 8
    assert spread.groupBy().sum("n").first()[0] == actions.where(f"time < '{E}'").count()


def test_blocks_read_only_events_of_their_keys(spark, odd):
    """Features come from the events of the wanted users alone, and from fewer rows where items do not matter."""
    actions, _ = odd
    users = matrices.spread_keys(actions.where("user_id % 3 = 0"), "user_id")
    mine = matrices.events_of(actions, users, E)
    assert mine.where("user_id % 3 != 0").isEmpty()
    days = rollup.condensed_log(mine, "user_id", "type")
    assert days.count() < mine.count()
    for block in (pairwise.last_day_counts, cadence.mean_visit_gap_by_type):
        assert_same_rows(block(days, "user", E), block(actions, "user", E).where("user_id % 3 = 0").toPandas())


def test_blocks_keep_the_partitions_of_their_keys(spark, odd, monkeypatch):
    """Features of keys that are spread over the cluster are computed and joined where the events are, a column per block."""
    monkeypatch.setattr(matrices, "KEYS_PER_PARTITION", 10)
    actions, _ = odd
    users = matrices.spread_keys(actions, "user_id")
    partitions = users.rdd.getNumPartitions()
    assert partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    mine = matrices.events_of(actions, users, E)
    blocks = [("counts", matrices.multi_type_counts(mine, "user", E)), ("lagged", matrices.multi_lagged_buckets(mine, E))]
    joined = matrices.packed_join(users, ["user_id"], blocks)
    assert joined.columns == ["user_id", "counts", "lagged"]
    assert joined.rdd.getNumPartitions() == partitions


def test_wide_pyramid_holds_the_long_one(odd):
    actions, _ = odd
    names = matrices.TYPES
    cells = {(r.user_id, f"pyr_{names[r.type]}_w{r.width}_b{r.bucket}"): r.active_days
             for r in cadence.active_day_pyramid(actions, "user", E).collect()}
    wide = {(r.user_id, name): days for r in cadence.active_day_pyramid_wide(actions, "user", E).collect()
            for name, days in r.asDict().items() if name != "user_id"}
    assert cells and cells.items() <= wide.items()
    assert sum(wide.values()) == sum(cells.values())
