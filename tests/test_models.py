"""Model helpers on a planted signal: the fit learns it, probabilities are in [0, 1], the
loss curve is the usual mean log loss per round, and importances are a ranking summing to 1."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import candidates, jobs, learning, matrices
from cartwheel.sources import tables

PARAMS = dict(maxIter=12, maxDepth=3, subsamplingRate=0.8, featureSubsetStrategy="0.8", stepSize=0.3,
              minInstancesPerNode=5)


@pytest.fixture(scope="module")
def rows(spark):
    base = spark.range(2000).select(
        F.col("id").alias("user_id"),
        F.rand(11).alias("signal"), F.rand(12).alias("noise"), F.lit(1.0).alias("constant"))
    labelled = base.withColumn("label", (F.col("signal") > 0.6).cast("int"))
    return learning.holdout_split(labelled, ["user_id"], seed=5).cache()


@pytest.fixture(scope="module")
def model(rows):
    return learning.fit_gbt(rows.where(~F.col("holdout")), ["signal", "noise", "constant"], PARAMS, seed=1)


def test_learns_planted_signal(rows, model):
    scored = learning.score(model, rows.where("holdout"), ["user_id"], ["label"])
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert jobs.area_under_roc(scored) > 0.95


def test_fit_computes_each_row_once(spark, rows):
    """However often the trees read the training rows, what those are made from is computed once."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def noted(value):
        computed.add(1)
        return value

    train = rows.select(noted("signal").alias("signal"), "label")
    fitted = learning.fit_gbt(train, ["signal"], {**PARAMS, "maxIter": 2}, seed=1)
    assert computed.value == rows.count()
    assert learning.feature_order(fitted) == ["signal"]


def test_loss_curve_is_mean_log_loss(rows, model):
    curve = learning.logloss_curve(model, {"train": rows.where(~F.col("holdout")), "holdout": rows.where("holdout")})
    train = [r.logloss for r in curve.where("set = 'train'").orderBy("round").collect()]
    assert len(train) == PARAMS["maxIter"] and all(math.isfinite(v) and v >= 0 for v in train)
    assert train[-1] < train[0]
    scored = learning.score(model, rows.where(~F.col("holdout")), ["user_id"], ["label"])
    manual = scored.select(F.avg(-(F.col("label") * F.log("score") + (1 - F.col("label")) * F.log(1 - F.col("score"))))).first()[0]
    assert train[-1] == pytest.approx(manual, rel=1e-6)


def test_importance_ranking(spark, model):
    rows = learning.feature_importance(model, spark).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert rows[0].feature == "signal"
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up tables: every third user puts items in the cart before each cutoff and mostly buys one of them after it."""
    rng = random.Random(9)
    actions = []
    for user in range(360):
        keen = user % 3 == 0
        for cutoff in (dt.datetime(2016, 4, 6), dt.datetime(2016, 4, 11)):
            seen = rng.sample(range(40), 3)
            for item in seen:
                for _ in range(rng.randrange(1, 5)):
                    actions.append((user, item, cutoff - dt.timedelta(hours=rng.uniform(1, 100)), 216, 1))
            if keen:
                actions.append((user, seen[0], cutoff - dt.timedelta(hours=rng.uniform(1, 60)), None, 2))
            if rng.random() < (0.85 if keen else 0.04):
                actions.append((user, seen[0], cutoff + dt.timedelta(hours=rng.uniform(0, 110)), None, 4))
    rows = [(u, i, t.replace(microsecond=0), m, kind, 8, i % 7, t.replace(microsecond=0)) for u, i, t, m, kind in actions]
    day = dt.date(2016, 1, 1)
    made = {
        "actions": (rows, tables.ACTIONS_SCHEMA),
        "shoppers": ([(u, "26-35岁", u % 3, 1 + u % 5, day) for u in range(360)], tables.SHOPPERS_SCHEMA),
        "products": ([(i, 1, 1, 2, 8, i % 7) for i in range(40)], tables.PRODUCTS_SCHEMA),
        "product_comments": ([(dt.date(2016, 4, 4), i, i % 5, 0, 0.0) for i in range(40)], tables.COMMENTS_SCHEMA)}
    return {name: spark.createDataFrame(*table).checkpoint() for name, table in made.items()}


def test_linear_baseline_finds_buyers(shop, spark):
    """Made-up shop: features are written scaled, the linear model ranks buyers above chance, and from rows without buyers all scores are 0."""
    store = tempfile.mkdtemp(prefix="linear-")
    scored = jobs.linear_baseline(spark, shop, store, "2016-04-06", "2016-04-11")
    assert scored.columns == ["user_id", "sku_id", "label", "score"]
    assert jobs.area_under_roc(scored) > 0.8
    assert scored.select("user_id", "sku_id").exceptAll(candidates.pair_candidates(shop["actions"], "2016-04-11")).isEmpty()
    matrix = spark.read.parquet(f"{store}/scaled_matrix/2016-04-06")
    features = learning.feature_columns(matrix)
    low, high = matrix.select(F.least(*features).alias("low"), F.greatest(*features).alias("high")).agg(F.min("low"), F.max("high")).first()
    assert (low, high) == (0, 1)
    weights = {r.feature: r.weight for r in spark.read.parquet(f"{store}/linear_weights").collect()}
    assert set(weights) == {*features, "(intercept)"}

    scores = jobs.linear_scores(matrix.where("label = 0"), matrix, f"{store}/none")
    assert {r.score for r in scores.collect()} == {0.0}


def test_pair_matrix_joins_each_grain(shop):
    """Made-up shop: every pair candidate has one row, with the counts of its own user, item and pair, shared blocks or not."""
    inputs = [shop[name] for name in ("actions", "shoppers", "products", "product_comments")]
    cutoff = "2016-04-11"
    matrix = matrices.pair_matrix(*inputs, cutoff).checkpoint()
    common = matrices.common_user_blocks(*inputs[:3], cutoff)
    shared = matrices.pair_matrix(*inputs, cutoff, common=common)
    assert matrix.columns == shared.columns and matrix.exceptAll(shared).count() == 0
    rows = matrix.select("user_id", "sku_id", "label", "u_counts__n_browse_7d", "i_counts__n_browse_7d", "p_counts__n_browse_7d").collect()
    events = [r for r in shop["actions"].collect() if dt.datetime(2016, 4, 1) <= r.time < dt.datetime(2016, 4, 11)]
    assert {(r.user_id, r.sku_id) for r in rows} == {(e.user_id, e.sku_id) for e in events} and len(rows) == len({r[:2] for r in rows})
    recent = [e for e in events if e.type == 1 and e.time >= dt.datetime(2016, 4, 4)]
    by_user, by_item, by_pair = (Counter(key(e) for e in recent) for key in (
        lambda e: e.user_id, lambda e: e.sku_id, lambda e: (e.user_id, e.sku_id)))
    bought = {(r.user_id, r.sku_id) for r in candidates.pair_labels(shop["actions"], cutoff).collect()}
    for r in rows:
        pair = (r.user_id, r.sku_id)
        assert tuple(r)[2:] == (int(pair in bought), by_user[r.user_id], by_item[r.sku_id], by_pair[pair])
