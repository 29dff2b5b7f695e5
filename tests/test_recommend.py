"""Recommended items: full lists, personal ones, and only items of the catalogue that someone touched."""

from __future__ import annotations

from collections import defaultdict

from cartwheel import tasks
from cartwheel.operators import audience
from cartwheel.plans import candidates
from cartwheel.sources import tables

CUTOFF = "2016-04-11"


def test_lists_are_full_and_personal(spark, sf001):
    log = tables.actions(spark, sf001)
    rows = tasks.item_recommendations(spark, sf001).collect()
    seen = {(r.user_id, r.sku_id) for r in log.where("time >= '2016-03-10' AND time < '2016-04-11'").join(
        tables.products(spark, sf001).select("sku_id").distinct(), "sku_id", "left_semi").select("user_id", "sku_id").distinct().collect()}
    users = {r.user_id for r in candidates.user_candidates(log, CUTOFF).collect()}
    eligible = {item for _, item in seen}
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        lists[r.user_id].append(r)
    assert set(lists) == users
    for mine in lists.values():
        assert [r.rank for r in mine] == list(range(1, min(10, len(eligible)) + 1))
        assert len({r.sku_id for r in mine}) == len(mine) and {r.sku_id for r in mine} <= eligible
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))
    fans = defaultdict(int)
    for user, item in seen:
        fans[item] += user in users
    assert sum((r.user_id, r.sku_id) in seen for r in rows) >= sum(sorted(fans.values())[-10:])


def test_tastes_reach_users_without_catalogue_items(spark):
    """User 3 only saw an item outside the catalogue, of the brand whose audience likes item 11."""
    log = spark.createDataFrame(
        [(1, 90, 8, 5), (1, 11, 8, 6), (2, 90, 8, 5), (2, 11, 8, 6), (3, 91, 8, 5), (4, 12, 8, 7), (5, 12, 8, 7), (6, 12, 8, 7)],
        "user_id bigint, sku_id bigint, cate int, brand int").selectExpr("*", "timestamp_ntz '2016-04-01 10:00:00' AS time")
    items = spark.createDataFrame([(11,), (12,), (13,)], "sku_id bigint")
    users = spark.createDataFrame([(3,), (4,), (9,)], "user_id bigint")
    got = {(r.user_id, r.rank): r.sku_id for r in audience.recommend_items(log, items, users, CUTOFF).collect()}
    assert got == {(3, 1): 11, (3, 2): 12, (4, 1): 12, (4, 2): 11, (9, 1): 12, (9, 2): 11}
    assert audience.recommend_items(log.limit(0), items, users, CUTOFF).count() == 0
