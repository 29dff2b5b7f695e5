"""Hand-worked results of the shopper and product tables. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import dimensions, profile
from cartwheel.sources.tables import PRODUCTS_SCHEMA, SHOPPERS_SCHEMA


@pytest.fixture(scope="module")
def shoppers(spark):
    day = dt.date
    return spark.createDataFrame([
        (1, "26-35岁", 0, 3, day(2016, 1, 17)), (1, "26-35岁", 0, 3, day(2016, 1, 17)),  # 90 days: 3 months
        (2, " 26-35岁", None, 1, None), (3, "-1", 2, 5, day(2016, 4, 16)), (4, "56岁以上", 1, 2, day(2010, 1, 1)),
        (5, "16-25岁", 0, 1, day(2016, 3, 1)), (5, "16-25岁", 1, 4, None)], SHOPPERS_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, 3, -1, 2, 8, 70), (1, 1, -1, 2, 8, 70), (2, -1, 1, 1, 8, 71), (2, -1, 1, 1, 8, 71)], PRODUCTS_SCHEMA)


def test_products_keep_one_whole_row(products):
    assert sorted(map(tuple, dimensions.dedup_products(products).collect())) == [(1, 3, -1, 2, 8, 70), (2, -1, 1, 1, 8, 71)]


def test_clean_shoppers(shoppers):
    got = {r.user_id: tuple(r)[1:] for r in dimensions.clean_shoppers(shoppers).collect()}
    assert got[1] == (2, 0, 3, 3, 1)
    assert got[2] == (-1, None, 1, -1, -1)
    assert got[3] == (-1, 2, 5, -1, -1)
    assert got[4] == (5, 1, 2, 76, 6)
    assert got[5] in {(1, 0, 1, 1, 1), (1, 1, 4, -1, -1)} and len(got) == 5


def test_user_one_hot(shoppers):
    rows = {r.user_id: {c for c, v in r.asDict().items() if c != "user_id" and v} for r in dimensions.user_one_hot(shoppers).collect()}
    assert rows[1] == {"age_3", "sex_0", "lv_3"}
    assert rows[2] == {"age_m1", "lv_1"}
    assert rows[3] == {"age_0", "sex_2", "lv_5"}


def test_item_one_hot(products):
    rows = {r.sku_id: r for r in dimensions.item_one_hot(products).collect()}
    assert (rows[1].a1_3, rows[1].a1_1, rows[1].a2_m1, rows[1].a3_2, rows[1].cate, rows[1].brand) == (1, 0, 1, 1, 8, 70)
    assert len(rows) == 2


def test_level_tenure_ratio_has_one_row_per_shopper(shoppers):
    assert profile.level_tenure_ratio(shoppers).select("user_id").distinct().count() == 5
