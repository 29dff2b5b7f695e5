"""Joins with heavy keys give what plain joins give, without moving the heavy rows."""

from __future__ import annotations

import pytest

from cartwheel.functions import joins


@pytest.fixture(scope="module")
def rows(spark):
    """A third of the rows has key 7, a third none."""
    return spark.createDataFrame([(7 if i % 3 == 0 else None if i % 3 == 1 else i, i) for i in range(9_000)], "key long, value long")


def test_heavy_keys_are_few(rows):
    assert {r.key for r in joins.heavy_keys(rows, ["key"]).collect()} == {7, None}
    assert joins.heavy_keys(rows.where("false"), ["key"]).count() == 0


@pytest.mark.parametrize("how", ["left", "inner"])
def test_equals_plain_join(spark, rows, how):
    lookup = spark.createDataFrame([(7, "seven"), (None, "none"), (8, "eight"), (11, "eleven")], "key long, name string")
    got = joins.join_lookup(rows, lookup, ["key"], how)
    want = rows.join(lookup, "key", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
