"""Hand-worked cases on a tiny log: the midnight rule, zero denominators, null modules,
repeat purchases, negative delays and the weighted F score.

The events below are made up for the test. The range is [2016-04-01, 2016-04-11), the label
window [2016-04-11, 2016-04-16), and the catalogue is item 10.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import cadence, events, pairwise, volume
from cartwheel.plans import candidates
from cartwheel.sources.tables import ACTIONS_SCHEMA, PRODUCTS_SCHEMA

E = "2016-04-11"

# (user, item, time, module, type, cate, brand)
LOG = [
    (1, 10, "2016-04-01 09:00:00", None, 1, 8, 100),
    (1, 10, "2016-04-01 09:30:00", 14, 6, 8, 100),
    (1, 10, "2016-04-04 12:00:00", None, 2, 8, 100),
    (1, 10, "2016-04-05 10:00:00", None, 4, 8, 100),
    (1, 10, "2016-04-06 10:00:00", None, 4, 8, 100),
    (2, 10, "2016-04-08 08:00:00", None, 4, 8, 100),
    (2, 10, "2016-04-08 09:30:00", None, 6, 8, 100),
    (1, 20, "2016-04-10 00:00:00", None, 1, 5, 200),
    (3, 11, "2016-04-10 23:59:59", None, 5, 8, 101),
    (1, 10, "2016-04-11 00:00:00", None, 4, 8, 100),
    (4, 10, "2016-04-12 15:00:00", None, 4, 8, 100),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def log(spark):
    rows = [(u, s, _ts(t), m, ty, c, b, _ts(t)) for u, s, t, m, ty, c, b in LOG]
    return spark.createDataFrame(rows, ACTIONS_SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame([(10, 1, 1, 1, 8, 100)], PRODUCTS_SCHEMA)


def _by_key(df, key="user_id"):
    return {r[key]: r for r in df.collect()}


def test_window_excludes_cutoff(log):
    assert events.action_window(log, "2016-04-01", E).count() == 9


def test_type_counts_keep_absent_types(log):
    rows = _by_key(volume.type_counts(log, "user", E, 10))
    assert tuple(rows[1])[1:] == (2, 1, 0, 2, 0, 1)


def test_midnight_rule(log):
    last_day = _by_key(volume.type_counts(log, "user", E, 1))
    newest_bucket = _by_key(cadence.latest_bucket_counts(log, "user", E, 1))
    assert set(last_day) == {1, 3}
    assert set(newest_bucket) == {3}


def test_zero_denominators(log):
    row = _by_key(volume.conversion_ratios(log, "user", E))[2]
    assert (row.buy_per_browse, row.buy_per_cart, row.remove_per_cart, row.buy_per_follow) == (None,) * 4
    assert row.buy_per_click == 1.0


def test_repeats_are_per_pair(log):
    users = _by_key(volume.repeat_purchase_rate(log, "user", E))
    items = _by_key(volume.repeat_purchase_rate(log, "item", E), "sku_id")
    assert users[1].rate == 1.0 and users[2].rate == 0.0
    assert items[10].rate == 0.5


def test_null_module_is_not_counted(log):
    rows = _by_key(volume.click_module_mix(log, "user", E, 10))
    assert rows[1].clicks_with_module == 1 and rows[1].clicks_m14 == 1
    assert rows[2].clicks_with_module == 0 and rows[2].share_m14 == 0.0


def test_visit_gaps(log):
    gaps = _by_key(cadence.mean_visit_gap(log, "user", E))
    assert gaps[1].gap_days == 2 and gaps[2].gap_days is None and gaps[3].gap_days is None
    by_type = _by_key(cadence.mean_visit_gap_by_type(log, "user", E))
    assert by_type[1].gap_browse == 8.0


def test_intensity_adds_an_hour(log):
    row = _by_key(cadence.type_intensity(log, "user", "2016-02-01", E))[1]
    assert (row.span_buy, row.count_buy) == (25, 2)
    assert row.rate_buy == pytest.approx(0.08)


def test_recency_default(log):
    row = _by_key(cadence.recency_by_type(log, "user", E))[1]
    assert tuple(row)[1:] == (2, 7, 30, 5, 30, 10)


def test_decay_weight_at_age_zero(log):
    rows = {(r.user_id, r.sku_id): r for r in cadence.event_decay_score(log, "pair", E).collect()}
    assert rows[(3, 11)].score_follow == pytest.approx(0.05234)


def test_click_to_purchase_can_be_negative(log):
    rows = _by_key(pairwise.click_to_purchase_hours(log, "user", E))
    assert rows[1].min_delay == 121 and rows[2].max_delay == -1


def test_event_counts_once_per_matching_purchase(log):
    rows = _by_key(pairwise.pre_purchase_activity(log, E, 3))
    assert set(rows) == {1}
    assert (rows[1].max_cart, rows[1].max_buy, rows[1].mean_cart) == (2, 1, 2.0)


def test_candidates_and_labels(log):
    labelled = candidates.labelled(candidates.pair_candidates(log, E), candidates.pair_labels(log, E),
                                   ["user_id", "sku_id"])
    got = {(r.user_id, r.sku_id): r.label for r in labelled.collect()}
    assert got == {(1, 10): 1, (2, 10): 0, (3, 11): 0}



def _brute_force_f(sub, users, pairs):
    """The weighted F measure counted row by row in plain Python."""
    users, pairs = set(users), set(pairs)
    uh = sum(1 for u, _ in sub if u is not None and u in users)
    ph = sum(1 for u, i in sub if u is not None and i is not None and (u, i) in pairs)

    def f(hits, truth, a, b, c):
        if hits == 0:
            return 0.0
        p, r = hits / len(sub), hits / truth
        return a * r * p / (b * r + c * p)
    user_f, pair_f = f(uh, len(users), 6, 5, 1), f(ph, len(pairs), 5, 2, 3)
    return user_f, pair_f, 0.4 * user_f + 0.6 * pair_f


def test_empty_range_keeps_schema(log):
    out = volume.type_counts(log, "user", "2015-01-01", 7)
    assert out.count() == 0
    assert out.columns == ["user_id", "n_browse", "n_cart", "n_remove", "n_buy", "n_follow", "n_click"]
