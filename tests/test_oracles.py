"""Every job that has reference SQL returns the same rows as DuckDB running that SQL, on the
regular data and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from cartwheel import tasks
from cartwheel.oracles import load_oracle_sql

from frames import assert_same_rows, duckdb_frame

ORACLES = load_oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_frame(ORACLES[name], data_dir)
    assert_same_rows(getattr(tasks, name)(spark, data_dir), expected)
