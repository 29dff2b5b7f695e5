"""Streams read every file of the log, whatever its age, and notice files that were written anew."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from cartwheel import tasks
from cartwheel.sources import tables

NOON = dt.datetime(2016, 4, 1, 12)


def events(spark, users, hours=0, kind=6):
    """Made-up clicks, one per user."""
    at = NOON + dt.timedelta(hours=hours)
    return spark.createDataFrame([(u, 1, at, 14, kind, 8, 1, at) for u in users], tables.ACTIONS_SCHEMA).coalesce(1)


def part_files(folder):
    return {os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")}


def rewrite(spark, folder, users):
    """Replace the table ``folder`` by one file of that name."""
    events(spark, users).write.parquet(f"{folder}.new")
    os.replace(part_files(f"{folder}.new").pop(), f"{folder}")


JOBS = {
    tasks.streaming_user_day_counts: lambda rows: {r.user_id for r in rows},
    tasks.streaming_dedup_events: lambda rows: {r.user_id for r in rows},
    tasks.streaming_last_actions_user: lambda rows: {r.user_id for r in rows},
    tasks.streaming_hourly_module_clicks: lambda rows: sum(r.clicks for r in rows),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_old_and_rewritten_files_count(spark, tmp_path, job):
    seen, folder = JOBS[job], str(tmp_path / "actions.parquet")
    events(spark, [1]).write.parquet(folder)
    known = part_files(folder)
    events(spark, [2]).write.mode("append").parquet(folder)
    old = time.time() - 30 * 86_400
    os.utime((part_files(folder) - known).pop(), (old, old))
    assert seen(job(spark, str(tmp_path)).collect()) in ({1, 2}, 2)
    events(spark, [3]).write.mode("append").parquet(folder)
    assert seen(job(spark, str(tmp_path)).collect()) in ({1, 2, 3}, 3)

    single = tmp_path / "single"
    single.mkdir()
    rewrite(spark, str(single / "actions.parquet"), [1])
    assert seen(job(spark, str(single)).collect()) in ({1}, 1)
    os.rename(single / "actions.parquet.new", single / "first")
    rewrite(spark, str(single / "actions.parquet"), range(5))
    assert seen(job(spark, str(single)).collect()) in ({0, 1, 2, 3, 4}, 5)


def test_carts_in_old_files_count(spark, tmp_path):
    """A cart add in a file of last month is found as abandoned once later events have arrived."""
    folder = str(tmp_path / "actions.parquet")
    events(spark, [1], kind=2).write.parquet(folder)
    old = time.time() - 30 * 86_400
    os.utime(part_files(folder).pop(), (old, old))
    events(spark, [2], hours=60).write.mode("append").parquet(folder)
    assert [r.user_id for r in tasks.streaming_abandoned_carts(spark, str(tmp_path)).collect()] == [1]
