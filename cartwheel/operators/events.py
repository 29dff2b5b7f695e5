"""Event selections: time ranges over the log, the target category, and grains.

Every selection is a filter on the raw ``time`` column so that it reaches the
Parquet scan (and the ``date`` partition column when the log is partitioned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import config
from cartwheel.functions.timecols import in_range
from cartwheel.sources.tables import EVENT_COLUMNS

GRAINS: dict[str, list[str]] = {
    "user": ["user_id"],
    "item": ["sku_id"],
    "pair": ["user_id", "sku_id"],
}


def grain_keys(grain: str) -> list[str]:
    """Key columns of a grain: user, item or pair."""
    try:
        return GRAINS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}") from None


def action_window(actions: DataFrame, start, end) -> DataFrame:
    """Events with start <= time < end, the seven event columns, repeats kept."""
    return actions.where(in_range(start, end)).select(*EVENT_COLUMNS)


def target_category_actions(actions: DataFrame, start, end,
                            target: int = config.TARGET_CATEGORY) -> DataFrame:
    """action_window restricted to one category."""
    return action_window(actions, start, end).where(F.col("cate") == F.lit(target))


def counted(actions: DataFrame) -> DataFrame:
    """The log with the column ``events``: 1 unless it is a daily log, whose rows stand for several events each."""
    return actions if "events" in actions.columns else actions.withColumn("events", F.lit(1))


def events_in(actions: DataFrame, start, end, *columns: str) -> DataFrame:
    """Range filter plus column pruning, the common first step of every feature.

    ``events`` may be asked for like a column: how many events a row stands for."""
    selected = (counted(actions) if "events" in columns else actions).where(in_range(start, end))
    return selected.select(*columns) if columns else selected
