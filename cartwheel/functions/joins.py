"""Joins that stay even when a few keys hold much of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HEAVY_KEYS = 1024


def heavy_keys(rows: DataFrame, keys: list[str], most: int = MOST_HEAVY_KEYS) -> DataFrame:
    """The keys that hold more than one in ``most`` of the rows each, so there are fewer than ``most``; null counts as a key."""
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).join(F.broadcast(total))
            .where(F.col("_rows") * most > F.col("_total")).select(*keys))


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left", heavy: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` to a table that has at most one row for each key, whatever share of the rows a key holds.

    Rows of heavy keys stay where they are and meet their few lookup rows by broadcast; all others are
    shuffled by key. ``heavy`` names these keys where the caller knows them already. A null key matches nothing.
    """
    heavy = (heavy_keys(rows, keys) if heavy is None else heavy).select(*[F.col(k).alias(f"_heavy_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_heavy_{k}")) for k in keys])
    marked = rows.join(F.broadcast(heavy.withColumn("_heavy", F.lit(True))), same, "left")
    often = marked.where("_heavy").select(*rows.columns)
    seldom = marked.where("_heavy is null").select(*rows.columns)
    few = lookup.join(F.broadcast(heavy), same, "left_semi")
    return often.join(F.broadcast(few), keys, how).unionByName(seldom.join(lookup, keys, how))
