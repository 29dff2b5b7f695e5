"""Cut documents into shards of nearly equal bytes, equal texts together.

Texts are hashed into a fixed number of ordered units, so a unit holds whole groups of equal
texts. The unit sizes are all the planner needs: the smallest shard capacity for which the
ordered units fit into the wanted number of contiguous shards is found by binary search, each
guess checked greedily. Their number is a constant, so the plan costs the same at any volume.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.frames import read_table, stored

UNITS = 65_536  # ordered units whose sizes the planner sees
CELLS = 4_096  # parts of a shard that are numbered independently


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Positions that cut ordered sizes into contiguous shards with the smallest possible maximum.

    Within that capacity each cut lies as near as it can to an equal share of what is left.
    Returns ``shards - 1`` ascending positions; shards may be empty if there are fewer units.
    """
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    last, total = len(sizes), int(edges[-1])

    def reach(start: int, capacity: int) -> int:
        return int(np.searchsorted(edges, edges[start] + capacity, "right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == last

    low, high = max(int(np.max(sizes, initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    earliest = [last]  # from the end: where a shard may start at the earliest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(edges, edges[earliest[-1]] - low, "left")))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = edges[at] + (total - edges[at]) / (left + 1)
        near = int(np.searchsorted(edges, share))
        if near > 0 and near <= last and share - edges[near - 1] < edges[near] - share:
            near -= 1
        at = min(max(near, earliest[left], at + 1), reach(at, low), last)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, group: Column, size: Column, order: list[str], shards: int = 8) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with an equal ``group`` share a shard; null is a group of its own. ``size`` counts
    towards the shard's load, null as 0. Slots follow a hash of the ``order`` columns, so a shard
    is well mixed and a hot group is numbered in many parts. Equal ``order`` values are numbered
    in any order. Input columns called shard or slot are replaced. An empty table stays empty.
    """
    rows = docs.withColumns({
        "__unit": F.pmod(F.xxhash64(group), F.lit(UNITS)).cast("int"),
        "__cell": F.pmod(F.xxhash64(F.lit("cell"), *order), F.lit(CELLS)).cast("int"),
    })
    loads = np.zeros(UNITS, np.int64)
    for unit, load in rows.groupBy("__unit").agg(F.sum(F.coalesce(size, F.lit(0)))).collect():
        loads[unit] = load
    shard = F.lit(0)
    for cut in minimax_cuts(loads, shards):
        shard += (F.col("__unit") >= cut).cast("int")
    rows = rows.withColumn("shard", shard)

    # at most shards x CELLS rows, whatever the volume
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "__cell").count().select(
        "shard", "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("shard", "__cell").orderBy(F.xxhash64(F.lit("slot"), *order), *order)
    return (rows.withColumn("__row", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["shard", "__cell"])
            .withColumn("slot", F.col("__offset") + F.col("__row"))
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shards of nearly equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "shard_rows")
    return assign_shards(rows, F.col("text_hash"), F.col("size"), ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
