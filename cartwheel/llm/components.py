"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: larger ones of every node, or each node's smaller ones and itself."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    around = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near"))) if large else down
    least = around.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    tied = around.join(least, "node")
    if large:
        tied = tied.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), both long; a component is named by its smallest node.

    Rounds of star contractions, each written to the shared folder, until nothing changes; their
    number grows with the logarithm of the longest path.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        edges = stored(_star(_star(edges, True), False), "edges")


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Few links, as two rows of ids, that connect what the matrix ``linked`` connects between two lists of ids.

    Where the matrix has more links than a forest needs, each id is tied to the first one of its component.
    """
    i, j = np.nonzero(linked)
    if len(i) <= len(left) + len(right):
        return np.stack([left[i], right[j]])
    ids, j = np.concatenate([left, right]), j + len(left)
    root = np.arange(len(ids))
    while True:
        lower = root.copy()
        least = np.minimum(root[i], root[j])
        for end in (i, j):
            np.minimum.at(lower, root[end], least)
            np.minimum.at(lower, end, least)
        lower = lower[lower]
        if (lower == root).all():
            return np.stack([ids, ids[root]])
        root = lower
