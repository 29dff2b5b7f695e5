"""Group near copies of documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits agree in at least two of a few blocks of bits, so each is filed under
every pair of its blocks. What a file holds is cut into tiles, and tiles are compared whole: exclusive-or
and bit counts of all their fingerprints, exactly. Large files are tiled by population count, and pairs of
tiles whose counts are further apart than the radius are skipped, since no fingerprints in them can link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.joins import MOST_HEAVY_KEYS, join_lookup
from cartwheel.llm.components import connected_components, spanning_links
from cartwheel.llm.frames import read_table, stored

BITS = 64
RADIUS = 3
SEED = 42
TILE = 4_096  # fingerprints; files up to this size are one tile
CHUNK = 1 << 20  # comparisons held in memory at once


def fingerprint(text: str | None, length: int) -> int:
    """The SimHash of a text's runs of ``length`` words, as a signed 64-bit number.

    A bit is set if it is set in over half the runs' hashes, repeats included. Words are split at ASCII white
    space and A-Z lower-cased. A shorter text is one run; a null or blank one has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    runs = max(1, len(words) - length + 1)
    spans = zip(starts[:runs].tolist(), ends[-runs:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans), ">u8", runs)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, runs, CHUNK // BITS):
        ones += np.unpackbits(hashes[at:at + CHUNK // BITS].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs).view(">i8")[0])


def fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, fingerprint) for every row."""
    @F.pandas_udf("long")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, length) for text in texts], dtype=np.int64)

    return docs.select("doc_id", measure("text").alias("fingerprint"))


def block_masks(radius: int) -> list[int]:
    """Masks of which at least one keeps no differing bit if two fingerprints differ in at most ``radius`` bits."""
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in itertools.pairwise(edges)]
    return [a | b for a, b in itertools.combinations(blocks, 2)]


def cut_tiles(prints: DataFrame, radius: int) -> DataFrame:
    """(file, tile, members, least, most): the fingerprints of each shared file, in tiles with their population counts."""
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in block_masks(radius)]
    files = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])
    rows = prints.select("fingerprint", F.explode(files).alias("file"))
    sizes = stored(rows.groupBy("file").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "file_sizes")
    # every fingerprint is in as many files as there are masks, which bounds how many files can be this large
    heavy = sizes.where(F.col("size") * MOST_HEAVY_KEYS > prints.count() * len(signed)).select("file")
    ones = F.bit_count("fingerprint")
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / (8 * TILE)))
    tile = F.when(F.col("size") <= TILE, F.lit(-1)).otherwise(part * (BITS + 1) + ones)
    return join_lookup(rows, sizes, ["file"], "inner", heavy).groupBy("file", tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members"), F.min(ones).alias("least"), F.max(ones).alias("most"))


def compare_tiles(pairs: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of each pair of tiles (left, right) with at most ``radius`` different bits."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for left, right in zip(batch["left"], batch["right"], strict=True):
                step = max(1, CHUNK // len(right))
                for at in range(0, len(left), step):
                    rows = left[at:at + step]
                    # numpy counts the bits of a signed number's absolute value
                    near = np.bitwise_count((rows[:, None] ^ right[None, :]).view(np.uint64)) <= radius
                    found.append(spanning_links(rows, right, near))
            a, b = np.concatenate(found, axis=1)
            yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long").where("a <> b")


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which differ in at most ``radius`` bits."""
    tiles = stored(cut_tiles(prints, radius), "tiles")
    within = tiles.select(F.col("members").alias("left"), F.col("members").alias("right"))
    a, b = (tiles.where("tile >= 0").select("file", *[F.col(c).alias(f"{c}_{end}") for c in ("tile", "members", "least", "most")])
            for end in "ab")
    close = (F.col("least_b") - F.col("most_a") <= radius) & (F.col("least_a") - F.col("most_b") <= radius)
    across = a.join(b, "file").where((F.col("tile_a") < F.col("tile_b")) & close)
    return compare_tiles(within.unionByName(across.select(F.col("members_a").alias("left"), F.col("members_b").alias("right"))), radius)


def group_by_fingerprint(docs: DataFrame, length: int = 5, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``; fingerprint is a long.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; component_id is the smallest
    doc_id that links lead to, the document's own included, or null if none of them has one. Null and blank
    texts have fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    rows = stored(fingerprints(docs, length), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    parts = connected_components(link_fingerprints(prints, radius)).withColumnRenamed("node", "fingerprint")
    parts = stored(prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "parts")
    smallest = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(join_lookup(parts, smallest, ["component"]).select("fingerprint", "component_id"), "named")
    return join_lookup(rows, named, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word runs, in hexadecimal digits, and its group of near copies."""
    groups = group_by_fingerprint(read_table(spark, data_dir, "documents"), length=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
