"""Small helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_storage_path

PLAIN_WORD = re.compile(r"\w+")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: cuts the lineage and survives lost executors."""
    spark = df.sparkSession
    path = fresh_storage_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(rows: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str, *ids: str) -> DataFrame:
    """``mapInPandas`` for tables whose ``ids`` may be null: pandas would round whole numbers beside nulls.

    They reach ``work`` as text, are strings in ``schema`` and get their own type back afterwards."""
    done = rows.withColumns({c: F.col(c).cast("string") for c in ids}).mapInPandas(work, schema)
    return done.withColumns({c: F.col(c).cast(rows.schema[c].dataType) for c in ids})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times in ``body``.

    A plain column used inside a lambda may be computed again for every element.
    """
    return F.transform(F.array(value), body).getItem(0)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased; words are split at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, in order; a shorter text gives one hash of all its words."""
    length = min(length, len(words))
    if length == 0:
        return words[:0]
    count = len(words) - length + 1
    mixed = np.full(count, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def plain_word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each run of letters and digits, lower-cased; punctuation doesn't count."""
    words = PLAIN_WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


FILTER_BITS = 1 << 20, 1 << 28  # at least and at most
BITS_PER_HASH = 16
PAGE_BITS = 1 << 15  # what one bitmap aggregate holds


class HashFilter:
    """Tells quickly that a 64-bit hash is not in a column; some that are not in it pass too.

    It has ``BITS_PER_HASH`` bits for each hash, so about 6 % of the others pass, but never more than 32 MB, so it
    can be sent to every task; beyond 16 million hashes more of the others pass, which costs time only. The column
    is read twice.
    """

    def __init__(self, hashes: DataFrame):
        column = hashes.select(F.col(hashes.columns[0]).alias("hash"))
        self.bits = min(max(1 << (BITS_PER_HASH * column.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
        slot = F.col("hash").bitwiseAND(F.lit(self.bits - 1))
        pages = column.groupBy(F.shiftright(slot, PAGE_BITS.bit_length() - 1).alias("page")).agg(
            F.bitmap_construct_agg(slot.bitwiseAND(F.lit(PAGE_BITS - 1))).alias("bits"))
        packed = bytearray(self.bits // 8)
        for page, bits in pages.collect():
            packed[page * PAGE_BITS // 8:(page + 1) * PAGE_BITS // 8] = bits
        self.shared = hashes.sparkSession.sparkContext.broadcast(bytes(packed))

    def tester(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that marks the hashes that may be in the column."""
        packed = np.frombuffer(self.shared.value, np.uint8)

        def likely(hashes: np.ndarray) -> np.ndarray:
            slots = hashes.astype(np.uint64) & np.uint64(self.bits - 1)
            return (packed[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        return likely

    def single_tester(self) -> Callable[[int], int]:
        """The same for one unsigned hash at a time: 1 if it may be in the column, else 0."""
        packed, last = self.shared.value, self.bits - 1
        return lambda hashed: packed[(hashed & last) >> 3] >> (hashed & 7) & 1
