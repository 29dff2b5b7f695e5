"""Prepare a document corpus for training: clean, deduplicate, decontaminate, mix and shard it.

``run`` applies the stages in order. Each result is written to the shared folder before the next
stage reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, mixing, near_duplicates, quality, sharding
from cartwheel.llm.frames import read_table, stored


def _as_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """The whole document as one column ``row`` beside the named columns, so that no added column clashes with it."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    references = stored(quality.language_references(quality.measure(docs.select("lang", "text"))), "references")
    judged = quality.judge(quality.measure(_as_rows(docs, "lang", "text")), references)
    return judged.where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs, length=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; others with the same or no doc_id stay.

    The leaked texts are stored first: as their number is known then, a short list is sent to the documents, which
    need not be moved to meet it."""
    rows = _as_rows(docs).withColumn("text_id", F.xxhash64("row.text"))
    texts = rows.select(F.col("text_id").alias("doc_id"), "row.text")
    leaks = decontamination.find_leaks(texts, read_table(spark, data_dir, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("text_id")).distinct(), "leaked_texts")
    return rows.join(leaked, "text_id", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources gain and dominant ones lose weight."""
    return mixing.mix(_as_rows(docs, "doc_id", "source"), mixing.repetition_rates(docs)).select("row.*")


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add shard and slot: eight shards of nearly equal bytes, equal texts together.

    Rows are numbered and stored first, so that copies of a document, which mixing made, are told
    apart and spread over their shard.
    """
    numbered = stored(_as_rows(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")
    text = F.coalesce("row.text", F.lit(""))
    placed = sharding.assign_shards(numbered, F.xxhash64(text), F.octet_length(text) + 1, ["number"])
    return placed.select(*[f"row.{c}" for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
