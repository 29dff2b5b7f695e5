"""Find passages of test items in training documents, also edited ones.

Runs of a few words of an item are its seeds, but for those that many items share. Documents that hold a
seed are cut to windows around it, the windows meet all items of their seeds in a join, and a
Smith-Waterman alignment of words scores each meeting. Everyday phrases align too, so the place must also
hold enough of the item's rare words. Rarity is that of words, not of seeds: next to full copies of an
item, the seeds that an edited copy still has are the common ones, while its words are all as common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import HashFilter, map_rows, plain_word_hashes, read_table, shingle_hashes, stored

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5  # share of the score that a full copy of the item has
COMMON_ITEMS = 20  # a seed of more different items counts only for items without a rarer one
LEAST_RARITY = 0.25  # share of the item's rarity that its words at the aligned place have
OTHER_WORD = np.uint64(0)  # stands for all words that can't align, since a repeated value takes little space
PRIOR_TEXTS = 100  # texts without any item's words that count as seen, so that few documents make no word common


def item_seeds(items: DataFrame) -> DataFrame:
    """(item_id, seed) for every run of ``SEED_WORDS`` words that few different items have, and each item's rarest; shorter items have none."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = plain_word_hashes(text)
                seeds = np.unique(shingle_hashes(words, SEED_WORDS)).astype(np.int64) if len(words) >= SEED_WORDS else []
                yield pd.DataFrame({"item_id": item_id, "text_id": xxhash.xxh3_64_intdigest(words.tobytes()) >> 1, "seed": seeds})

    seeds = stored(map_rows(items.select("item_id", "text"), cut, "item_id string, text_id long, seed long", "item_id"), "item_seeds")
    holders = seeds.groupBy("seed").agg(F.countDistinct("text_id").alias("holders"))
    held = seeds.join(holders, "seed")
    rarest = held.groupBy("text_id").agg(F.min("holders").alias("fewest"))
    return held.join(rarest, "text_id").where(F.col("holders") <= F.greatest("fewest", F.lit(COMMON_ITEMS))).select("item_id", "seed").distinct()


def scan_documents(docs: DataFrame, seeds: DataFrame, words: DataFrame, reach: int) -> DataFrame:
    """What a single pass over the documents finds, in two kinds of rows.

    Stretches with ``reach`` words around neighbouring seeds have (doc_id, start, words, seeds, window_id), where words
    that no item has are all ``OTHER_WORD``; counts have (word, docs), in how many documents a word of the items occurs."""
    known_seeds, known_words = HashFilter(seeds.select("seed")), HashFilter(words.select("word"))
    columns = ["doc_id", "start", "words", "seeds", "word", "docs"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likely_seeds, likely_words = known_seeds.tester(), known_words.tester()
        for batch in batches:
            rows, found = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = plain_word_hashes(text)
                of_items = likely_words(words)
                found.append(np.unique(words[of_items]))
                grams = shingle_hashes(words, SEED_WORDS)
                words = np.where(of_items, words, OTHER_WORD)
                places = np.flatnonzero(likely_seeds(grams))
                for near in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1):
                    if near.size:
                        start = max(0, int(near[0]) - reach)
                        rows.append((doc_id, start, words[start:int(near[-1]) + SEED_WORDS + reach].tobytes(),
                                     np.unique(grams[near]).astype(np.int64), None, None))
            counted = zip(*np.unique(np.concatenate(found), return_counts=True)) if found else ()
            rows += [(None, None, None, None, int(word.astype(np.int64)), int(docs)) for word, docs in counted]
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = "doc_id string, start long, words binary, seeds array<long>, word long, docs long"
    rows = map_rows(docs.select("doc_id", "text"), cut, schema, "doc_id")
    return stored(rows.withColumn("window_id", F.monotonically_increasing_id()), "scanned_documents")


def weigh_words(items: DataFrame, counts: DataFrame, texts: int) -> DataFrame:
    """(item_id, item, weights): the words of each item in order and the bits that their rarity among all texts is worth.

    ``counts`` tells in how many documents and items each word occurs, of ``texts`` in all."""
    weight = F.log2((F.lit(texts + PRIOR_TEXTS)) / F.col("texts"))
    words = items.select("number", F.posexplode("words").alias("place", "word")).join(counts, "word")
    ordered = F.array_sort(F.collect_list(F.struct("place", weight.alias("weight"))))
    weights = words.groupBy("number").agg(ordered.alias("of")).select("number", F.col("of.weight").alias("weights"))
    return stored(items.join(weights, "number").select("item_id", "words", "weights"), "item_words").withColumnRenamed("words", "item")


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of an item in a text, and the position of the last aligned word."""
    slope = np.arange(len(words) + 1) * -GAP
    row = np.zeros(len(words) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        fresh = np.maximum(row + GAP, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(words == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(fresh + slope) - slope  # gaps along the text
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top - 1
    return best, end


def score_limit(item: np.ndarray, words: np.ndarray) -> int:
    """A score that no alignment of the item in the text exceeds: words that the text lacks cost at least a mismatch or gap."""
    total = np.append(0, np.cumsum(np.where(np.isin(item, words), MATCH, max(MISMATCH, GAP))))
    return int((total - np.minimum.accumulate(total)).max())


def held_rarity(item: np.ndarray, weights: np.ndarray, words: np.ndarray) -> float:
    """The share of an item's rarity that those of its words have which are among ``words``."""
    return float(weights[np.isin(item, words)].sum() / weights.sum())


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score, last_word): test items that a document holds, with their best score and place.

    A score of 1 is a full copy; case and punctuation don't count. A copy is found if it keeps ``SEED_WORDS`` words
    in a row somewhere, other than words that many items have in common, and holds ``LEAST_RARITY`` of the item's
    rarity around the aligned place. Null and blank texts match nothing, nor do items of fewer than ``SEED_WORDS``
    words. Documents with an equal doc_id share their rows.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"item_id": batch["item_id"], "words": [plain_word_hashes(t).astype(np.int64) for t in batch["text"]]})

    # an alignment that reaches the least score spans the item and as many added words as the rest of the score pays for
    spread = 1 + MATCH * (1 - least_score) / -GAP

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, weights, words in zip(batch["item"], batch["weights"], batch["words"], strict=True):
                wanted, present = item.astype(np.uint64), np.frombuffer(words, np.uint64)
                full = MATCH * len(wanted)
                best, end = -1, 0
                if score_limit(wanted, present) / full >= least_score and held_rarity(wanted, weights, present) >= LEAST_RARITY:
                    best, end = align(wanted, present)
                    around = present[max(0, end + 1 - math.ceil(len(wanted) * spread)):end + 1]
                    best = best if held_rarity(wanted, weights, around) >= LEAST_RARITY else -1
                rows.append((best / full, end))
            scores = pd.DataFrame(rows, columns=["score", "end"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "item_id": batch["item_id"], "score": scores["score"],
                                "last_word": batch["start"] + scores["end"]})

    measured = map_rows(items.select("item_id", "text"), measure, "item_id string, words array<long>", "item_id")
    numbered = stored(measured.where(F.size("words") >= SEED_WORDS).withColumn("number", F.monotonically_increasing_id()), "items")
    in_items = numbered.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    longest = numbered.agg(F.max(F.size("words"))).first()[0] or 0
    seeds = stored(item_seeds(items), "seeds")
    scanned = scan_documents(docs, seeds, in_items, reach=max(1, math.ceil(longest * spread)))
    counts = scanned.where("word is not null").select("word", "docs").unionByName(in_items).groupBy("word").agg(F.sum("docs").alias("texts"))
    words = weigh_words(numbered, counts, docs.count() + numbered.count())
    windows = scanned.where("word is null").drop("word", "docs")
    meetings = (windows.select("window_id", F.explode("seeds").alias("seed")).join(seeds, "seed")
                .select("window_id", F.col("item_id").alias("of_item")).distinct())
    pairs = meetings.join(words, F.col("of_item").eqNullSafe(F.col("item_id"))).join(windows.drop("seeds"), "window_id")
    scored = map_rows(pairs.select("doc_id", "item_id", "item", "weights", "start", "words"), score,
                      "doc_id string, item_id string, score double, last_word long", "doc_id", "item_id")
    best = F.max(F.struct("score", (-F.col("last_word")).alias("before"))).alias("best")
    return scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.score").alias("score"), (-F.col("best.before")).alias("last_word"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
