"""Find phrases whose words occur together more often than apart.

Texts are parsed into chunks that end at trigger words, which a hash of the word alone chooses, so that
repeated passages give the same chunks wherever they stand. Neighbouring chunks overlap by as many words as
a phrase can reach across their border. The distinct chunks with their frequencies are a dictionary of the
corpus: phrases are counted in it once, weighted, and each where its last word is no part of the overlap.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.joins import join_lookup
from cartwheel.llm.frames import HashFilter, read_table, stored

BREAKS = b".,;:!?\n\v\f\r"  # no phrase reaches across these
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(BREAKS))
TRIGGER = 32  # one word in so many ends a chunk
HELD = 500_000  # phrases that a task gathers before it passes their counts on
CHUNKS_PER_BUCKET = 100_000  # distinct chunks for each bucket of phrases that one step adds up

LONGEST = 3
LEAST_COUNT = 10
SCALE = 1_000_000
COVERED = 50  # per cent of a phrase's occurrences inside one longer phrase that make it redundant
TOP = 2_000


def cut_chunks(text: str | None, longest: int) -> Iterator[tuple[int, bytes]]:
    """(carried, chunk) for every chunk of a text; the first ``carried`` words are the end of the chunk before."""
    for piece in (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split(b"\n"):
        words = piece.split()
        if not words:
            continue
        start = done = 0
        for last in [place for place, word in enumerate(words[:-1], start=1) if not zlib.crc32(word) % TRIGGER]:
            yield done - start, b" ".join(words[start:last])
            start, done = max(0, last - longest + 1), last
        yield done - start, b" ".join(words[start:])


def _gathered(counts: Counter, names: list[str]) -> pd.DataFrame:
    """The counts as rows; the counter is emptied."""
    rows = pd.DataFrame(list(counts), columns=names[:-1])
    rows[names[-1]] = list(counts.values())
    counts.clear()
    return rows


def chunk_dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """(lang, carried, chunk, times): the distinct chunks of each language and how often the texts hold them."""
    names = ["lang", "carried", "chunk", "times"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, int, bytes]] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.update((lang, *chunk) for chunk in cut_chunks(text, longest))
                if len(counts) > HELD // 4:
                    yield _gathered(counts, names)
        yield _gathered(counts, names)

    chunks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInPandas(
        parse, "lang string, carried int, chunk binary, times long")
    return chunks.groupBy("lang", "carried", "chunk").agg(F.sum("times").alias("times"))


def phrases_of(words: list[bytes], size: int, first: int) -> list[bytes]:
    """All runs of ``size`` words from the ``first`` word on."""
    if size == 1:
        return words[first:]
    if size == 2:
        return [a + b" " + b for a, b in zip(words[first:], words[first + 1:])]
    return [b" ".join(words[i:i + size]) for i in range(first, len(words) - size + 1)]


class PhraseCounts:
    """Counts of phrases by language and size, passed on in parcels of one bucket each: rows for each phrase would cost far more."""

    def __init__(self, buckets: int):
        self.buckets, self.held = buckets, 0
        self.single: dict[tuple[str, int], list[bytes]] = defaultdict(list)  # phrases to count once each
        self.counts: dict[tuple[str, int], Counter[bytes]] = defaultdict(Counter)

    def add(self, group: tuple[str, int], phrases: list[bytes], times: int) -> None:
        self.held += len(phrases)
        if times == 1:
            self.single[group] += phrases
        else:
            counts = self.counts[group]
            for phrase in phrases:
                counts[phrase] += times

    def parcels(self) -> Iterator[pd.DataFrame]:
        """Rows of ``PARCEL`` with all counts so far, which are forgotten."""
        rows = []
        for group in self.single.keys() | self.counts.keys():
            counts = self.counts[group]
            counts.update(self.single.pop(group, ()))
            phrases = np.array([*counts, None], object)[:-1]
            buckets = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) % self.buckets
            order = np.argsort(buckets, kind="stable")
            times = np.fromiter(counts.values(), np.int64, len(counts))[order]
            edges = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
            for start, end in zip(edges, edges[1:]):
                rows.append((int(buckets[order[start]]), *group, b"\n".join(phrases[order[start:end]]), times[start:end].tobytes()))
        self.counts.clear()
        self.held = 0
        yield pd.DataFrame(rows, columns=["bucket", "lang", "size", "phrases", "times"])


PARCEL = "bucket long, lang string, size int, phrases binary, times binary"


def count_phrases(dictionary: DataFrame, sizes: list[int], least_count: int, shorter: DataFrame | None = None) -> DataFrame:
    """(lang, size, phrase, a): phrases of ``sizes`` words that the texts hold ``least_count`` times, overlapping ones included.

    One more row for each language and size, or several, has a null phrase and counts all its phrases. A phrase is
    no more frequent than its parts. With ``shorter``, only those of the one size are looked at whose first and last
    words, all but one, are both in it.
    """
    frequent = HashFilter(shorter.select(F.xxhash64("lang", "phrase"))) if shorter else None
    buckets = max(64, dictionary.count() // CHUNKS_PER_BUCKET)

    def promising(batch: pd.DataFrame, size: int, likely) -> Iterator[tuple[str, bytes, int]]:
        """(lang, phrase, times) of the batch whose two parts may be frequent."""
        parts, hashes, rows = [], [], []
        for lang, carried, chunk, times in zip(batch["lang"], batch["carried"], batch["chunk"], batch["times"], strict=True):
            found = phrases_of(chunk.split(b" "), size - 1, max(0, carried - size + 1))
            if len(found) > 1:
                seed = xxhash.xxh64_intdigest(lang.encode(), 42)
                hashes += [xxhash.xxh64_intdigest(part, seed) for part in found]
                parts += found
                rows.append((lang, times, len(parts)))
        if parts:
            known = likely(np.array(hashes, np.uint64))
            ends = np.array([end for _, _, end in rows])
            both = known[:-1] & known[1:]
            both[ends[:-1] - 1] = False  # parts of different chunks
            places = np.flatnonzero(both)
            for place, row in zip(places.tolist(), np.searchsorted(ends, places, "right").tolist()):
                yield rows[row][0], parts[place] + b" " + parts[place + 1].rsplit(b" ", 1)[-1], rows[row][1]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likely = frequent.tester() if frequent else None
        counts = PhraseCounts(buckets)
        for batch in batches:
            if likely:
                for lang, phrase, times in promising(batch, sizes[0], likely):
                    counts.add((lang, sizes[0]), [phrase], times)
            else:
                for lang, carried, chunk, times in zip(batch["lang"], batch["carried"], batch["chunk"], batch["times"], strict=True):
                    words = chunk.split(b" ")
                    for size in sizes:  # phrases that end in a word of this chunk alone
                        counts.add((lang, size), phrases_of(words, size, max(0, carried - size + 1)), times)
            if counts.held > HELD:
                yield from counts.parcels()
        yield from counts.parcels()

    def add_up(key: tuple, parcels: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[str, int], Counter[bytes]] = defaultdict(Counter)
        for batch in parcels:
            for lang, size, phrases, times in zip(batch["lang"], batch["size"], batch["phrases"], batch["times"], strict=True):
                total = totals[lang, size]
                for phrase, more in zip(phrases.split(b"\n"), np.frombuffer(times, np.int64).tolist()):
                    total[phrase] += more
        for (lang, size), total in totals.items():
            often = {phrase.decode("utf-8", "surrogatepass"): a for phrase, a in total.items() if a >= least_count}
            yield pd.DataFrame({"lang": lang, "size": size, "phrase": [None, *often], "a": [sum(total.values()), *often.values()]})

    parcels = dictionary.mapInPandas(count, PARCEL)
    return parcels.groupBy("bucket").applyInPandas(add_up, "lang string, size int, phrase string, a long")


def score_cuts(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add l, r and score of the cut at which a phrase's two parts are least tied.

    The score is ``SCALE`` * a * a / (l * r), rounded down, for a phrase that occurs ``a`` times and parts that
    occur ``l`` and ``r`` times. Of equal scores the first cut counts.
    """
    cuts = phrases.select("*", F.posexplode(F.sequence(F.lit(1), F.size(F.split("phrase", " ")) - 1)).alias("_", "cut")).drop("_")
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for part, name in (("left", "l"), ("right", "r")):
        counts = frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
        cuts = join_lookup(stored(cuts, "cuts"), counts, ["lang", part], "inner")
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns({"above": exact["a"] * exact["a"] * F.lit(SCALE), "below": exact["l"] * exact["r"]})
    cuts = cuts.withColumn("score", F.expr("above div below"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def without_fragments(phrases: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase, dropped or not."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = (phrases.where(F.size(words) > 2).select("lang", F.explode(inner).alias("inner"), F.col("a").alias("longer"))
              .groupBy(F.col("lang").alias("of_lang"), "inner").agg(F.max("longer").alias("longer")))
    covered = (F.col("lang") == F.col("of_lang")) & (F.col("phrase") == F.col("inner")) & (100 * F.col("longer") >= COVERED * F.col("a"))
    return phrases.join(longer, covered, "left_anti")


def find_collocations(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of 2 to ``longest`` words with the highest scores.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts do, ``n`` the language's words. Ties
    go by count, then by the phrase's bytes. A-Z count as lower case. Null texts are empty and a null lang is
    ``und``. Other columns are ignored.
    """
    dictionary = stored(chunk_dictionary(docs, longest), "chunks")
    counts = stored(count_phrases(dictionary, [1, 2], least_count), "phrases")
    totals = counts.where("size = 1 AND phrase IS NULL").groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counts.where("phrase IS NOT NULL")
    for size in range(3, longest + 1):
        longer = count_phrases(dictionary, [size], least_count, frequent.where(F.col("size") == size - 1))
        frequent = frequent.unionByName(stored(longer.where("phrase IS NOT NULL"), "phrases"))
    phrases = frequent.where("size > 1").select("lang", "phrase", "a")
    scored = score_cuts(without_fragments(phrases), frequent)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
