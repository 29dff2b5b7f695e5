"""Join documents whose sets of word shingles are similar, and name the groups they form.

Equal sets are one from the start. Each set then looks for partners by its rarest shingles: two sets
as similar as asked must share several of them, so that each set can also ignore a few that other
sets have by chance. Where many sets share rare shingles, the one with most
company becomes the hub of a group, and every member is compared with its hub. What that leaves
open is settled in a token-group matrix: a group's column holds the union of its members' rare
shingles, only groups whose columns meet and whose sizes allow a link are opened, and groups that
are linked already stay closed. All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.joins import join_lookup
from cartwheel.llm.components import connected_components
from cartwheel.llm.frames import HashFilter, map_rows, read_table, shingle_hashes, stored, word_hashes

COUNTERS = 1 << 21  # shingle frequencies are counted in a table of this fixed size
SLICES = 256  # parts of that table that are summed apart
TOGETHER = 256  # tables that are summed in one step
GROUP_SHINGLES = 500_000  # a group is split so that its parts hold about this many
SPARE = 25  # one more rare shingle is taken for each so many of a set, and one common one ignored in turn
COLUMNS = 4_096  # shingles compared at once when groups are opened


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    return np.unique(shingle_hashes(word_hashes(text), length))


def shingle_frequencies(docs: DataFrame, length: int) -> np.ndarray:
    """In how many documents the shingles of each counter occur; counters are chosen by the hash's top bits.

    All documents count. The table only sets the order in which shingles are tried, so shared counters
    cost time but no result.
    """
    shift = np.uint64(64 - COUNTERS.bit_length() + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(totals, (shingle_set(text, length) >> shift).astype(np.int64), 1)
        used = [(number, part.tobytes()) for number, part in enumerate(np.split(totals, SLICES)) if part.any()]
        yield pd.DataFrame(used, columns=["slice", "counts"])

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS // SLICES, np.uint32)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(counts, np.uint32)
        yield pd.DataFrame({"slice": [key[0]], "counts": [total.tobytes()]})

    # one table for each task: first those of neighbouring tasks are summed, so that no sum reads very many
    schema = "slice int, counts binary"
    group = F.floor(F.spark_partition_id() / TOGETHER)
    sums = docs.select("text").mapInPandas(count, schema).withColumn("group", group).groupBy("slice", "group").applyInPandas(add, schema)
    sums = sums.groupBy("slice").applyInPandas(add, schema).collect()
    table = np.zeros(COUNTERS, np.uint32)
    for slice_, counts in sums:
        size = COUNTERS // SLICES
        table[slice_ * size:(slice_ + 1) * size] = np.frombuffer(counts, np.uint32)
    return table


def describe_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, row_id, set_id, n_shingles, rare): each document's set and its rarest shingles.

    They are so many that a similar set shares more than ``size // SPARE`` of them, for the smaller set's size.
    """
    shift = np.uint64(64 - COUNTERS.bit_length() + 1)
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, length))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, length)
                size = len(shingles)
                order = np.argsort(shared.value[(shingles >> shift).astype(np.int64)], kind="stable")
                rare = shingles[order[:size + percent * -size // 100 + 1 + size // SPARE]] if size else shingles
                # the id mixes all shingles of the set
                mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                set_id = np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(29))) if size else np.uint64(0)
                rows.append((int(set_id.astype(np.int64)), size, rare.astype(np.int64)))
            yield pd.concat([batch[["doc_id", "row_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["set_id", "n_shingles", "rare"])], axis=1)

    return map_rows(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_id"), "text"), describe,
                    "doc_id string, row_id long, set_id long, n_shingles long, rare array<long>", "doc_id")


def _similar(common: np.ndarray, sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + others - common)


def compare_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """(a, b, similarity, linked) of pairs with both sets' shingles."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                    for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True)]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], np.int64)
            a, b = (np.array([len(pair[i]) for pair in sets], np.int64) for i in (0, 1))
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "similarity": common / np.maximum(a + b - common, 1),
                                "linked": _similar(common, a, b, percent)})

    return pairs.mapInPandas(compare, "a long, b long, similarity double, linked boolean")


def _common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sets, by products of their membership matrices."""
    _, known = np.unique(np.concatenate(left + right), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    split = sum(map(len, left))
    both = np.intersect1d(known[:split], known[split:])  # others can't be common
    place = np.full(known.max(initial=0) + 1, -1)
    place[both] = np.arange(len(both))
    column = place[known]
    total = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    starts = np.searchsorted(column[order], np.arange(0, len(both) + COLUMNS, COLUMNS))
    for part, (start, end) in enumerate(zip(starts, starts[1:])):
        members = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        chosen = order[start:end]
        members[rows[chosen], column[chosen] - part * COLUMNS] = 1
        total += members[:len(left)] @ members[len(left):].T
    return total.astype(np.int64)


def open_groups(pairs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the members of two groups, one for each member of the first and of the second."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["members_a"], batch["members_b"], strict=True):
                a, b = ([np.frombuffer(m["shingles"], np.uint64) for m in side] for side in (left, right))
                ids_a, ids_b = (np.array([m["set_id"] for m in side], np.int64) for side in (left, right))
                sizes_a, sizes_b = (np.array([len(s) for s in side], np.int64) for side in (a, b))
                linked = _similar(_common_counts(a, b), sizes_a[:, None], sizes_b[None, :], percent)
                linked &= ids_a[:, None] != ids_b[None, :]
                yield from _spanning_links(linked, ids_a, ids_b)

    return pairs.mapInPandas(compare, "a long, b long")


def _spanning_links(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> Iterator[pd.DataFrame]:
    """Few of the links, that connect the same members: a breadth-first forest."""
    open_a, open_b = np.ones(len(ids_a), bool), np.ones(len(ids_b), bool)
    rows = []
    while (starts := np.flatnonzero(open_a & linked.any(axis=1))).size:
        front, from_a = [int(starts[0])], True
        open_a[starts[0]] = False
        while front:
            following = []
            for node in front:
                row, free = (linked[node], open_b) if from_a else (linked[:, node], open_a)
                reached = np.flatnonzero(row & free)
                free[reached] = False
                rows += [(ids_a[node], ids_b[other]) if from_a else (ids_a[other], ids_b[node]) for other in reached]
                following += reached.tolist()
            front, from_a = following, not from_a
    yield pd.DataFrame(rows, columns=["a", "b"], dtype=np.int64)


def _shingles_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(set_id, shingles) of the wanted sets (set_id, row_id), from their texts."""
    known = HashFilter(wanted.select("row_id"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likely = known.tester()
        for batch in batches:
            some = batch[likely(batch["row_id"].to_numpy())]
            yield pd.DataFrame({"row_id": some["row_id"], "shingles": [shingle_set(t, length).tobytes() for t in some["text"]]})

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "text")
    return rows.mapInPandas(build, "row_id long, shingles binary").join(wanted, "row_id").dropDuplicates(["row_id"]).select("set_id", "shingles")


def similar_sets(docs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between different sets that connect all sets similar enough, directly or through others."""
    one = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("row_id").alias("row_id"), F.first("n_shingles").alias("size"), F.first("rare").alias("rare"))
    rows = one.select("set_id", "size", F.explode("rare").alias("shingle"))
    company = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    # of the shingles that two similar sets share, neither ignores the rarest
    ignored = F.floor(F.ceil(F.col("size") * percent / 100) / SPARE)
    commonest = Window.partitionBy("set_id").orderBy(F.desc("company"), F.desc("shingle"))
    rows = rows.join(company, "shingle").withColumn("place", F.row_number().over(commonest)).where(F.col("place") > ignored)
    rows = stored(rows.select("set_id", "size", "shingle", "company"), "shared_shingles")

    # the hub of a shingle: the set whose rare shingles have most company for its size
    rank = rows.groupBy("set_id").agg((F.sum(F.log2("company")) / F.first("size")).alias("rank"))
    hubs = rows.join(rank, "set_id").groupBy("shingle").agg(F.max(F.struct("rank", "set_id", "size")).alias("hub"))
    near = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
    pairs = rows.join(hubs, "shingle").where((F.col("set_id") != F.col("hub.set_id")) & near).select(
        F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct()

    wanted = stored(one.select("set_id", "row_id").join(rows.select("set_id").distinct(), "set_id"), "wanted")
    shingles = stored(_shingles_of(docs, wanted, length), "shingles")
    side = lambda end: shingles.select(F.col("set_id").alias(end), F.col("shingles").alias(f"shingles_{end}"))
    compared = stored(compare_pairs(pairs.join(side("a"), "a").join(side("b"), "b"), percent), "compared")
    links = compared.where("linked").select("a", "b")
    parts = stored(connected_components(links), "parts")

    # groups: sets with a common nearest hub that are linked already, or are all unlinked so far
    nearest = compared.groupBy("a").agg(F.max(F.struct("similarity", "b"))["b"].alias("hub")).withColumnRenamed("a", "set_id")
    member = (rows.select("set_id", "size").distinct().join(nearest, "set_id", "left")
              .join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("hub", F.coalesce("hub", "set_id")))
    load = member.groupBy("hub", "component").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).alias("splits")).select(
        F.col("hub").alias("of_hub"), F.col("component").alias("of_component"), "splits")
    member = stored(member.join(load, (F.col("hub") == F.col("of_hub")) & F.col("component").eqNullSafe(F.col("of_component")))
                    .select("set_id", "component", F.xxhash64(
                        "hub", "component", F.pmod(F.xxhash64("set_id"), F.col("splits"))).alias("group")), "members")

    # the matrix: which groups have a rare shingle, where it joins sets that are still apart
    matrix = rows.where("company > 2").join(member, "set_id").groupBy("shingle", "group").agg(
        F.first("component").alias("component"), F.min("size").alias("least"), F.max("size").alias("most"), F.count(F.lit(1)).alias("sets"))
    a, b = (matrix.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in ("group", "component", "least", "most", "sets")]) for end in "ab")
    apart = F.coalesce(F.col("component_a") != F.col("component_b"), F.lit(True))
    fits = (F.col("most_a") * 100 >= F.col("least_b") * percent) & (F.col("most_b") * 100 >= F.col("least_a") * percent)
    order = (F.col("group_a") < F.col("group_b")) | ((F.col("group_a") == F.col("group_b")) & (F.col("sets_a") > 1))
    chosen = stored(a.join(b, "shingle").where(order & apart & fits).select("group_a", "group_b").distinct(), "open_groups")

    needed = chosen.select(F.explode(F.array("group_a", "group_b")).alias("group")).distinct()
    groups = stored(member.join(needed, "group").join(shingles, "set_id").groupBy("group").agg(
        F.collect_list(F.struct("set_id", "shingles")).alias("members")), "groups")
    side = lambda end: groups.select(F.col("group").alias(f"group_{end}"), F.col("members").alias(f"members_{end}"))
    opened = open_groups(chosen.join(side("a"), "group_a").join(side("b"), "group_b").select("members_a", "members_b"), percent)
    return links.unionByName(opened)


def label_parts(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, row_id, n_shingles, part): documents that links connect have an equal part; it is null for blank texts.

    row_id is a hash of doc_id and text.
    """
    sets = stored(describe_sets(docs, length, percent), "sets")
    parts = stored(connected_components(similar_sets(docs, sets, length, percent)), "parts")
    part = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id"))
    return sets.join(parts, sets["set_id"] == parts["node"], "left").select("doc_id", "row_id", "n_shingles", part.alias("part"))


def group_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``length``-word shingles is at least
    ``percent``; component_id is the smallest doc_id that links lead to, the document's own included.
    Texts with fewer words are one shingle; null and blank texts have none and are linked with nothing. Rows
    with an equal doc_id but different texts are judged apart.
    """
    labelled = stored(label_parts(docs, length, percent), "labelled")
    smallest = labelled.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(labelled, smallest, ["part"]).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group of linked ones, the row with the smallest doc_id stays.

    Blank texts all stay. All columns stay as they are.
    """
    labelled = label_parts(docs, length, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    chosen = labelled.where("part is not null").groupBy("part").agg(first.alias("row_id")).select("row_id")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_id"))
    blank = F.coalesce(F.col("row.text"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    kept = rows.where(~blank).join(chosen, "row_id", "left_semi").dropDuplicates(["row_id"])
    return kept.unionByName(rows.where(blank)).select("row.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return group_similar(read_table(spark, data_dir, "documents"), length=3, percent=90)
