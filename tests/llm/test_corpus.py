"""Near copies, leaked items, mixing, sharding and the whole pipeline."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cartwheel.llm import chat, components, decontamination, licenses, mixing, near_duplicates, sharding


def plain_groups(texts: dict[int, str], length: int, percent: int) -> dict[int, int]:
    """The smallest id reachable by links, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        size = min(length, len(words))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()
    label = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if part == high else part for i, part in label.items()}
    return label


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, length, percent):
    """Made-up families of edited copies, around the threshold, with a passage that many texts share."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=50)
    texts = {}
    for family in range(12):
        base = rng.choices(words, k=rng.choice([8, 12, 60, 200])) + (shared if family % 2 else [])
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_similar(frame, length, percent).collect()}
    assert got == plain_groups(texts, length, percent)


def test_groups_of_odd_documents(odd_documents, no_documents):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.group_similar(odd_documents).collect()}
    assert got == {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 2, 4), (None, 1, None), (5, 1, 5)}
    assert near_duplicates.group_similar(no_documents).count() == 0
    assert near_duplicates.keep_one_of_each(odd_documents).count() == odd_documents.count() - 1


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def plain_alignment(item: list[int], words: list[int]) -> int:
    rows = [[0] * (len(words) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(words, 1):
            step = decontamination.MATCH if a == b else decontamination.MISMATCH
            rows[i][j] = max(0, rows[i - 1][j - 1] + step, rows[i - 1][j] + decontamination.GAP, rows[i][j - 1] + decontamination.GAP)
    return max(map(max, rows))


def test_alignment_equals_plain_one():
    rng = np.random.default_rng(3)
    for _ in range(100):
        item, words = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 30))
        assert decontamination.align(item, words)[0] == plain_alignment(item.tolist(), words.tolist())


def test_edited_items_are_found(spark, odd_documents, no_documents):
    """Made-up items: copied, edited, cut in half and only touched on."""
    rng = random.Random(5)
    item = [f"t{i}" for i in range(40)]
    noise = lambda n: rng.choices([f"n{i}" for i in range(300)], k=n)
    edited = [w if i % 9 else "x" for i, w in enumerate(item)]
    docs = {1: noise(80) + item + noise(80), 2: noise(9) + edited, 3: item[:25] + noise(50), 4: noise(60) + item[:6], 5: noise(200)}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, ""), (4, "n1 n2")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(frame, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1)} and got[1, 1] == 1.0
    assert decontamination.find_leaks(odd_documents, items).count() == decontamination.find_leaks(no_documents, items).count() == 0
    assert decontamination.find_leaks(frame, items.where("false")).count() == 0


def test_edited_copies_are_found_beside_full_ones(spark):
    """Made-up copies with every fifth or sixth word replaced, or with many words added, next to full copies."""
    items = {i: [f"i{i}w{k}" for k in range(42)] for i in range(6)}
    docs = []
    for words in items.values():
        docs += [words, words]
        docs += [[w if k % step != shift else f"x{k}" for k, w in enumerate(words)] for step in (5, 6) for shift in range(step)]
        docs.append([part for k, w in enumerate(words) for part in ([w] if k < 5 else ["added", w])])
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, table).collect()}
    assert got == {(i, i // (len(docs) // len(items))) for i in range(len(docs))}


def test_everyday_phrases_are_no_leaks(spark):
    """Made-up questions and harmless texts that share a phrase only; a real copy and an edited one are still found."""
    items = spark.createDataFrame([(i, f"p{i} q{i} is the name of r{i}") for i in range(120)], "item_id long, text string")
    texts = [f"x{i} y{i} is the name of z{i} today" for i in range(120)] + ["so p7 q7 is the name of r7", "p8 q8 was the name of r8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(120, 7), (121, 8)}


def test_leaks_equal_all_pairs(spark):
    """Made-up items and edited copies: the join finds what aligning every document with every item finds."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(900)]
    items = [rng.choices(words, k=rng.choice([5, 20, 45])) for _ in range(15)]
    docs = []
    for _ in range(60):
        copy = [w if rng.random() < 0.8 else rng.choice(words) for w in rng.choice(items)]
        docs.append(rng.choices(words, k=rng.randrange(40)) + copy + rng.choices(words, k=rng.randrange(40)))
    want = {}
    for (d, doc), (i, item) in itertools.product(enumerate(docs), enumerate(items)):
        runs = lambda text: {tuple(text[k:k + 3]) for k in range(len(text) - 2)}
        ids = {w: k for k, w in enumerate(words)}
        best, _ = decontamination.align(np.array([ids[w] for w in item]), np.array([ids[w] for w in doc]))
        if best >= len(item) and runs(item) & runs(doc):
            want[d, i] = best / (2 * len(item))
    tables = (spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(rows)], f"{name} long, text string")
              for rows, name in ((docs, "doc_id"), (items, "item_id")))
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(*tables).collect()}
    assert got == want and len(want) > 30


@pytest.mark.parametrize("given", [(2**53 + 1, None), (None, None)])
def test_ids_stay_whole_beside_null_ones(spark, given):
    """Made-up rows whose ids no double can hold, next to rows without an id."""
    item = " ".join(f"t{i}" for i in range(12))
    docs = spark.createDataFrame([(i, f"{item} {licenses.NOTICES['MPL-2.0'][0]}") for i in given], "doc_id long, text string")
    items = docs.select(docs.doc_id.alias("item_id"), "text")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == set(itertools.product(given, given))
    assert {r.doc_id for r in near_duplicates.group_similar(docs).collect()} == set(given)
    assert {r.doc_id for r in licenses.scan_licenses(docs).collect()} == set(given)
    turns = docs.selectExpr("doc_id as conv_id", "1 as turn", "'user' as role", "text")
    assert {r.conv_id for r in chat.formatted_digests(turns).collect()} == set(given)


def test_no_alignment_exceeds_its_limit():
    rng = np.random.default_rng(4)
    for _ in range(200):
        item, words = rng.integers(0, 9, rng.integers(1, 12)), rng.integers(0, 9, rng.integers(1, 9))
        assert decontamination.align(item, words)[0] <= decontamination.score_limit(item, words)


def test_mixing_hits_its_shares_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "text", "big" if i % 10 else None) for i in range(20_000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, weights))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(5_000, rel=0.1) and counts[None] == pytest.approx(15_000, rel=0.1)
    assert mixed.exceptAll(mixing.mix(docs.repartition(7), mixing.repetition_rates(docs, weights))).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(i if i % 2 else None, "text", "a") for i in range(8_000)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([("a", 0.5)], "source string, rate double")
    counts = {bool(r.known): r["count"] for r in mixing.mix(docs, rates).groupBy(docs.doc_id.isNotNull().alias("known")).count().collect()}
    assert counts[True] == pytest.approx(2_000, rel=0.1) and counts[False] == pytest.approx(2_000, rel=0.1)


def test_mixing_odd_documents(odd_documents, no_documents):
    assert mixing.mix(odd_documents, mixing.repetition_rates(odd_documents)).columns == [*odd_documents.columns, "copy"]
    assert mixing.mix(no_documents, mixing.repetition_rates(no_documents)).count() == 0


def test_cuts_have_the_smallest_maximum():
    rng = np.random.default_rng(1)
    for _ in range(200):
        sizes, shards = rng.integers(0, 20, rng.integers(1, 9)), int(rng.integers(1, 5))
        largest = lambda cuts: max(int(part.sum()) for part in np.split(sizes, cuts))
        best = min(map(largest, itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)))
        cuts = sharding.minimax_cuts(sizes, shards)
        assert cuts == sorted(cuts) and largest(cuts) == best


def test_shards_keep_equal_texts_together(spark, sf001):
    rows = sharding.shard_plan(spark, sf001).toPandas()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean()


def test_pipeline_stages_on_odd_documents(spark, sf001, odd_documents, no_documents):
    for docs in (odd_documents.withColumn("kept", odd_documents.doc_id), no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, sf001)
            result.count()
            assert result.columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == docs.count()


def test_only_leaking_rows_are_dropped(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    docs = spark.createDataFrame([(1, item), (1, "a clean text"), (None, f"before {item}"), (None, "another clean text"), (2, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_leaks(spark, docs, sf001).collect()
    assert {tuple(r) for r in kept} == {(1, "a clean text"), (None, "another clean text"), (2, None)}


def test_documents_stay_in_place_while_leaks_are_dropped(spark, sf001, capsys):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    corpus_pipeline.drop_leaks(spark, docs, sf001).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_windows_keep_only_words_of_items(spark):
    docs = spark.createDataFrame([(1, "some words before red green blue and after")], "doc_id long, text string")
    hashes = decontamination.plain_word_hashes("red green blue")
    seed = decontamination.shingle_hashes(hashes, decontamination.SEED_WORDS)
    seeds, words = (spark.createDataFrame([(int(h),) for h in found.astype(np.int64)], f"{name} long")
                    for name, found in (("seed", seed), ("word", hashes)))
    window = decontamination.scan_documents(docs, seeds, words, reach=2).where("word is null").first()
    assert np.frombuffer(window.words, np.uint64).tolist() == [0, 0, *hashes.tolist(), 0, 0]


def test_pipeline_result(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    ids = [r.doc_id for r in result.select("doc_id").distinct().collect()]
    leaks = decontamination.leaked_items(spark, sf001).select("doc_id").distinct().collect()
    assert ids and not {r.doc_id for r in leaks} & set(ids)
    texts = Counter(r.text for r in result.select("doc_id", "text").distinct().collect())
    assert max(texts.values()) == 1
