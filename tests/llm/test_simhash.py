"""Fingerprints and their groups against plain versions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from cartwheel.llm import simhash
from cartwheel.llm.components import spanning_links


def plain_fingerprint(text: str | None, length: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    size = min(length, len(words))
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] if size else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    label = {i: i for i in prints}
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if part == high else part for i, part in label.items()}
    return label


def edited_texts(seed: int, families: int, copies: int) -> list[str]:
    """Made-up families of texts with a few words changed."""
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(300)]
    texts = []
    for _ in range(families):
        base = rng.choices(words, k=rng.choice([2, 5, 90, 400]))
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy))
    return texts


def test_fingerprints_equal_plain_ones():
    for text in [None, "", " \n", "One", "one Two", "É b\tc d a b c", *edited_texts(1, 8, 2)]:
        for length in (3, 5):
            assert simhash.fingerprint(text, length) & (2**64 - 1) == plain_fingerprint(text, length)


@pytest.mark.parametrize("tile", [simhash.TILE, 2])
def test_groups_equal_all_pairs(spark, monkeypatch, tile):
    """Small tiles split the files by population count; the result stays the same."""
    monkeypatch.setattr(simhash, "TILE", tile)
    texts = dict(enumerate(edited_texts(2, 25, 12)))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in simhash.group_by_fingerprint(frame, 3).collect()}
    want = plain_groups({i: plain_fingerprint(text, 3) for i, text in texts.items()}, 3)
    assert got == want and 25 < len(set(want.values())) < 200


def test_every_near_pair_shares_a_file():
    rng = random.Random(3)
    for radius in (1, 3, 6):
        masks = simhash.block_masks(radius)
        for _ in range(200):
            change = sum(1 << bit for bit in rng.sample(range(64), radius))
            assert any(not change & mask for mask in masks)


def test_every_bit_may_differ(spark):
    """Made-up fingerprints, each linked with neighbours that differ in one, three and four bits at both ends."""
    prints = [(0,), (-2**63,), (0b1110 << 20,), (0b11110 << 40,), (-1,), (-1 ^ 7,)]
    links = simhash.link_fingerprints(spark.createDataFrame(prints, "fingerprint long"), 3).collect()
    assert {frozenset(link) for link in links} == {frozenset({0, -2**63}), frozenset({0, 0b1110 << 20}), frozenset({-1, -8})}


def test_spanning_links_connect_the_same_ids():
    rng = np.random.default_rng(4)
    for density in (0.02, 0.1, 0.9):
        left, right = np.arange(30), np.arange(100, 140)
        linked = rng.random((30, 40)) < density
        parts = []
        for pairs in (zip(*[side.tolist() for side in (left[np.nonzero(linked)[0]], right[np.nonzero(linked)[1]])]),
                      zip(*spanning_links(left, right, linked).tolist())):
            label = {int(i): int(i) for i in (*left, *right)}
            for a, b in pairs:
                low, high = sorted((label[a], label[b]))
                label = {i: low if part == high else part for i, part in label.items()}
            parts.append(label)
        assert parts[0] == parts[1]


def test_odd_documents(odd_documents, no_documents):
    """Texts that are null or blank share fingerprint 0; a null doc_id leaves the others whole."""
    large = 2**53 + 1
    docs = odd_documents.unionByName(odd_documents.sparkSession.createDataFrame(
        [(large, "a text of its own", None, None)], odd_documents.schema))
    rows = simhash.group_by_fingerprint(docs.withColumn("fingerprint", docs.text)).collect()
    assert len(rows) == docs.count()
    groups = {(r.doc_id, r.component_id) for r in rows}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (None, None), (large, large)} <= groups
    assert simhash.group_by_fingerprint(no_documents).count() == 0
