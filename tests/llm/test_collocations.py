"""Phrase counts and scores against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cartwheel.llm import collocations
from cartwheel.llm.frames import HashFilter


def plain_collocations(rows: list[tuple], longest: int, least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * f[q] >= 50 * a for q in inside):
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize("longest", [3, 4])
def test_equals_plain_version(spark, longest):
    """Made-up texts from a small vocabulary, with repeated passages, odd white space and all separators."""
    rng = random.Random(8)
    words = ["The", "of", "É", "Ünd", "new", "york", "city", "a b", *[f"w{i}" for i in range(6)]]
    gaps = [" "] * 30 + ["  ", "\t", ". ", ",", "\n", "\r", "\v", "!", "?", ";", ":"]
    passage = "New York City of light, in the new york city hall "
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(150))) + passage * rng.randrange(3),
             rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("x x x x x x x x x x x x x x", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "text as phrase", "1 as a")
    got = {tuple(r) for r in collocations.find_collocations(docs, longest, top=60).collect()}
    assert got == plain_collocations(rows, longest, 10, 60) and len(got) > 80


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**12 + 7, 10**12 + 9, 3 * 10**12 + 1), (999_999_999_989, 10**14 + 3, 999_999_999_989)]
    for a, left, right in counts:
        frequent = spark.createDataFrame([("en", "p", left), ("en", "q", right)], "lang string, phrase string, a long")
        phrase = spark.createDataFrame([("en", "p q", a)], "lang string, phrase string, a long")
        assert collocations.score_cuts(phrase, frequent).first().score == 10**6 * a * a // (left * right)


def test_odd_documents(odd_documents, no_documents):
    assert [(r.phrase, r.a, r.n) for r in collocations.find_collocations(odd_documents).collect()] == [("word word word", 29_998, 30_007)]
    assert collocations.find_collocations(no_documents).count() == 0


def test_filter_knows_its_hashes(spark):
    hashes = spark.range(5_000).selectExpr("xxhash64(id) as hash")
    known, rest = (spark.range(*part).selectExpr("xxhash64(id) as hash").toPandas()["hash"].to_numpy() for part in ((5_000,), (5_000, 50_000)))
    wanted = HashFilter(hashes)
    assert wanted.tester()(known).all() and wanted.tester()(rest).mean() < 0.1
    assert [wanted.single_tester()(int(h) & (2**64 - 1)) for h in rest[:500]] == wanted.tester()(rest[:500]).astype(int).tolist()
    assert not HashFilter(hashes.where("false")).tester()(known).any()
