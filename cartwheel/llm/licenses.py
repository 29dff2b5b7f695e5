"""Find licence notices inside documents, also inexact ones.

MinHash bands of overlapping word windows retrieve the notices a window may hold; the exact share
of the notice's word pairs that the window contains then decides. The notices are a short list
given by the caller, so every task holds all of them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.frames import map_rows, read_table, shingle_hashes

SHINGLE = 2  # words
CONTAINMENT = 0.8  # least share of a notice's shingles
ROWS = 2  # hashes per band
WINDOW_SIMILARITY = 0.65  # a window as similar as this to a notice ...
RECALL = 0.999  # ... shares a band with it with at least this probability
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - WINDOW_SIMILARITY**ROWS))
TOKEN = re.compile(r"\w+")


def _gnu(name: str, version: str) -> list[str]:
    return [f"This work is licensed under the GNU {name} General Public License, version {version}",
            f"GNU {name} General Public License as published by the Free Software Foundation, either version {version} of the License"]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    area = {"4.0": "International", "3.0": "Unported", "1.0": "Generic", "2.0": "Generic", "2.5": "Generic"}[version]
    return [f"Licensed under CC {code} {version}", f"Licensed under a Creative Commons {name} {version} {area} License"]


def _named(*names: str) -> list[str]:
    return [f"{start} under the {name}" for name in names for start in ("Released", "Licensed")]


CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Short notices and opening sentences of widely used licences.
NOTICES = {
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    **{f"GPL-{version}.0": _gnu("", version) for version in "123"},
    "LGPL-2.0": _gnu("Library", "2"),
    "LGPL-2.1": _gnu("Lesser", "2.1"),
    "LGPL-3.0": _gnu("Lesser", "3"),
    "AGPL-3.0": _gnu("Affero", "3"),
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    **{f"CC-{code}-{version}": _creative_commons(code, name, version)
       for code, name in CREATIVE_COMMONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": [*_named("CC0 1.0 Universal"), "Licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
                "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "ISC": [*_named("ISC License"),
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    **{f"EPL-{version}": [*_named(f"Eclipse Public License {version}"),
                          f"made available under the terms of the Eclipse Public License v{version}",
                          f"made available under the terms of the Eclipse Public License {version}"] for version in ("1.0", "2.0")},
    "Unlicense": [*_named("Unlicense"), "This is free and unencumbered software released into the public domain"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": [*_named("zlib License"),
             "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"],
    "Artistic-2.0": _named("Artistic License 2.0"),
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2", *_named("European Union Public Licence 1.2")],
    "CDDL-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "GFDL-1.3": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                 "Documentation License, Version 1.3"],
}


def _shingles(text: str) -> np.ndarray:
    words = TOKEN.findall(text.lower())
    return shingle_hashes(np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)), SHINGLE)


def _window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` values."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


class NoticeIndex:
    """Notices by the MinHash bands of their shingles, for windows of about their own length."""

    def __init__(self, notices: dict[str, list[str]]):
        self.notices = [(name, _shingles(text)) for name, texts in notices.items() for text in texts]
        self.lengths = sorted({self.window(len(shingles)) for _, shingles in self.notices})
        self.known = np.unique(np.concatenate([shingles for _, shingles in self.notices]))
        self.needed = min(math.ceil(CONTAINMENT * len(np.unique(shingles))) for _, shingles in self.notices)
        self.keys: dict[tuple[int, int], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, shingles) in enumerate(self.notices):
            for band in range(BANDS):
                key = self.mixed([self.permuted(shingles, band, row).min(keepdims=True) for row in range(ROWS)])
                self.keys[self.window(len(shingles)), band][int(key[0])].append(number)

    @staticmethod
    def window(length: int) -> int:
        """Window lengths grow by a quarter, so a window has at most a quarter more shingles than its notice."""
        at = 4
        while at < length:
            at = at * 5 // 4
        return at

    @staticmethod
    def permuted(shingles: np.ndarray, band: int, row: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * (band * ROWS + row) + 1)) & 0xFFFFFFFFFFFFFFFF)
        mixed = (shingles ^ (shingles >> np.uint64(29))) * odd
        return mixed ^ (mixed >> np.uint64(32))

    @staticmethod
    def mixed(minima: list[np.ndarray]) -> np.ndarray:
        key = minima[0]
        for other in minima[1:]:
            key = key * np.uint64(0xD6E8FEB86659FD93) + other
        return key

    def promising(self, shingles: np.ndarray) -> np.ndarray:
        """Positions near enough shingles of notices; no window elsewhere can hold one."""
        likely = np.zeros(1 << 16, bool)
        likely[(self.known & np.uint64(0xFFFF)).astype(np.int64)] = True
        places = np.flatnonzero(likely[(shingles & np.uint64(0xFFFF)).astype(np.uint16)])
        places = places[np.isin(shingles[places], self.known)]
        reach = self.lengths[-1]
        last = places[self.needed - 1:]
        first = places[:len(last)]
        change = np.zeros(len(shingles) + 1, np.int64)
        close = last - first < reach
        np.add.at(change, np.maximum(first[close] - reach, 0), 1)
        np.add.at(change, np.minimum(last[close] + reach, len(shingles)), -1)
        return np.flatnonzero(np.cumsum(change[:-1]))

    def candidates(self, every: np.ndarray) -> Iterator[tuple[int, int]]:
        """(notice, start) of the windows that share a band with a notice; starts may repeat."""
        places = self.promising(every)
        if not places.size:
            return
        shingles = every[places]
        for band in range(BANDS):
            rows = [self.permuted(shingles, band, row) for row in range(ROWS)]
            for length in self.lengths:
                size = min(length, len(shingles))
                keys = self.mixed([_window_minima(row, size) for row in rows])
                known = self.keys[length, band]
                likely = np.zeros(1 << 16, bool)
                likely[[key & 0xFFFF for key in known]] = True
                for start in np.flatnonzero(likely[(keys & np.uint64(0xFFFF)).astype(np.uint16)]):
                    for notice in known.get(int(keys[start]), ()):
                        yield notice, int(places[start])


def _places(index: NoticeIndex, shingles: np.ndarray, found: dict[int, set[int]]) -> Iterator[tuple[str, float, int, int]]:
    """(license, containment, first word, word after the last) of verified notices, the best one for each place.

    Notices of neighbouring licenses may share a few words; they fit one place if half of the shorter one overlaps.
    """
    places = []
    for notice, starts in found.items():
        name, wanted = index.notices[notice]
        length = index.window(len(wanted))
        for start in starts:
            inside = np.flatnonzero(np.isin(shingles[start:start + length], wanted))
            held = len(np.unique(shingles[start + inside]))
            share = held / len(np.unique(wanted))
            if share >= CONTAINMENT:
                places.append((-share, -held, start + int(inside[0]), start + int(inside[-1]) + SHINGLE, name))
    taken: list[tuple[str, int, int]] = []
    for share, _, first, last, name in sorted(set(places)):
        overlaps = ((other, min(last, b) - max(first, a), min(last - first, b - a)) for other, a, b in taken)
        if all(common <= 0 or (other != name and 2 * common < shorter) for other, common, shorter in overlaps):
            taken.append((name, first, last))
            yield name, -share, first, last


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, containment, start, end) for every place in a document that holds a notice.

    Positions are code points of the text, end exclusive. A license is reported once for
    overlapping places. Null, empty and one-word texts hold none; further columns are ignored.
    """
    wanted = notices or NOTICES

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(wanted)
        for batch in batches:
            parts = [_shingles(text or "") for text in batch["text"]]
            edges = np.cumsum([0, *map(len, parts)])
            found: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
            if edges[-1]:
                for notice, start in index.candidates(np.concatenate(parts)):
                    # a window may reach into the next text, which the exact check leaves out
                    row = int(np.searchsorted(edges, start, "right")) - 1
                    found[row][notice].add(start - int(edges[row]))
                    if row + 1 < len(parts) and start + index.lengths[-1] > edges[row + 1]:
                        found[row + 1][notice].add(0)
            rows = []
            for row, by_notice in found.items():
                places = list(_places(index, parts[row], by_notice))
                words = [match.span() for match in TOKEN.finditer(batch["text"].iat[row])] if places else []
                rows += [(batch["doc_id"].iat[row], name, share, words[first][0], words[last - 1][1])
                         for name, share, first, last in places]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "containment", "start", "end"])

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id string, license string, containment double, start long, end long", "doc_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of the notice it holds."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
