"""Licence notices in texts, by a trained classifier of paragraphs and a look at the notices themselves.

A softmax regression over word n-grams names a paragraph's licence family, or none.
It is trained on the families' usual notices, cut and thinned in many ways, and on
other talk of licences. A family is accepted only above a probability that keeps
such other talk out, measured on held-back examples, and if the paragraph shares
enough word pairs with one of the family's notices.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cobuy.llm.words import map_text_slices, texts_of

#: Usual notices of each licence family, shortened where they run long.
NOTICES = {
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT license. See the LICENSE file for details.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software."],
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."],
    "bsd": [
        "Released under the 3-Clause BSD License.", "Released under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc": [
        "Released under the ISC License.", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0.", "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "cc0": [
        "Licensed under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0", "This work is dedicated under the CC0 1.0 Universal Public Domain Dedication."],
    "public-domain": [
        "This work is in the public domain.", "Released into the public domain.", "This is free and unencumbered software released into the public domain."],
    "cc-by": [
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "proprietary": [
        "All rights reserved.", "Copyright 2020 the authors. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission of the copyright holder.",
        "This software is proprietary and confidential. Unauthorized copying of this file is strictly prohibited."],
}
#: Talk of licences, permission and rights that is no licence notice.
OTHER = [
    "You need a valid driving licence to rent a car in this country.", "The council revoked the restaurant's liquor license last week.",
    "Ask your manager for permission before you leave early.", "He was granted permission to land after the storm had passed.",
    "The licence fee pays for public broadcasting.", "Hunting without a license is punished with a fine.",
    "The dealer gives a two year warranty on all parts.", "Copyright law has changed several times in the last century.",
    "The artist fought for the rights to her early songs.", "Their license plates were covered in mud.", "A licensed electrician must do the work.",
    "The new version of the software is free for students.", "The general public is invited to the opening of the library.",
    "They redistribute food from shops to people in need.", "All seats are reserved for members.", "See the file for details on the terms.",
    "This article is not licensed under the MIT License.", "The data are not licensed under CC BY 4.0.", "The program is not released under the GNU General Public License.",
    "It was never released under the Apache License.", "The library is open to the public on Sundays.", "The figures are not in the public domain."]
HINT = r"(?i)(licen[cs]|copyright|all\W+rights|redistribut|permission|proprietary|public\W+domain)"
WORD = re.compile(r"[^\W_]+(?:[.][^\W_]+)*")
WINDOW = 100


class LicenceModel(NamedTuple):
    families: list[str]
    features: dict[str, int]
    weights: np.ndarray  # features and a constant, by family; the last column is for none of them
    least: float  # accepted probability


def _pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])} or set(words)


def _row(words: list[str], features: dict[str, int]) -> np.ndarray:
    """Indicators of the words and word pairs, scaled to one length, and a constant."""
    row = np.zeros(len(features) + 1)
    row[[features[f] for f in {*words, *_pairs(words)} if f in features]] = 1
    return np.append(row[:-1] / max(np.sqrt(row.sum()), 1), 1)


def _examples(rng: np.random.Generator, texts: list[str], copies: int) -> list[list[str]]:
    """Each text whole, and copies that lost words at random or keep one stretch amid foreign words."""
    out = []
    for text in texts:
        words = WORD.findall(text.lower())
        out.append(words)
        for _ in range(copies):
            kept = [w for w in words if rng.random() > 0.1]
            start = rng.integers(0, max(len(kept) // 2, 1)) if len(kept) > 12 else 0
            foreign = [f"x{n}" for n in rng.integers(0, 50, rng.integers(0, 8))]
            out.append([*foreign[::2], *kept[start:start + max(12, len(kept) // 2)], *foreign[1::2]])
    return out


@lru_cache(maxsize=1)
def train_licences(copies: int = 12, passes: int = 200, leaked: float = 0.01) -> LicenceModel:
    """Fit the classifier; at most ``leaked`` of the held-back other talk may pass as a licence."""
    rng, families = np.random.default_rng(3), list(NOTICES)
    words, marks = [], []
    for mark, texts in enumerate([*NOTICES.values(), OTHER]):
        found = _examples(rng, texts, copies)
        words += found
        marks += [mark] * len(found)
    for _ in range(150):  # words of licences in no order say nothing
        mixed = [w for i in rng.integers(0, len(words), 4) for w in words[i]]
        words.append(list(rng.permutation(mixed)[:rng.integers(3, 25)]))
        marks.append(len(families))
    seen = Counter(f for w in words for f in {*w, *_pairs(w)})
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3))}
    x, y = np.stack([_row(w, features) for w in words]), np.eye(len(families) + 1)[marks]
    held = np.arange(len(x)) % 5 == 0
    weights, speed = np.zeros((x.shape[1], y.shape[1])), 0.0
    chances = lambda rows: (lambda e: e / e.sum(axis=1, keepdims=True))(np.exp(rows @ weights - (rows @ weights).max(axis=1, keepdims=True)))
    for _ in range(passes):
        speed = 0.9 * speed + 3 * x[~held].T @ (y[~held] - chances(x[~held])) / (~held).sum() - 3e-4 * weights
        weights = weights + speed
    other = chances(x[held & (y[:, -1] > 0)])[:, :-1].max(axis=1)
    return LicenceModel(families, features, weights, float(np.quantile(other, 1 - leaked)))


@lru_cache(maxsize=1)
def _notice_pairs() -> dict[str, list[set[str]]]:
    return {family: [_pairs(WORD.findall(t.lower())) for t in texts] for family, texts in NOTICES.items()}


def _judge(words: list[str], model: LicenceModel, similarity: float) -> tuple[str, float, float] | None:
    sums = _row(words, model.features) @ model.weights
    chances = np.exp(sums - sums.max())
    chances /= chances.sum()
    best = int(chances.argmax())
    if best == len(model.families) or chances[best] < model.least:
        return None
    pairs = _pairs(words)
    shared = [max(len(pairs & own) / min(len(pairs), len(own)) for own in notices) for notices in _notice_pairs().values()]
    # the notices must agree: none of another family may be nearer
    confirmed = shared[best] >= similarity and shared[best] == max(shared)
    return (model.families[best], float(chances[best]), shared[best]) if confirmed else None


def _trimmed(part: list[re.Match], family: str) -> list[re.Match]:
    """The words from the first to the last pair that the family's notices have too."""
    known = set().union(*_notice_pairs()[family])
    shared = [i for i, (a, b) in enumerate(zip(part, part[1:])) if f"{a[0]} {b[0]}".lower() in known]
    return part[shared[0]:shared[-1] + 2] if shared else part


def _find_in(passage: str, start: int, model: LicenceModel, similarity: float, trim: bool = False) -> list[dict]:
    """The notices in a passage that begins at ``start``; with ``trim``, without the words around them."""
    found, places = [], list(WORD.finditer(passage))
    for first in range(0, max(len(places) - WINDOW // 2, 1), WINDOW // 2):
        part = places[first:first + WINDOW]
        judged = part and _judge([m[0].lower() for m in part], model, similarity)
        if judged:
            part = _trimmed(part, judged[0]) if trim else part
            if not (found and found[-1]["end"] > start + part[0].start() and found[-1]["family"] == judged[0]):
                found.append(dict(zip(["family", "start", "end", "probability", "similarity"],
                                      [judged[0], start + part[0].start(), start + part[-1].end(), *judged[1:]])))
    return found


def find_licences(text: str, model: LicenceModel, similarity: float = 0.6) -> list[dict]:
    """Family, place, probability and similarity of each licence notice in ``text``.

    Each line is judged alone, and then each paragraph of several lines as a whole, for
    notices that are wrapped. Long ones are judged in overlapping windows of words.
    """
    found, paragraphs, start, joined = [], [], 0, False
    for line in text.split("\n"):
        end = start + len(line)
        if re.search(HINT, line):
            for notice in _find_in(line, start, model, similarity):
                last = found[-1] if found else None
                gap = text[last["end"]:notice["start"]] if last and last["family"] == notice["family"] else "."
                if len(gap) < 20 and not re.search(r"[.!?]|\n\s*\n", gap):
                    last["end"] = notice["end"]  # one sentence over two lines
                else:
                    found.append(notice)
        if line.strip():
            paragraphs.append((paragraphs.pop()[0] if joined else start, end))
        joined, start = bool(line.strip()), end + 1
    # of the line finds that start before a place, the furthest end
    starts, reach = [f["start"] for f in found], list(accumulate((f["end"] for f in found), max))
    covered = lambda w: (before := bisect_left(starts, w["end"])) > 0 and reach[before - 1] > w["start"]
    for start, end in paragraphs:
        if "\n" in (paragraph := text[start:end]) and re.search(HINT, paragraph):
            found += [w for w in _find_in(paragraph, start, model, similarity, trim=True) if not covered(w)]
    return sorted(found, key=lambda f: f["start"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id and ``licences``, an array of (family, start, end, probability, similarity), of every row of ``docs``.

    ``start`` and ``end`` count code points. Null and empty texts, and texts
    without a notice, have an empty array.
    """
    model = train_licences()
    kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64()), ("similarity", pa.float64())]))

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(part)
        hints = pc.match_substring_regex(texts, HINT).to_pylist()
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([find_licences(texts[i].as_py(), model) if h else [] for i, h in enumerate(hints)], kind)], ["doc_id", "licences"])

    return map_text_slices(docs.select("doc_id", "text"), make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                           "licences array<struct<family:string,start:bigint,end:bigint,probability:double,similarity:double>>")
