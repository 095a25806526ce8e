"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Every sentence, line and paragraph is compared with licence templates after
both are reduced to lower-case words.  The templates are short notices, the usual
file headers, and the licence texts by paragraph and by sentence.  The Dice
coefficient is twice the shared bigrams over all bigrams of both, so a template can
only reach the threshold if its size is close enough; others are never compared.

Licences share paragraphs.  Such a one counts for the licence that the same text
also shows by words of its own, and otherwise for the first licence that has it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How licences are named in notices, by SPDX identifier.  Of licences that share a paragraph the more general comes first.
LICENCE_NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "Unlicense": "the Unlicense",
}

#: Sentences in which a notice names its licence.
NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "This file is licensed under {}.",
    "This software is released under {}.",
    "This program is distributed under the terms of {}.",
)

#: The names that Creative Commons licences have in full.
FULL_NAMES = {
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    "CC-BY-NC-ND-4.0": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    "CC0-1.0": "Creative Commons Zero v1.0 Universal",
}

#: File headers that the licence texts themselves don't hold.
HEADERS = (
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)",
    ),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 "
        "which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ),
    *(
        (
            licence,
            f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU Lesser "
            f"General Public License as published by the Free Software Foundation{mark2} either version {version} of the License, "
            "or (at your option) any later version.",
        )
        for licence, mark, mark2, version in (("LGPL-2.1", ";", ";", "2.1"), ("LGPL-3.0", ":", ",", "3"))
        for work in ("program", "library")
    ),
    *(
        (
            licence,
            f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more "
            "details.",
        )
        for licence in ("LGPL-2.1", "LGPL-3.0")
        for work in ("program", "library")
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
)

#: Opening paragraphs of licences that are usually quoted in full.
OPENINGS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
}

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?:])\s+")
_PARAGRAPH_END = re.compile(r"\n(?:[^\w\n]*\n)+")  # lines without words, as between the paragraphs of a comment
_TEXTS = Path(__file__).with_name("licence_texts")  # for comparison only: some are not the full legal text
_LEAST_WORDS = 8  # shorter sentences of a licence text, such as headings, stand in other texts too


def bigrams(text: str) -> Counter:
    """The word pairs of a text with their counts."""
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


@dataclass(frozen=True)
class LicenceMatch:
    licences: tuple[str, ...]  # all that have the template
    dice: float
    template: str


class LicenceTemplates:
    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        owners: dict[tuple[str, ...], dict[str, None]] = {}
        for licence, text in templates:
            owners.setdefault(tuple(_WORD.findall(text.lower())), {})[licence] = None
        self.templates = sorted((len(words) - 1, tuple(who), words) for words, who in owners.items() if len(words) > 1)
        self.sizes = [size for size, _, _ in self.templates]
        self.having: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for k, (_, _, words) in enumerate(self.templates):
            for pair, count in Counter(zip(words, words[1:])).items():
                self.having[pair].append((k, count))
        self.having.default_factory = None
        self.threshold = threshold

    def best(self, unit: str) -> LicenceMatch | None:
        """The nearest template within the threshold; of equal ones the first by size and name."""
        words = _WORD.findall(unit.lower())
        size = len(words) - 1
        reach = self.threshold / (2 - self.threshold)
        low, high = bisect_left(self.sizes, reach * size), bisect_right(self.sizes, size / reach)
        if size < 1 or low >= high:
            return None
        known = [pair for pair in zip(words, words[1:]) if pair in self.having]
        if 2 * len(known) < self.threshold * (size + self.sizes[low]):
            return None
        shared: dict[int, int] = defaultdict(int)
        for pair, mine in Counter(known).items():
            for k, count in self.having[pair]:
                shared[k] += min(mine, count)
        dice, k = max(((2 * n / (size + self.sizes[k]), -k) for k, n in shared.items()), default=(0, 0))
        return LicenceMatch(self.templates[-k][1], dice, " ".join(self.templates[-k][2])) if dice >= self.threshold else None

    def scan(self, text: str | None) -> list[dict]:
        """Each licence found in a text with its best score and the number of paragraphs, lines and sentences that fit."""
        matches = []
        for paragraph in _PARAGRAPH_END.split(text or ""):
            lines = paragraph.split("\n")
            wrapped = [paragraph, *(s for s in _SENTENCE_END.split(paragraph) if "\n" in s)] if len(lines) > 1 else []
            templates = []
            for unit in dict.fromkeys(wrapped):
                if match := self.best(unit):
                    inner = [self.best(line) for line in unit.split("\n")]
                    if not any(m and m.licences == match.licences and m.dice >= match.dice for m in inner):
                        matches.append(match)
                        templates.append(match.template)
            for line in lines:
                sentences = _SENTENCE_END.split(line)
                for unit in [line, *sentences] if len(sentences) > 1 else [line]:
                    if match := self.best(unit):
                        words = " ".join(_WORD.findall(unit.lower()))
                        if not any(words in t for t in templates):  # else a piece of a wrapped notice that is counted already
                            matches.append(match)
        certain = {m.licences[0] for m in matches if len(m.licences) == 1}
        found: dict[str, list[float]] = {}
        for m in matches:
            for licence in [x for x in m.licences if x in certain] or m.licences[:1]:
                found.setdefault(licence, []).append(m.dice)
        return [{"licence": k, "dice": max(v), "places": len(v)} for k, v in sorted(found.items())]


def text_templates(text: str) -> list[str]:
    """The paragraphs of a licence text or header and their sentences."""
    paragraphs = _PARAGRAPH_END.split(text)
    units = dict.fromkeys(u for p in paragraphs for u in (p, *_SENTENCE_END.split(p)))
    return [u for u in units if len(_WORD.findall(u)) >= _LEAST_WORDS]


def standard_templates() -> list[tuple[str, str]]:
    """Every licence's notices, identifier lines, file headers and text."""
    templates = []
    for licence, name in LICENCE_NAMES.items():
        names = [name]
        if full := FULL_NAMES.get(licence):
            names += [f"{article} {full}{end}" for article in ("a", "the") for end in (" License", " Public License")]
        templates += [(licence, notice.format(n)) for n in names for notice in NOTICES]
        templates += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
        templates += [(licence, unit) for unit in text_templates((_TEXTS / f"{licence}.txt").read_text("utf-8"))]
    templates += [(licence, unit) for licence, header in HEADERS for unit in (header, *text_templates(header))]
    return templates + list(OPENINGS.items())


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.85) -> DataFrame:
    """``docs`` with ``licences``: an array of (licence, dice, places), empty for texts without any and for NULL.

    ``templates`` is a list of (licence, text) that every task holds whole.  A
    column of ``docs`` named ``licences`` is replaced.
    """
    chosen = standard_templates() if templates is None else templates
    ready: list[LicenceTemplates] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(LicenceTemplates(chosen, threshold))
        match = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("places", pa.int32())])
        return pa.array([ready[0].scan(t.as_py()) for t in texts], pa.list_(match))

    # Marked non-deterministic so that Spark doesn't scan every text again to filter out empty results.
    of = F.arrow_udf(scan, "array<struct<licence:string,dice:double,places:int>>").asNondeterministic()
    kept = docs.drop("licences")
    return kept.select(*kept.columns, of(F.col("text")).alias("licences"))


def licensed_documents(docs: DataFrame) -> DataFrame:
    """One row per document and licence found in it: doc_id, licence, dice (of the best place) and places."""
    return scan_licences(docs.select("doc_id", "text")).select("doc_id", F.inline("licences"))
