"""Quality rules, personal data, addresses, licences and leaks against plain Python."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from worktime.llm import decontamination, licences, personal_data, quality, url_filter

# Texts made up for these tests; the addresses, numbers and names in them belong to nobody.
TEXTS = [
    None,
    "",
    " \n\t",
    "a b c d e f g h i j k l",
    "one two three four five six one two three four five six seven eight nine ten eleven twelve",
    "Home | News | Sport | Weather | Shop\n" * 3 + "A short line.",
    "A long and honest sentence that says something about the world and its people.\n" * 2 + "$$$ buy!! now!! cheap!!",
    "write to jo.doe@mail.example.org_x@c.de or 10.0.0.255, not 10.0.0.256; +49 30 1234567-",
    "card 4111 1111 1111 1111, no card 4111 1111 1111 1112, 1.2.3.4.5.6.7.8",
    "tel (030) 123-4567 or jo (at) gmail (dot) com",
    "\U0001d4b3 é a@b.cd " + "x" * 5000 + " " + "7" * 3000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i if i != 3 else None, t, "own") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def quality_of(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_statistics(texts):
    got = Counter(tuple(r)[:7] for r in quality.quality_report(texts).collect())
    expected = Counter((r["doc_id"], *quality_of(r["text"])) for r in texts.collect())
    assert got == expected


def test_failing_lines_go_and_other_columns_stay(spark):
    good = "This is a plain sentence with more than ten words in it, as people write them."
    docs = spark.createDataFrame([(1, good + "\nHome | News | Shop", "own"), (2, "Home | News | Shop\n" * 9, "own")], "doc_id long, text string, kept string")
    assert quality.clean_documents(docs).collect() == [(1, good, "own")]
    assert quality.clean_documents(docs.limit(0)).columns == docs.columns


#: Made up for this test: lines that readers want, and lines that are spam or page furniture.
GOOD_LINES = [
    "This is **very** important", "if x == 1:", "def __init__(self):", "Really??", "| name | size | kind |", "|---|---|---|",
    "cat log | grep ERROR | wc -l", "if a > b and b > c:", "    return x || y && z;", "## Heading ##", "50% off, not 100%%%", "",
    "It costs $5 & more!!", "#include <stdio.h>", "a ** b ** c", "  | otherwise = 0", "Why?! Because!!",
]
BAD_LINES = [
    "Home | News | Sport", "home | news | sport | weather | shop", "Inicio » Noticias » Deportes", "Buy### cheap$$$ now%%% and&&& here***", "NOW!! BUY!! IT!! HERE!!",
    "All rights reserved.", "Tous droits réservés", "© 2024. Alle Rechte vorbehalten.", "Política de privacidad",
]


def line_fails(line):
    """The line rules in plain Python; every word is looked at on its own."""
    words = line.split()
    n = max(len(words), 1)

    def is_odd(word):
        body = word.rstrip("!?")
        triple = len(word) > 3 and word[-1] in "#*$%&<>=~^|" and word[-3:] == word[-1] * 3 and (word[-4].isalnum() or word[-4] in ".,")
        return triple or (len(word) - len(body) >= 2 and body != "" and (body[-1].isalnum() or body[-1] in ".,"))

    marks, bars = sum(map(is_odd, words)), sum(w in {"|", "»", "›", "•", "·", ">"} for w in words)
    titled = bool(words) and (words[0][0].isupper() or words[0][0].isdigit())
    furniture = n <= 25 and any(phrase in line.lower() for phrase in quality.BOILERPLATE)
    bare = bars >= max(4, 0.35 * n) and not line.lstrip().startswith("|")
    return marks >= max(3, 0.1 * n) or (bars >= max(2, 0.15 * n) and titled) or bare or furniture


def test_only_spam_and_furniture_lines_fail(spark):
    lines = GOOD_LINES + BAD_LINES
    pick = random.Random(3)
    parts = ["word", "Word", "odd###", "NO!!", "|", "»", "x.", "***", "privacy policy", "a?!?"]
    lines += [" ".join(pick.choices(parts[: pick.randint(2, 10)], k=pick.randint(1, 40))) for _ in range(400)]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.line: r.fails for r in frame.select("line", quality._line_fails(frame.line, quality.QualityRules()).alias("fails")).collect()}
    assert got == {x: line_fails(x) for x in lines}
    assert [x for x in GOOD_LINES if got[x]] == [] and [x for x in BAD_LINES if not got[x]] == []


def test_documents_that_lose_half_their_text_go(spark, texts):
    rows = [(i, "\n".join(random.Random(i).choices(GOOD_LINES + BAD_LINES, k=12))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(texts.select("doc_id", "text"))

    def kept(text):
        left = "\n".join(x for x in (text or "").split("\n") if not line_fails(x))
        return not quality_of(text)[-1] and len(text) - len(left) <= 0.5 * len(text)

    got = Counter((r.doc_id, r.kept) for r in quality.quality_report(docs).collect())
    assert got == Counter((r.doc_id, kept(r.text)) for r in docs.collect())
    assert len({k for _, k in got}) == 2


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def good(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if good(kind, m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_personal_data(texts):
    got = {(r["doc_id"], r["base_sha256"]) for r in personal_data.personal_data_report(texts).collect()}
    assert got == {(r["doc_id"], hashlib.sha256(base_spans(r["text"]).encode()).hexdigest()) for r in texts.collect()}
    assert personal_data.personal_data_report(texts.limit(0)).count() == 0


def test_personal_data_of_texts_with_thousands_of_matches(spark):
    # Addresses made up for this test.
    many = "\n".join(f"10.{i % 250}.{i // 250 % 250}.{i % 7} tel 030 {1000000 + i} x{i}@mail.example.org" for i in range(20_000))
    docs = spark.createDataFrame([(1, many, "own", "x")], "doc_id long, text string, email string, base string")
    row = personal_data.personal_spans(docs).select("*", personal_data.span_text(F.col("base")).alias("found")).first()
    assert (row.email, row.n_ip, row.n_email) == ("own", 20_000, 20_000)
    assert row.found == base_spans(many)


def test_running_totals_at_every_length(spark):
    sizes = [0, 1, 63, 64, 65, 128, 4096, 4097, 9000]
    frame = spark.createDataFrame([([i % 5 for i in range(n)],) for n in sizes], "x array<int>")
    for row in frame.select("x", personal_data.running_totals(frame.x).alias("sums")).collect():
        assert row.sums == list(accumulate(row.x))


def test_agreeing_labelers_are_believed():
    belief = personal_data.estimate_labels([((1, 1, 1), 50), ((-1, -1, 0), 500), ((1, 0, 1), 20)])
    assert belief[0] > 0.9 and belief[2] > 0.8 and belief[1] < 0.1


@pytest.mark.parametrize(
    "url,expected",
    [
        (None, ("", "", None, "allow")),
        ("no address", ("", "", None, "allow")),
        ("http://A.COM?x=/en/", ("a.com", "", None, "allow")),
        ("http://shop.example.com/en/1", ("shop.example.com", "/en/1", "example.com/en/", "block")),
        ("http://www.example.com/en/1", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("http://casino.example.org/", ("casino.example.org", "/", None, "block")),
        ("http://free.example.org/", ("free.example.org", "/", None, "allow")),
        ("http://free.example.org/bets#sex", ("free.example.org", "/bets", None, "block")),
        ("http://freedom.example.org/alphabets?free", ("freedom.example.org", "/alphabets", None, "allow")),
        ("http://site.example.org/search?q=porn", ("site.example.org", "/search", None, "block")),
        ("http://site.example.org/search?a=1&q=big%20Casino#top", ("site.example.org", "/search", None, "block")),
        ("http://site.example.org/search?ref=x&sort=hot&porn=", ("site.example.org", "/search", None, "allow")),
        ("http://site.example.org/search#?q=porn", ("site.example.org", "/search", None, "allow")),
    ],
)
def test_addresses(url, expected):
    judged = url_filter.UrlJudge(url_filter.UrlPolicy(rules=url_filter.CRAWL_RULES)).judge(url)
    assert (judged["host"], judged["path"], judged["rule"], judged["verdict"]) == expected


def test_licences(spark):
    notice = "Text before.\nReleased under the MIT License.\nThis work is licensed under the GNU General Public License, version 3."
    rows = [(1, notice), (2, "We talk about a license for dogs."), (3, None), (4, licences.OPENINGS["ISC"].replace(". ", ".\n"))]
    found = licences.licensed_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(1, "MIT"), (1, "GPL-3.0"), (4, "ISC")}


GPL_HEADER = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */"""
MPL_HEADER = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
    'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.'
)
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)


@pytest.fixture(scope="module")
def licence_templates():
    return licences.LicenceTemplates(licences.standard_templates(), 0.85)


@pytest.mark.parametrize(
    "text,expected",
    [
        (GPL_HEADER, "GPL-3.0"),
        (GPL_HEADER.replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
        (GPL_HEADER.replace("GNU General", "GNU Lesser General"), "LGPL-3.0"),
        (MPL_HEADER, "MPL-2.0"),
        (APACHE_HEADER, "Apache-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        (BSD_OPENING, "BSD-2-Clause"),
        (f"{BSD_OPENING}\n\n3. {BSD_NAMES}", "BSD-3-Clause"),
    ],
)
def test_file_headers_name_their_licence(licence_templates, text, expected):
    assert [x["licence"] for x in licence_templates.scan(text)] == [expected]


@pytest.mark.parametrize("licence", licences.LICENCE_NAMES)
def test_a_licence_text_is_only_that_licence(licence_templates, licence):
    text = (licences._TEXTS / f"{licence}.txt").read_text("utf-8")
    assert [x["licence"] for x in licence_templates.scan(text)] == [licence]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edited_passages_are_found_and_others_not():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)] + ["the", "of", "and"] * 300
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(10, 50)))) for i in range(150)]
    texts, wanted = [], []
    for item_id, text in items:
        changed = text.split()
        for _ in range(int(0.1 * len(changed))):
            changed[rng.randrange(len(changed))] = "new"
        wanted.append((item_id, edit_distance(text.split(), changed)))
        texts.append(" ".join([*rng.choices(words, k=40), *changed, *rng.choices(words, k=40)]))
    index = decontamination.LeakIndex(items, decontamination.LeakSearch())
    found = index.find(pa.array([*texts, None, "", " ".join(rng.choices(words, k=4000))]))
    hits = sum(any(h["item_id"] == i and h["edits"] <= e for h in f) for (i, e), f in zip(wanted, found))
    assert hits >= 0.97 * len(items)
    assert found[-3:] == [[], [], []]


@pytest.mark.parametrize("place", ["start", "middle", "end", "anywhere"])
def test_passages_are_found_wherever_their_edits_lie(place):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]
    items = [(size, rng.choices(words, k=size)) for size in (8, 15, 40, 59, 150, 300, 1000)]
    texts = []
    for size, item in items:
        edits, changed = size // 5, item[:]
        first = {"start": 0, "middle": (size - edits) // 2, "end": size - edits}.get(place)
        for at in rng.sample(range(size), edits) if first is None else range(first, first + edits):
            changed[at] = "new"
        texts.append(" ".join([*rng.choices(words, k=30), *changed, *rng.choices(words, k=30)]))
    index = decontamination.LeakIndex([(i, " ".join(item)) for i, item in items], decontamination.LeakSearch())
    found = index.find(pa.array(texts))
    assert [[(h["item_id"], h["edits"] <= h["item_id"] // 5) for h in f] for f in found] == [[(size, True)] for size, _ in items]


def test_the_first_of_the_nearest_windows_is_reported():
    rng = random.Random(6)
    items = {i: rng.choices("abcd", k=rng.randrange(8, 17)) for i in range(12)}
    texts = [rng.choices("abcde", k=rng.randrange(0, 30)) for _ in range(25)]
    index = decontamination.LeakIndex([(i, " ".join(item)) for i, item in items.items()], decontamination.LeakSearch())
    found = index.find(pa.array([" ".join(t) for t in texts]))
    for text, leaks in zip(texts, found):
        expected = set()
        for i, item in items.items():
            windows = [(edit_distance(item, text[a:b]), a) for a in range(len(text)) for b in range(a + 1, min(len(text), a + 2 * len(item)) + 1)]
            if windows and min(windows)[0] <= len(item) // 5:
                expected.add((i, *min(windows)))
        assert {(h["item_id"], h["edits"], h["first_word"]) for h in leaks} == expected


def test_short_items_are_found_word_for_word():
    items = [(1, "Who wrote Faust?"), (2, "水的沸点是多少"), (3, "..."), (4, "Why")]
    index = decontamination.LeakIndex(items, decontamination.LeakSearch())
    texts = ["They asked: who wrote\nFaust", "who wrote the Faust", "请问，水的沸点是多少？一百度", "水的冰点是多少", "why not"]
    found = [[(h["item_id"], h["edits"], h["first_word"]) for h in f] for f in index.find(pa.array(texts))]
    assert found == [[(1, 0, 2)], [], [(2, 0, 2)], [], [(4, 0, 0)]]


def test_leaks_are_the_same_in_one_pass_or_many(spark):
    pick = random.Random(12)
    items = [(i, " ".join(pick.choices("abcdefghij", k=12))) for i in range(7)] + [(7, None), (8, " "), (1, "one two")]
    texts = [None, "", "no leak at all", *(f"before {t} after {items[k - 1][1]}" for k, (_, t) in enumerate(items[:7]))]
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)] * 2, "doc_id long, text string, leaks string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found(search):
        rows = decontamination.mark_leaks(docs, benchmark, search).collect()
        return sorted((r.doc_id, r.item_id, sorted((h.item_id, h.edits, h.first_word) for h in r.leaks)) for r in rows)

    whole = found(decontamination.LeakSearch())
    assert whole == found(decontamination.LeakSearch(block_items=1, blocks_at_once=2))
    assert [bool(leaks) for _, _, leaks in whole[::2]] == [False] * 3 + [True] * 7
    assert decontamination.clean_of_leaks(docs, benchmark).count() == 6
    assert decontamination.clean_of_leaks(docs, benchmark.limit(0)).count() == len(texts) * 2
