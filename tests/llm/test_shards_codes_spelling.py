"""Shuffled shards, vector codes and spelling forms against plain Python versions of the same rules."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from worktime.llm import shards, spelling, vector_codes
from worktime.sources.workspace import new_run_dir

DOCS = "doc_id long, text string, shard string, record int"


def _shuffled(spark, rows, **how):
    return shards.write_shards(spark.createDataFrame(rows, DOCS), new_run_dir(spark, "shards-test"), **how).collect()


def test_shards_hold_every_row_once_in_even_runs(spark):
    rows = [(i, f"text {i}", "own", i) for i in range(500)] + [(7, "again", None, 1)] * 90 + [(None, None, "x", None)] * 3
    stored = _shuffled(spark, rows, shards=7, bucket_bytes=64)
    assert Counter(tuple(r.record) for r in stored) == Counter(rows)
    slots = {}
    for r in stored:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {len(rows) // 7, len(rows) // 7 + 1}


def test_shuffle_repeats_with_its_seed_and_mixes_neighbours(spark):
    rows = [(i, f"text {i}", None, i) for i in range(2000)]
    order = [sorted((r.shard, r.slot, r.record.doc_id) for r in _shuffled(spark, rows, seed=seed)) for seed in (1, 1, 2)]
    assert order[0] == order[1] != order[2]
    ids = [i for *_, i in order[0]]
    # In a random order neighbours are a third of the range apart on average, and half of them ascend.
    assert 0.28 < np.abs(np.diff(ids)).mean() / 2000 < 0.39
    assert 0.45 < (np.diff(ids) > 0).mean() < 0.55


def test_rows_of_one_bucket_are_placed_in_pieces(spark, monkeypatch):
    places = shards._drawn_places(3).func
    monkeypatch.setattr(shards, "MOST_DRAWN", 4)
    batch = [pd.Series(c) for c in zip(*[(5, 100, 10)] * 10, *[(6, 110, 1)])]
    halves = [[c[:7] for c in batch], [c[7:] for c in batch]]
    found = [int(x) for part in places(iter(halves)) for x in part]
    assert [sorted(found[a:b]) for a, b in ((0, 4), (4, 8), (8, 10), (10, 11))] == [
        [100, 101, 102, 103], [104, 105, 106, 107], [108, 109], [110]]


def test_shards_of_few_or_no_rows(spark):
    assert _shuffled(spark, []) == []
    assert sorted((r.shard, r.slot) for r in _shuffled(spark, [(1, "a", None, 0), (2, "", None, 0)])) == [(0, 0), (1, 0)]


def test_shard_report_reads_checksums_back(spark):
    got = shards.shard_report(spark.createDataFrame([(1, "é", "s", 0), (2, None, "s", 0)], DOCS)).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in got} == {
        (1, 10, zlib.crc32("é".encode()), "rows", None), (2, 8, 0, "rows", None)}


# ---------------------------------------------------------------- vector codes

def _brute_force_codes(vectors):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in vectors
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(4)]
    books = [[list(x) for x in part[:256]] for part in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for part, book in zip(cut, books):
            members = {}
            for x in part:
                members.setdefault(nearest(x, book)[1], []).append(x)
            for i, xs in members.items():
                book[i] = [sum(c) // len(xs) for c in zip(*xs)]
    found = {}
    for at, (i, _, label) in enumerate(kept):
        best = [nearest(part[at], book) for part, book in zip(cut, books)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label)
    by_label = Counter()
    for _, error, label in found.values():
        by_label[label] += error
    name = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, code, error, by_label[label], name) for i, (code, error, label) in found.items()}


@pytest.mark.parametrize("scale", [0.01, 1.0, 1e9])
def test_vector_codes_equal_exhaustive_search(spark, scale):
    pick = random.Random(4)
    vectors = [(i, [float(np.float32(pick.gauss(0, 1) * scale)) for _ in range(8)], pick.choice([None, 1, 2])) for i in range(400)]
    vectors += [(1000 + i, vectors[3][1], 1) for i in range(50)]  # many copies of one vector
    vectors += [(2000, None, 1), (2001, [math.nan] * 8, 1), (2002, [math.inf] + [0.0] * 7, None), (2003, [None] + [0.0] * 7, 2)]
    got = vector_codes.compress(spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()
    most = 2**63 - 1  # errors beyond a long stay at its largest value
    wanted = {(i, code, min(error, most), min(total, most), name) for i, code, error, total, name in _brute_force_codes(vectors)}
    assert {tuple(r) for r in got} == wanted and len(got) == 450


def test_vector_codes_of_odd_tables(spark):
    schema = "label string, vec_id long, embedding array<float>, code int"
    for rows, kept in (([], 0), ([("a", 1, [1.0, 2.0, 3.0], 0), ("a", 2, [], 0)], 0),
                       ([("a", 1, [1.0] * 4, 0), ("a", 1, [1.0] * 4, 0), (None, None, [2.0] * 4, 0), ("b", 3, [1.0] * 8, 0)], 3)):
        assert vector_codes.compress(spark.createDataFrame(rows, schema)).count() == kept


# ------------------------------------------------------------- spelling forms

def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:]


def _brute_force_forms(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[v], v) for v in counts if _one_edit(w, v)) for w in counts}
    form = {w: best[0][1] for w, best in near.items() if best and -best[0][0] >= 2 * counts[w]}
    result = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None))
    return result


@pytest.mark.parametrize("letters,most", [("ab", 9), ("abcé𝒳", 6), ("a", 60)])
def test_spelling_forms_equal_comparing_all_words(spark, letters, most):
    pick = random.Random(len(letters))
    made = ["".join(pick.choices(letters, k=pick.randint(3, most))) for _ in range(400)]
    words = [w for w in made for _ in range(pick.choice([1, 3, 4, 7, 20, 60]))] + [None, "", "rare word"]
    got = spelling.spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == _brute_force_forms(words)


def test_forms_lead_to_the_last_word_of_a_chain(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    words = [(w,) for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    got = spelling.spelling_forms(spark.createDataFrame(words, "word string")).collect()
    assert {r.root for r in got} == {"bbbbb"}
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_lower_only_the_basic_capitals(spark):
    docs = spark.createDataFrame([(1, "Émile's CAFÉ, 2nd ÄBC"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, w) for w in ("Émile", "s", "cafÉ", "nd", "Äbc")]
