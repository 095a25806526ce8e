"""Near-duplicate groups against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from worktime.llm import simhash


def plain_fingerprint(text):
    """Bit by bit, as the definition reads."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def groups_of_all_pairs(fps, max_bits=4):
    parent = {f: f for f in fps}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a in fps:
        for b in fps:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                parent[root(a)] = root(b)
    return {frozenset(f for f in fps if root(f) == r) for r in {root(f) for f in fps}}


@pytest.mark.parametrize("text", [None, "", " \n", "one", "One two THREE", "a b c d e f g a b c d", "É é \x0b x y z w"])
def test_fingerprint_follows_the_definition(text):
    assert simhash.simhash(text) == plain_fingerprint(text)


@pytest.mark.parametrize("shared", range(1, 9))
def test_any_shared_bytes_include_an_indexed_set(shared):
    indexed = [set(p) for p in simhash.indexed_positions(shared)]
    assert all(any(p <= set(s) for p in indexed) for s in combinations(range(8), shared))


@pytest.mark.parametrize("longest", [512, 8])
def test_links_connect_what_all_pairs_connect(spark, longest):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    fps = {s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for s in seeds for _ in range(60)}
    fps = np.array(sorted(fps), np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = simhash.near_links(rows, longest=longest).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
    from worktime.operators.components import connected_components

    found = {}
    edges = simhash.near_links(rows, longest=longest)
    for r in connected_components(edges).collect():
        found.setdefault(r["component"], set()).add(r["node"])
    linked = {g for g in groups_of_all_pairs(fps) if len(g) > 1}
    assert {frozenset(g) for g in found.values()} == linked


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    near = text.replace("word7 ", "other ")
    rows = [(3, text, "a"), (1, near, "b"), (1, near, "b"), (None, text, "c"), (9, "something else entirely here", "d"), (8, None, "e"), (7, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == [(1, near, "b"), (7, "", "f"), (9, "something else entirely here", "d")]
    labels = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert labels == {(3, 1), (1, 1), (None, 1), (9, 9), (8, 7), (7, 7)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
