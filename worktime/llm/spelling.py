"""Grouping spelling variants: rare words one edit away from a much more frequent one.

Near words are found by composing finite-state machines: an acceptor of the
vocabulary, a transducer that makes one edit, and the acceptor again.  The
paths of that composition are exactly the pairs one edit apart.

The vocabulary may be too large for one machine, so the composition is cut at
its first states.  Two words one edit apart share either their first half or
their last half.  All words with the same half go to one task, which builds the
acceptor of what remains of them; every pair is found in exactly one such group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktime.sources.workspace import new_run_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST = 5
FEWEST = 3
TIMES_MORE = 2  # a word's form is at least so many times as frequent


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in every text, A to Z in lower case; NULL text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    lowered = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower()))
    return runs.select("doc_id", lowered.alias("word"))


class Acceptor:
    """A minimal acyclic automaton of sorted words, beginning at state ``start``.

    ``arcs[state]`` leads from labels to states.  States from which the same
    words follow are one state, also across acceptors with one ``register``.
    """

    def __init__(self, words: list[str], register: dict, arcs: list[dict[str, int]]):
        self.arcs = arcs
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # unfinished states along the last word
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._finish(path, last, shared, register)
            path.extend(({}, False) for _ in word[shared:])
            path[-1] = (path[-1][0], True)
            last = word
        self._finish(path, last, 0, register)
        self.start = self._state(path[0], register)

    def _finish(self, path, word: str, keep: int, register: dict) -> None:
        while len(path) > keep + 1:
            state = self._state(path.pop(), register)
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, built: tuple[dict[str, int], bool], register: dict) -> int:
        arcs, final = built
        key = (final, tuple(arcs.items()))
        if key not in register:
            register[key] = len(self.arcs)
            self.arcs.append(arcs | {"": -1} if final else arcs)  # the empty label marks a final state
        return register[key]


def common_endings(arcs: list[dict[str, int]], one: int, other: int, not_first: str | None = None) -> Iterator[str]:
    """Words accepted from both states, without those that begin with ``not_first``."""
    open_paths = [(one, other, "")]
    while open_paths:
        one, other, ending = open_paths.pop()
        for label, after in arcs[one].items():
            if label in arcs[other] and (ending or label != not_first):
                if label:
                    open_paths.append((after, arcs[other][label], ending + label))
                else:
                    yield ending


def one_edit_pairs(shorter: list[str], longer: list[str], edits_before: int | None = None) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart: (a, b) and (b, a) of ``shorter`` by replacing, (a, b) by inserting into ``shorter``.

    All words of ``shorter`` have one length, those of ``longer`` one more; both
    are sorted.  Every pair comes once: the edit counts as lying at the first
    place where the words differ.  ``edits_before`` keeps pairs that differ before that place.
    """
    register, arcs = {}, [{}]  # state 0 accepts nothing
    start = Acceptor(shorter, register, arcs).start if shorter else 0
    longer_start = Acceptor(longer, register, arcs).start if longer else 0
    # Before the edit both words take the same steps: a path is a state in each acceptor.
    open_paths = [(start, longer_start, "")]
    while open_paths:
        state, in_longer, begun = open_paths.pop()
        if edits_before is not None and len(begun) >= edits_before:
            continue
        steps = [(label, after) for label, after in arcs[state].items() if label]
        for label, after in steps:
            for other, target in steps:
                if label != other:
                    for ending in common_endings(arcs, after, target):
                        yield begun + label + ending, begun + other + ending
            open_paths.append((after, arcs[in_longer].get(label, 0), begun + label))
        for other, target in arcs[in_longer].items():
            if other:
                for ending in common_endings(arcs, state, target, not_first=other):
                    yield begun + ending, begun + other + ending


def _shared_halves() -> Column:
    """The groups of a word: by its first and by its last half, as the shorter and as the longer word of a pair.

    ``length`` is that of the pair's shorter word, so both words agree on what a half is.
    """
    size = F.length("word")
    groups = []
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        groups.append(F.struct(length.alias("length"), F.lit(True).alias("front"), F.left("word", half).alias("half")))
        groups.append(F.struct(length.alias("length"), F.lit(False).alias("front"), F.right("word", length - half).alias("half")))
    return F.filter(F.array(*groups), lambda g: g["length"] >= F.lit(SHORTEST))


NEAR = "word string, near long, form_n long, form string"


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and word: how many near words the group has, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    schema = pa.schema([("word", pa.string()), ("near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
    found = []
    for (length, front, half), group in groupby(rows, key=lambda row: row[:3]):
        cut = len(half)
        counts = {(word[cut:] if front else word[:-cut]): (word, n) for *_, word, n in group}
        size = length - cut
        shorter = sorted(w for w in counts if len(w) == size)
        longer = sorted(w for w in counts if len(w) > size)
        near: dict[str, list] = {}

        def meet(one: str, other: str) -> None:
            word, n = counts[other]
            seen = near.setdefault(one, [0, n, word])
            seen[0] += 1
            if (-n, word) < (-seen[1], seen[2]):
                seen[1:] = n, word

        # Words that differ behind their first half are paired by that half.
        for one, other in one_edit_pairs(shorter, longer, None if front else length // 2):
            meet(one, other)
            if len(other) > len(one):
                meet(other, one)
        found.extend((counts[w][0], *seen) for w, seen in near.items())
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form): the near words of each word of ``vocabulary`` (word, n) that has any.

    ``form`` is the most frequent near word, the smallest in code-point order among equals.
    """
    group = Window.partitionBy("length", "front", "half")
    grouped = (
        vocabulary.select("word", "n", F.explode(_shared_halves()).alias("g"))
        .select("g.length", "g.front", "g.half", "word", "n")
        .withColumn("members", F.count(F.lit(1)).over(group))
        .where(F.col("members") > 1)
        .select("length", "front", "half", "word", "n")
    )
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"))).alias("best")
    return grouped.mapInArrow(_near_in_groups, NEAR).groupBy("word").agg(F.sum("near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.order")).alias("form_n"), "best.form"
    )


def spelling_forms(words: DataFrame) -> DataFrame:
    """The usual form of every word in ``words`` (column ``word``, one row per occurrence).

    Counted are words of at least 5 code points that occur at least 3 times.
    ``form`` is the most frequent word one edit away, if it is at least twice as
    frequent, and ``root`` the word that following forms leads to.  NULL words
    count as none; other columns are ignored.  An empty table gives no rows.
    """
    spark = words.sparkSession
    root = new_run_dir(spark, "spelling")
    counts = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts.where(F.col("n") >= FEWEST).write.parquet(f"{root}/vocabulary")
    vocabulary = spark.read.parquet(f"{root}/vocabulary")
    usual = F.col("form_n") >= TIMES_MORE * F.col("n")
    (
        vocabulary.join(near_words(vocabulary), "word", "left")
        .select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
        .write.parquet(f"{root}/forms")
    )
    forms = spark.read.parquet(f"{root}/forms")
    return forms.join(_roots(forms, root), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) for the words that have a form.

    Every round doubles the steps that a word has followed.  Counts at least double
    from form to form, so even a corpus of 10^15 words needs six rounds at most.
    """
    spark = forms.sparkSession
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    step = 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved.write.parquet(f"{folder}/roots-{step}")
        stored = spark.read.parquet(f"{folder}/roots-{step}")
        links = stored.select("word", "root")
        if stored.where(F.col("further").isNotNull()).isEmpty():
            return links
        step += 1
