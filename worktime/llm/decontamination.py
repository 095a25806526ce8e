"""Finding benchmark passages in documents, also when a few words were changed.

Documents and benchmark items are word sequences without case or punctuation.  In
scripts without spaces every character is a word.
An item in which k word edits are allowed is cut into k + 1 pieces.  Wherever the
edits lie, one piece stays whole, so every near passage holds a piece word for
word.  Pieces are looked up at every word of every text, and the exact edit
distance decides about the places around them, so no near passage is missed.

The items are sent to the tasks in blocks of bounded size, a few at a time.  A
benchmark of more blocks takes several passes over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.sources.workspace import new_run_dir

# Thai, Lao, Burmese, Khmer, kana and Han characters
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"(?=\w)[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_OTHER = r"[^\pL\pN_]"  # what stands between words
_CHUNK_BYTES = 8 << 20  # text searched at once; bounds a task's working memory
_CELLS = 1 << 21  # cells of the edit distance computed at once
_PIECE_WORDS = 8  # more words of a piece are not needed to find it
_SECTION_PIECES = 12
_HIT = "array<struct<item_id:bigint,edits:int,first_word:int,item_words:int>>"


@dataclass(frozen=True)
class LeakSearch:
    max_edit_share: float = 0.2  # word edits allowed, as a share of an item's words
    min_words: int = 8  # shorter items are only found word for word
    block_items: int = 10_000
    block_bytes: int = 16 << 20
    blocks_at_once: int = 4  # held by the driver and searched by a task in one pass


def normal_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class Section:
    """Consecutive pieces of an item.

    A near passage has fewer edits than pieces in one section at least.  Long
    items are compared as a whole only where such a section is found.
    """

    item: int
    start: int
    words: np.ndarray
    edits: int


class LeakIndex:
    """The items of one block, indexed by their pieces."""

    def __init__(self, items: list[tuple[int, str]], search: LeakSearch):
        self.search = search
        words = [(i, w) for i, text in items if (w := normal_words(text))]
        self.code = {w: k for k, w in enumerate(sorted({x for _, ws in words for x in ws}), 1)}
        self.items = [(i, np.array([self.code[x] for x in w], np.int32)) for i, w in words]
        self.vocabulary = pa.array(list(self.code), pa.string())
        self.sections: list[Section] = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            count = self._edits(k) + 1
            cuts = np.arange(count + 1) * len(item) // count
            size = min(len(item) // count, _PIECE_WORDS)
            keys = _keys(item, size)
            for part in np.array_split(np.arange(count), -(-count // _SECTION_PIECES)):
                start = int(cuts[part[0]])
                for at in cuts[part].tolist():
                    pieces.setdefault(size, []).append((int(keys[at]), len(self.sections), at - start))
                self.sections.append(Section(k, start, item[start : cuts[part[-1] + 1]], len(part) - 1))
        self.pieces = {size: tuple(map(np.array, zip(*sorted(found)))) for size, found in pieces.items()}

    def _edits(self, k: int) -> int:
        """The word edits allowed for an item; one word at least stays."""
        size = len(self.items[k][1])
        return min(int(self.search.max_edit_share * size), size - 1) if size >= self.search.min_words else 0

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text its nearest window of every item within the edit limit."""
        found: list[list[dict]] = []
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        while len(found) < len(texts):
            start = len(found)
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + _CHUNK_BYTES, side="right")))
            found += self._find(*self._codes(texts.slice(start, end - start)))
        return found

    def _codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as codes, 0 for words in no item, and each text's number of words.

        Texts are cut at spaces, and each distinct piece is looked up once.
        """
        pieces = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = pieces.flatten().dictionary_encode()
        single = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), rf"^{_OTHER}+|{_OTHER}+$", "")
        flat = pc.fill_null(pc.index_in(single, self.vocabulary), -1).to_numpy(zero_copy_only=False) + 1
        size = pc.binary_length(single).to_numpy().astype(bool).astype(np.int64)

        # Pieces of several words, as at line breaks and hyphens, are looked up word by word.
        several = np.nonzero(pc.match_substring_regex(single, rf"{_OTHER}|[{_UNSPACED}]").to_numpy(zero_copy_only=False))[0]
        parts = [[self.code.get(w, 0) for w in normal_words(p)] for p in coded.dictionary.take(pa.array(several)).to_pylist()]
        size[several] = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.append(0, np.cumsum(size))
        flat = np.repeat(flat.astype(np.int32), size)
        is_part = np.zeros(len(size), bool)
        is_part[several] = True
        flat[np.repeat(is_part, size)] = np.fromiter(chain.from_iterable(parts), np.int32)

        counts = np.append(0, np.cumsum(size[coded.indices.to_numpy()]))
        offsets = pieces.offsets.to_numpy()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        return lists.take(coded.indices).flatten().to_numpy(), np.diff(counts[offsets - offsets[0]])

    def _find(self, words: np.ndarray, lengths: np.ndarray) -> list[list[dict]]:
        found: list[dict] = [{} for _ in lengths]
        texts = Texts(words, lengths, 4 * max((len(w) for _, w in self.items), default=0) + 4)
        whole: dict[int, list[np.ndarray]] = {}
        for n, places in self._places(texts):
            section = self.sections[n]
            item = self.items[section.item][1]
            if len(section.words) < len(item):
                near, _, _ = texts.nearest(section.words, section.edits, places, section.edits)
                places = near - section.start
            whole.setdefault(section.item, []).append(places)
        for k, parts in whole.items():
            item_id, item = self.items[k]
            edits = self._edits(k)
            places = np.unique(np.concatenate(parts) // (edits + 1)) * (edits + 1)
            near, distance, first = texts.nearest(item, edits, places, 2 * edits)
            for doc, e, at in zip(texts.text_of(near).tolist(), distance.tolist(), first.tolist()):
                best = found[doc].get(k)
                if best is None or (e, at) < (best["edits"], best["first_word"]):
                    found[doc][k] = {"item_id": item_id, "edits": e, "first_word": at, "item_words": len(item)}
        return [list(f.values()) for f in found]

    def _places(self, texts: Texts) -> Iterator[tuple[int, np.ndarray]]:
        """For each section with a piece in the texts, the places where the section may start.

        A place stands for itself and as many words after it as the section may have edits.
        """
        sections, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (keys, members, offsets) in self.pieces.items():
            mine = _keys(texts.words, size)
            listed = np.zeros(1 << 20, bool)  # most words of a text begin no piece
            listed[keys & 0xFFFFF] = True
            at = np.nonzero(listed[mine & 0xFFFFF])[0]
            low = np.searchsorted(keys, mine[at], "left")
            count = np.searchsorted(keys, mine[at], "right") - low
            at, low, count = at[count > 0], low[count > 0], count[count > 0]
            piece = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            sections.append(members[piece])
            places.append(np.repeat(texts.spread(at), count) - offsets[piece])
        section, place = np.concatenate(sections), np.concatenate(places)
        step = np.array([s.edits + 1 for s in self.sections], np.int64)[section]
        span = texts.span
        both = np.unique(section * span + place // step * step + texts.gap)
        section = both // span
        starts = np.nonzero(np.diff(section, prepend=-1))[0]
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(both)]):
            yield int(section[start]), both[start:end] % span - texts.gap


def _keys(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    count = max(0, len(words) - size + 1)
    keys = np.zeros(count, np.int64)
    for i in range(size):
        keys = (keys + words[i : i + count]) * 0x2545F4914F6CDD1D
        keys ^= keys >> 29
    return keys


class Texts:
    """The words of several texts.  Places in them are counted with a gap after each text, so none is in two."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, gap: int):
        self.words, self.gap = words, gap
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        self.shifts = gap * np.arange(len(lengths))
        self.span = len(words) + gap * (len(lengths) + 2)

    def spread(self, at: np.ndarray) -> np.ndarray:
        """The places of words given by their index."""
        return at + self.shifts[np.searchsorted(self.ends, at, "right")]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The text of each place, which may lie up to half a gap before the text."""
        return np.searchsorted(self.begins + self.shifts - self.gap // 2, places, "right") - 1

    def nearest(self, item: np.ndarray, edits: int, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places near which the item is found, its least edit distance there and the first word of that window.

        A place counts if a window within ``edits`` starts up to ``edits`` words
        before it or ``slack + edits`` after it.  Of equally near windows the first counts.
        """
        width = len(item) + slack + 2 * edits
        own = np.zeros(max(int(item.max()), int(self.words.max(initial=0))) + 2, bool)
        own[item] = True
        found = [(places[:0], places[:0], places[:0])]
        rows = max(1, _CELLS // width)
        for part in (places[i : i + rows] for i in range(0, len(places), rows)):
            text = self.text_of(part)
            begins = self.begins[text]
            starts = np.maximum(part - self.shifts[text] - edits, begins)
            inside = starts[:, None] + np.arange(width)
            window = np.where(inside < self.ends[text][:, None], self.words[np.minimum(inside, len(self.words) - 1)], -1)
            enough = own[window].sum(axis=1) >= len(item) - edits
            distance, offset = window_edits(item, window[enough])
            near = distance <= edits
            found.append((part[enough][near], distance[near], (starts - begins)[enough][near] + offset[near]))
        near, distance, first = map(np.concatenate, zip(*found))
        return near, distance, first


def window_edits(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least edit distance of ``item`` to a window of each row of ``texts``, and where the first such window starts."""
    width = texts.shape[1]
    edit = width + 1  # a cell holds edits * edit + start, so the least cell has the fewest edits, then the first start
    along = edit * np.arange(width + 1)
    row = np.tile(np.arange(width + 1), (len(texts), 1))
    for i, word in enumerate(item, 1):
        step = np.minimum(row[:, 1:] + edit, row[:, :-1] + edit * (texts != word))
        row = np.concatenate([np.full((len(texts), 1), i * edit), step], axis=1)
        row = np.minimum.accumulate(row - along, axis=1) + along  # words of the text that the item lacks
    return np.divmod(row.min(axis=1), edit)


def _blocks(benchmark: DataFrame, search: LeakSearch) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded number and size, streamed one partition at a time."""
    block, size = [], 0
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if len(block) >= search.block_items or size >= search.block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _finder(block: list[tuple[int, str]], search: LeakSearch):
    index: list[LeakIndex] = []

    def find(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(LeakIndex(block, search))
        hit = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32()), ("item_words", pa.int32())])
        return pa.array(index[0].find(texts), pa.list_(hit))

    # Marked non-deterministic so that Spark doesn't search every text again to filter out empty results.
    return F.arrow_udf(find, _HIT).asNondeterministic()


def mark_leaks(docs: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()) -> DataFrame:
    """``docs`` with ``leaks``: for each benchmark item found in the text its nearest window.

    A leak has item_id, edits (words changed, added or missing), first_word (the
    window's place in the text, from 0) and item_words.  At equal edits the
    first window counts.  NULL and wordless texts have none.  Items shorter than
    ``search.min_words`` are found word for word only, so an item of one word is in
    every text that has the word.  NULL and wordless items and an empty benchmark
    find nothing.  A column of ``docs`` named ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    columns = docs.drop("leaks").columns
    nothing = F.array().cast(_HIT)
    marked = docs.select(*columns, nothing.alias("leaks"))
    blocks, passes = _blocks(benchmark, search), 0
    while part := list(islice(blocks, search.blocks_at_once)):
        if passes:
            path = new_run_dir(spark, "leaks")
            marked.write.parquet(path)
            marked = spark.read.parquet(path)
        found = [F.coalesce(_finder(block, search)(F.col("text")), nothing) for block in part]
        marked = marked.select(*columns, F.concat("leaks", *found).alias("leaks"))
        passes += 1
    return marked


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, first_word, item_words."""
    return mark_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))


def clean_of_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    packed = docs.select("text", F.struct(*docs.columns).alias("doc"))
    return mark_leaks(packed, benchmark).where(F.size("leaks") == 0).select("doc.*")
