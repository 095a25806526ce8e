"""Encoding texts with a byte-level BPE tokenizer, remembering the words already seen.

A byte-level BPE vocabulary splits text before it merges bytes, and always
between a character and a following space that has a visible character after
it.  Text cut at such spaces therefore encodes to the same ids piece by piece,
and each distinct piece needs the tokenizer only once per worker.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_REMEMBERED = 1_000_000  # words kept from one call to the next in each Python worker, about 40 MB
_BETWEEN = "\f"  # put between words that are encoded together; always a token of its own
_WORDS_AT_ONCE = 50_000
_WORDS_PER_TEXT = 250


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values, pa.int32()))


class TextEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._between, self._stop, self._comma = (ids[0] for ids in self._ids([_BETWEEN, ".", ","]).to_pylist())
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.int32()))

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(tokenizer_json: str) -> TextEncoder:
        """One encoder per worker process, which Spark reuses over tasks."""
        return TextEncoder(tokenizer_json)

    def _ids(self, texts: list[str]) -> pa.ListArray:
        ids = [np.array(e.ids, np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return _lists(np.concatenate([np.empty(0, np.int32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids)))

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word with the space before it; many words go to the tokenizer as one text."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_AT_ONCE):
            part = words.slice(start, _WORDS_AT_ONCE)
            cuts = pa.array(np.append(np.arange(0, len(part), _WORDS_PER_TEXT), len(part)), pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(cuts, part), f"{_BETWEEN} ")
            ids = self._ids([f" {t}{_BETWEEN}" for t in texts.to_pylist()]).flatten().to_numpy()
            ends = np.nonzero(ids == self._between)[0]
            if len(ends) != len(part):
                raise ValueError("the tokenizer merges form feeds with other characters")
            parts.append(_lists(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
        return pa.concat_arrays(parts)

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of each piece with the space before it.

        A full stop or comma behind a letter or digit is never merged with it,
        so words are remembered without it.
        """
        words = pc.replace_substring_regex(pieces, r"([\pL\pN])[.,]$", r"\1")
        cut = pc.not_equal(pc.binary_length(words), pc.binary_length(pieces)).to_numpy(zero_copy_only=False)
        new = pc.unique(words.filter(pc.invert(pc.is_in(words, self._seen))))
        seen, seen_ids = pa.concat_arrays([self._seen, new]), pa.concat_arrays([self._seen_ids, self._word_ids(new)])
        ids = seen_ids.take(pc.index_in(words, seen))
        if len(seen) <= _REMEMBERED:
            self._seen, self._seen_ids = seen, seen_ids
        else:
            self._seen, self._seen_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        lengths = pc.list_value_length(ids).to_numpy()
        marks = np.where(pc.ends_with(pieces, ".").to_numpy(zero_copy_only=False), self._stop, self._comma)
        return _lists(np.insert(ids.flatten().to_numpy(), np.cumsum(lengths)[cut], marks[cut]), lengths + cut)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """The ids of every text, followed by ``end_id`` if one is given; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        pieces = pc.split_pattern(texts, " ")
        starts = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
        coded = pieces.flatten().dictionary_encode()
        slot = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary

        # A piece that is empty or starts with white space follows a longer gap: its text is encoded whole.
        odd = pc.match_substring_regex(distinct, rf"^$|^[\s\pZ\x0b\x1c-\x1f\x85]|{_BETWEEN}").to_numpy(zero_copy_only=False)
        joined = odd[slot]
        joined[starts] = False
        whole = np.add.reduceat(joined, starts, dtype=np.int64) > 0
        firsts = distinct.take(pa.array(slot[starts])).to_pylist()
        for i in np.nonzero(whole)[0].tolist():
            firsts[i] = texts[i].as_py()
        plain = distinct if not odd.any() else pc.if_else(pa.array(odd), "", distinct)  # odd pieces are never looked up

        counts = np.diff(np.append(starts, len(slot)))
        keep = ~np.repeat(whole, counts)
        keep[starts] = True
        slot[starts] = len(distinct) + np.arange(len(starts))

        end = pa.array([[] if end_id is None else [end_id]], pa.list_(pa.int32()))
        lists = pa.concat_arrays([self._piece_ids(plain), self._ids(firsts), end])
        lengths = pc.list_value_length(lists).to_numpy()
        kept = np.add.reduceat(keep, starts, dtype=np.int64)
        order = np.insert(slot[keep], np.cumsum(kept), len(lists) - 1)
        ends = np.cumsum(kept + 1)
        offsets = np.append(0, np.cumsum(lengths[order])[ends - 1])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lists.take(pa.array(order)).flatten())
