"""SimHash near-duplicate detection over whole texts.

A text's 64-bit fingerprint has a bit set when over half of its word shingles'
hashes have it set, so texts that share most shingles differ in few bits.
Fingerprints that differ in at most ``max_bits`` bits are linked, and each
connected component of links is one group of near duplicates.

Links are found through an inverted index on byte positions.  Two fingerprints
within ``max_bits`` bits agree in at least ``8 - max_bits`` of their eight
bytes.  The index lists fingerprints under a few combinations of (position,
byte) values, chosen so that such a pair meets on some list.  For pairs on a common list
the shared bytes are counted; those that reach the minimum are verified bit by
bit.  Exact copies share a fingerprint and enter the index once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktime.operators.components import connected_components
from worktime.sources.workspace import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
LONGEST_LIST = 512  # fingerprints compared at once; longer index lists are split into blocks


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text without words or NULL.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    set_in = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8)).reshape(-1, 64)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def indexed_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any ``shared`` positions include at least one.

    Each has one position fewer than ``shared``: for four shared bytes that takes
    about a third of the lists that all sets of four would need.
    """
    uncovered = set(combinations(range(8), shared))
    chosen = []
    while uncovered:
        best = max(combinations(range(8), max(1, shared - 1)), key=lambda c: sum(set(c) <= set(u) for u in uncovered))
        chosen.append(best)
        uncovered = {u for u in uncovered if not set(best) <= set(u)}
    return chosen


def _postings(fps: DataFrame, max_bits: int) -> DataFrame:
    """(key, fp): each fingerprint under its bytes at every indexed set of positions.

    The key hashes the positions listed and the bytes there, so two lists that
    happen to share a key only add candidates.
    """
    lists = []
    for combo in indexed_positions(8 - max_bits):
        mask = sum(255 << 8 * p for p in combo)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        lists.append(F.xxhash64(F.lit(signed), F.col("fp").bitwiseAND(F.lit(signed))))
    return fps.select("fp", F.explode(F.array(*lists)).alias("key")).select("key", "fp")


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, longest: int = LONGEST_LIST) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` as all pairs within ``max_bits`` bits do.

    The index is shuffled once and read list by list in key order.  Of a list,
    only as many links are kept as connect the same fingerprints, so a dense
    group costs rows in proportion to its size and not to its pairs.  Lists of
    more than ``longest`` fingerprints pass through to a second step, which cuts them into
    blocks and compares each pair of blocks in a group of its own.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7, so that linked fingerprints share a byte")
    read = (
        _postings(fps, max_bits)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_scan_lists(max_bits, longest), "key long, a long, b long")
        .checkpoint(eager=True)
    )
    long_lists = read.where(F.col("b").isNull())
    sizes = long_lists.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / max(1, longest // 2)).cast("int").alias("blocks"))
    units = (
        long_lists.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "a")
    )

    def compare(unit: pa.Table) -> pa.Table:
        return _as_table(_forest(unit.column("a").to_numpy(), max_bits))

    dense = units.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")
    return read.where(F.col("b").isNotNull()).select("a", "b").union(dense)


def _as_table(links: np.ndarray) -> pa.Table:
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _linked(fp: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` bits: first by the count of shared bytes, then by the bits."""
    differing = others ^ fp
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    linked = shared >= 8 - max_bits
    linked[linked] = np.bitwise_count(differing[linked]) <= max_bits
    return linked


def _forest(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of ``fps`` within ``max_bits`` bits, just enough to connect all that such pairs connect."""
    left = np.unique(fps).view(np.uint64)
    found = [np.empty((0, 2), np.int64)]
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            fp = front.pop()
            near = _linked(fp, left, max_bits)
            if near.any():
                ends = left[near].view(np.int64)
                found.append(np.stack([np.full(len(ends), fp).view(np.int64), ends], axis=1))
                front += list(left[near])
                left = left[~near]
    return np.concatenate(found)


def _scan_lists(max_bits: int, longest: int):
    """Read postings in key order and yield each list's links, or its fingerprints with b NULL if it is long."""

    def output(keys: np.ndarray, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(a, pa.int64()), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())],
            names=["key", "a", "b"],
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.int64)  # the list not yet ended
        long_key = None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                fps = np.concatenate([fps, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            starts = np.concatenate([[0], np.nonzero(np.diff(keys))[0] + 1, [len(keys)]])
            ended = len(starts) - 1 if batch is None else len(starts) - 2
            links = []
            for k in np.nonzero((np.diff(starts)[:ended] > 1) | (keys[starts[:-1]][:ended] == long_key))[0].tolist():
                low, high = starts[k], starts[k + 1]
                if high - low > longest or keys[low] == long_key:
                    yield output(keys[low:high], fps[low:high], None)
                else:
                    links.append(_forest(fps[low:high], max_bits))
            if links:
                found = np.unique(np.concatenate(links), axis=0)
                yield output(np.zeros(len(found), np.int64), found[:, 0], found[:, 1])
            keys, fps = keys[starts[ended] :], fps[starts[ended] :]
            if len(keys) > longest or (len(keys) and keys[0] == long_key):
                yield output(keys, fps, None)
                long_key, keys, fps = keys[0], keys[:0], fps[:0]

    return scan


def _stage(docs: DataFrame, shingle_words: int, keep_text: bool = True) -> DataFrame:
    """The rows as doc, each with its doc_id, fp and a row number, written once so that no text is hashed twice."""
    kept = [c for c in docs.columns if keep_text or c != "text"]
    staged = new_run_dir(docs.sparkSession, "fingerprints")
    docs.select(
        "doc_id",
        F.struct(*kept).alias("doc"),
        fingerprint(docs["text"], shingle_words).alias("fp"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(staged)
    return docs.sparkSession.read.parquet(staged)


def _groups(staged: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root, component_id): the group of each distinct fingerprint and its smallest doc_id.

    Groups with more than a thousandth of all fingerprints are fewer than a
    thousand, so their ids are sent to all tasks.  Their members then stay where
    they are, and only small groups are shuffled to meet their id.
    """
    fps = staged.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    linked = connected_components(near_links(fps, max_bits))
    rooted = (
        fps.join(linked, F.col("fp") == F.col("node"), "left")
        .select("fp", "first_id", F.coalesce("component", "fp").alias("root"))
        .checkpoint(eager=True)
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    is_large = F.col("members") * 1000 > rooted.count()
    large = F.broadcast(groups.where(is_large).select("root", "component_id"))
    in_small = rooted.join(large.select("root"), "root", "left_anti").join(groups.where(~is_large), "root")
    return rooted.join(large, "root").select("fp", "root", "component_id").union(in_small.select("fp", "root", "component_id"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest ``doc_id`` of its group.

    Every row stays, repeated rows included.  NULL or wordless texts have
    fingerprint 0 and link like any other.  A group whose every ``doc_id`` is
    NULL has a NULL component.  The rows pass through the shared run folder
    once; select only the columns needed.  Columns of ``docs`` named like the
    two new ones are replaced.
    """
    staged = _stage(docs, shingle_words)
    kept = [c for c in docs.columns if c not in ("fingerprint", "component_id")]
    return staged.join(_groups(staged, max_bits), "fp").select(
        *[F.col("doc")[c].alias(c) for c in kept], F.col("fp").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    Of rows that repeat this id inside a group one stays, and a group without
    any id keeps one row.
    """
    staged = _stage(docs, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("order"))
    chosen = staged.select("doc_id", "fp", "row").join(_groups(staged, max_bits), "fp").groupBy("root").agg(first.alias("first"))
    return staged.join(chosen.select("first.row"), "row", "left_semi").select("doc.*")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 lower-case hex digits) and component_id of every document."""
    staged = _stage(docs.select("doc_id", "text"), SHINGLE_WORDS, keep_text=False)
    return staged.join(_groups(staged, MAX_BITS), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
