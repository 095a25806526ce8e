"""Compressing vectors to a few bytes: each part is replaced by the number of its nearest codebook entry.

The nearest entry is found by equal-average search.  Two vectors of n components
whose sums differ by g are at least g^2 / n apart (squared), so entries are tried
in order of their sums, outward from the part's own, until that bound alone
exceeds the best distance found.  All arithmetic is on integers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.sources.workspace import new_run_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 2.0**53 / SCALE  # components up to here become exact integers
MOST_LONG = 2**63 - 1


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; the lowest index wins ties."""
    n = entries.shape[1]
    largest = max((int(abs(a).max()) for a in (parts, entries) if a.size), default=0)
    if largest * n >= 1 << 30:  # squares would not fit 64 bits: go on with Python's integers
        parts, entries = parts.astype(object), entries.astype(object)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries = entries[order]
    sums, own = entries.sum(axis=1), parts.sum(axis=1)

    above = np.searchsorted(sums, own)
    start = np.minimum(above, len(sums) - 1)
    best = ((parts - entries[start]) ** 2).sum(axis=1)
    index = order[start]
    for step, side in ((-1, above - 1), (1, above)):
        open_rows, at = np.arange(len(parts)), side
        while True:
            inside = (at >= 0) & (at < len(sums))
            open_rows, at = open_rows[inside], at[inside]
            near = ((own[open_rows] - sums[at]) ** 2 <= best[open_rows] * n).astype(bool)
            open_rows, at = open_rows[near], at[near]
            if not len(open_rows):
                break
            distance = ((parts[open_rows] - entries[at]) ** 2).sum(axis=1)
            better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (order[at] < index[open_rows]))
            better = better.astype(bool)
            best[open_rows[better]], index[open_rows[better]] = distance[better], order[at[better]]
            at = at + step
    return index, best


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``components``, the embedding as integers floor(1024 x).

    Left out are NULL vectors and those with NULL, NaN or infinite components.
    So are components beyond 2^43, whose integers would not be exact, and vectors
    that can't be cut into ``parts`` equal parts.
    """
    exact = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    divisible = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(exact & divisible).select("vec_id", "label", whole.alias("components"))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for vectors of equal length, as from ``usable_vectors``.

    They start with the parts of the smallest ids.  In each round tasks assign
    their vectors and return sums per entry, which Spark adds up; an entry
    becomes the mean of its parts, rounded down, and one without parts stays.
    The driver holds the codebooks only.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    books = np.array([r.components for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = books.copy()
        partial = vectors.select("components").mapInArrow(_entry_sums(books), "part int, entry int, rows long, place int, total decimal(38,0)")
        totals = partial.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        for r in totals.collect():
            books[r.part, r.entry, r.place] = int(r.total) // r.rows
    return books


def _parts_of(components: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as (part, vector, component)."""
    return components.flatten().to_numpy(zero_copy_only=False).reshape(len(components), books.shape[0], -1).transpose(1, 0, 2)


def _entry_sums(books: np.ndarray):
    """Per task: number and component sums of the parts nearest to each entry."""
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(books.shape[:2], np.int64)
        totals = np.zeros(books.shape, object)
        for batch in batches:
            for part, vectors in enumerate(_parts_of(batch.column(0), books)):
                index, _ = nearest_entries(vectors, books[part])
                rows[part] += np.bincount(index, minlength=rows.shape[1])
                added = np.zeros(books.shape[1:], np.int64)  # a batch of 10,000 values below 2^49 can't overflow
                np.add.at(added, index, vectors)
                totals[part] += added
        part, entry = np.nonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(part, width), pa.int32()),
                pa.array(np.repeat(entry, width), pa.int32()),
                pa.array(np.repeat(rows[part, entry], width), pa.int64()),
                pa.array(np.tile(np.arange(width), len(part)), pa.int32()),
                pa.array([int(t) for t in totals[part, entry].ravel()], pa.decimal128(38, 0)),
            ],
            ["part", "entry", "rows", "place", "total"],
        )

    return sums


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` with ``code``, two hex digits a part, and ``error``.

    ``error`` is the squared distance to the entries, summed over the parts (the
    largest long if it is beyond that).
    """

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(components: pa.Array) -> pa.Array:
        found = [nearest_entries(vectors, book) for vectors, book in zip(_parts_of(components, books), books)]
        digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        errors = sum(distance.astype(object) for _, distance in found)
        codes = pa.array([row.tobytes().hex() for row in digits], pa.string())
        return pa.StructArray.from_arrays([codes, pa.array([min(int(e), MOST_LONG) for e in errors], pa.int64())], ["code", "error"])

    return vectors.withColumn("coded", coded("components")).select("vec_id", "label", "coded.code", "coded.error")


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors, with the error of each and of all vectors that share its label.

    Only vectors as long as that with the smallest id are coded.  An empty
    table, or one without usable vectors, gives no rows.  Rows with equal ids are
    coded one by one.  ``codebooks_sha256`` names the codebooks that the codes
    refer to.
    """
    spark = vectors.sparkSession
    root = new_run_dir(spark, "vector-codes")
    usable_vectors(vectors).write.parquet(f"{root}/vectors")
    stored = spark.read.parquet(f"{root}/vectors")
    first = stored.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components")).first()
    stored = stored.where(F.size("components") == (first[0] if first else 0))
    if first:
        books = learn_codebooks(stored)
    else:
        books = np.zeros((PARTS, 0, 1), np.int64)
    encode(stored, books).write.parquet(f"{root}/codes")
    codes = spark.read.parquet(f"{root}/codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST_LONG)).cast("long")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    name = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    return codes.join(by_label, codes.label.eqNullSafe(by_label.of_label)).select(
        "vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")
    )
