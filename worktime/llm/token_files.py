"""Token-id files: whole documents as token ids in Parquet, read selectively.

``write_tokens`` lays out a folder with two Parquet tables.  ``tokens`` has one
row per document in ascending ``doc_id`` order over its files: ``doc_id``,
``shard`` (the file's place in that order), ``shard_start`` (ids before the
document within the file), ``n_tokens``, ``tokens`` and any metadata columns.
``shards`` has one row per file with the ids before it in the whole corpus.

The ids are dictionary-encoded: a vocabulary of up to 65,536 ids then costs at
most 16 bits a token before compression.  Row groups are small and pages hold
a bounded number of rows, each page with its index, so a reader that asks for
some documents or only for metadata skips the other pages and the id column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from worktime.llm.encoding import TextEncoder
from worktime.sources.workspace import new_run_dir

_SLICE_BYTES = 16 << 20  # text encoded at once; bounds a task's working memory


def _slices_by_size(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch holding about ``_SLICE_BYTES`` of text each, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + _SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


@dataclass(frozen=True)
class TokenLayout:
    """Physical layout of the token table."""

    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 2_000
    dictionary_bytes: int = 1 << 20
    compression: str = "zstd"
    documents_per_file: int = 50_000

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.enable.dictionary": "true",
            "parquet.dictionary.page.size": str(self.dictionary_bytes),
            "parquet.writer.version": "PARQUET_2_0",
        }


def _encoder(tokenizer_json: str, end_id: int | None):
    """A mapInArrow function adding shard, shard_start, n_tokens and tokens to rows whose last column is the text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer_json)
        shard = TaskContext.get().partitionId()
        before = 0
        for batch in batches:
            for part in _slices_by_size(batch, batch.num_columns - 1):
                tokens = encoder.encode(part.column(part.num_columns - 1), end_id)
                offsets = tokens.offsets.to_numpy().astype(np.int64)
                columns = [
                    pa.array(np.full(len(tokens), shard, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    tokens,
                ]
                names = [*part.schema.names[:-1], "shard", "shard_start", "n_tokens", "tokens"]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=names)
                before += int(offsets[-1])

    return encode


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int | None = 2,
    metadata: tuple[str, ...] = (),
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Encode every whole ``text`` of ``docs`` and write the token folder at ``path``.

    Documents are range-partitioned by ``doc_id`` and sorted inside each file;
    a NULL id sorts first, and rows with equal ids are ordered by a hash of
    their text, which also spreads a much repeated id over several files.
    NULL text counts as empty and yields only ``end_id``.  An empty table
    gives an empty folder with the same columns.  ``metadata`` names further
    columns of ``docs`` to keep; other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    order = ["doc_id", "_tie"]
    source = docs.select("doc_id", *metadata, F.xxhash64("text").alias("_tie"), F.col("text").alias("_text"))
    kept = StructType([source.schema[c] for c in ("doc_id", *metadata, "_tie")])
    schema = StructType(
        [
            *kept.fields,
            StructField("shard", IntegerType()),
            StructField("shard_start", LongType()),
            StructField("n_tokens", LongType()),
            StructField("tokens", ArrayType(IntegerType())),
        ]
    )
    files = max(docs.count() // layout.documents_per_file + 1, _parallelism(docs.sparkSession))
    encoded = (
        source.repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_encoder(tokenizer_json, end_id), schema)
        .drop("_tie")
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")
    _write_shards(docs.sparkSession, path)


def _parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_shards(spark: SparkSession, path: str) -> None:
    """One row per file: its documents, ids and the ids of all files before it (as many rows as files)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.count(F.lit(1)).alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .write.parquet(f"{path}/shards")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token table with ``start``, the ids of all documents before each one.

    Select only the columns needed: a query without ``tokens`` reads no ids, and
    a filter on ``doc_id`` skips row groups and pages through their statistics.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", F.col("start").alias("_file_start"))
    return (
        spark.read.parquet(f"{path}/tokens")
        .join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("_file_start") + F.col("shard_start"))
        .drop("_file_start", "shard_start", "shard")
    )


def _crc32_of_lists(tokens: pa.Array) -> pa.Array:
    ids = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    ends = tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def ids_crc32(tokens: Column) -> Column:
    """Unsigned CRC-32 of a document's ids as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(_crc32_of_lists, "long")(tokens)


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents as token files, read them back, and return where each document lies.

    One row per document: doc_id, start, n_tokens (with the end id) and
    ids_crc32, all taken from the written files.
    """
    path = new_run_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("tokens")).alias("ids_crc32")
    )
