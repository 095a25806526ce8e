"""Shuffling a corpus into shards that training jobs read from front to back.

Two passes give every row a random place without ever sorting the corpus as a
whole.  The first scatters rows into buckets by a seeded hash; a bucket holds
few enough rows for one task's memory.  The second draws the order of each
bucket with a Fisher-Yates shuffle and writes the buckets one after another, so
shard 0 holds the first places, shard 1 the next, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worktime.sources.workspace import new_run_dir

SHARDS = 24
SEED = 20260302
BUCKET_BYTES = 256 << 20
MOST_DRAWN = 1 << 21  # rows shuffled at once: 16 MB of places


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders under ``path`` and return the stored rows.

    Row counts of shards differ by one at most.  Files hold ``slot``, the row's
    place in its shard counted from 0, and ``record``, all columns of the row;
    the result has ``shard`` besides.  ``docs`` needs ``doc_id`` and ``text``; other
    columns may have any name.  The order depends on the seed, the rows and the
    number of buckets alone, so a task that is run again writes the same rows.

    NULL ids and texts are values like any other.  Rows with equal id and text
    share a bucket, however many there are: one task places them, in pieces
    that fit its memory.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    rows, volume = docs.agg(F.count(F.lit(1)), size).first()
    buckets = max(tasks, -(-(volume or 0) // bucket_bytes))

    # The hash covers the text too: rows that share only their id are spread.
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    scattered = docs.select(place.alias("place"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record"))
    scattered = scattered.withColumn("bucket", F.pmod("place", F.lit(buckets).cast("long")))
    # Neighbouring buckets go to one task, which then writes to one or two shards only.
    task = F.floor(F.col("bucket") * tasks / buckets).cast("int")
    position = _drawn_places(seed)("bucket", "first", "rows")
    (
        scattered.join(_bucket_starts(scattered), "bucket")
        .repartitionById(tasks, task)
        .sortWithinPartitions("bucket", "place")
        .select(position.alias("position"), "record")
        .select(*_shard_and_slot(F.col("position"), rows, shards), "record")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
    return read_shards(spark, path, docs.schema)


def read_shards(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The stored rows as ``shard``, ``slot`` and ``record``, whose fields are ``columns``."""
    stored = T.StructType().add("slot", "long").add("record", columns).add("shard", "integer")
    return spark.read.schema(stored).parquet(path).select("shard", "slot", "record")


def _bucket_starts(scattered: DataFrame) -> DataFrame:
    """Rows of each bucket and the place of its first one.

    Written, so that Spark knows its size and sends it to all tasks while that
    is small: there is one row for each 256 MB of text.
    """
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    path = new_run_dir(scattered.sparkSession, "shard-buckets")
    counts.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))).write.parquet(path)
    return scattered.sparkSession.read.parquet(path)


def _drawn_places(seed: int):
    """A function of (bucket, first, rows) that deals out the places of each bucket in random order.

    It needs each bucket's rows next to each other.  Only these three numbers leave
    the JVM, no texts.  It counts as not deterministic since a row's place
    depends on the rows before it; Spark then keeps the order below it.
    """

    @F.pandas_udf("long")
    def places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        bucket, done, drawn = None, 0, np.empty(0, np.int64)
        for batch in batches:
            buckets, firsts, sizes = (column.to_numpy() for column in batch)
            found = np.empty(len(buckets), np.int64)
            at = 0
            while at < len(buckets):
                if buckets[at] != bucket:
                    bucket, done, drawn = buckets[at], 0, drawn[:0]
                if not len(drawn):
                    count = min(MOST_DRAWN, sizes[at] - done)
                    order = np.random.default_rng([seed, bucket, done]).permutation(count)
                    drawn, done = firsts[at] + done + order, done + count
                end = min(at + len(drawn), np.searchsorted(buckets, bucket, "right"))
                found[at:end], drawn = drawn[: end - at], drawn[end - at :]
                at = end
            yield pd.Series(found)

    return places.asNondeterministic()


def _shard_and_slot(position: Column, rows: int, shards: int) -> tuple[Column, Column]:
    """Cut ``rows`` places into runs; the first ``rows % shards`` runs are one longer than the others."""
    short, longer = divmod(rows, shards)
    edge = longer * (short + 1)
    in_long = position < edge
    beyond = position - edge
    shard = F.when(in_long, F.floor(position / (short + 1))).otherwise(longer + F.floor(beyond / max(short, 1)))
    slot = F.when(in_long, position % (short + 1)).otherwise(beyond % max(short, 1))
    return shard.cast("int").alias("shard"), slot.cast("long").alias("slot")


def shard_report(docs: DataFrame) -> DataFrame:
    """Shuffle ``docs`` into shards and say for every stored row where it lies.

    ``size`` is the UTF-8 length of the text plus 8, ``text_crc32`` the text's
    checksum as read from the files; NULL text counts as empty.
    """
    stored = write_shards(docs.select("doc_id", "text"), f"{new_run_dir(docs.sparkSession, 'shards')}/shards")
    text = F.coalesce("record.text", F.lit(""))
    return stored.select(
        "record.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
