"""Sorted reports with a 1-based position column, computed without a single task.

A plain ``row_number()`` over an unpartitioned window moves every row to one
partition.  Here the report is range-partitioned and sorted by Spark's
``orderBy``, each row is tagged with its partition and its index inside it,
and the result is checkpointed so those tags are fixed even if a partition is
recomputed.  Each partition's row count then gives its starting offset; that
table has one row per partition, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktime.sources.workspace import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based place in ``order`` (which should be a total order)."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_id", "_offset")
    )


def sorted_report(df: DataFrame, measure: str, descending: bool) -> DataFrame:
    """position, username, measure ordered by measure (NULLs last) then username (NULL last)."""
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    ranked = with_position(df.select("username", measure), [m, F.col("username").asc_nulls_last()])
    return ranked.select("position", "username", measure)
