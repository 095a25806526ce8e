"""A keyed Parquet table that batches are merged into.

Every batch (a load, or a stream's micro-batch) is one partition of an ordinary
Parquet table, ``_batch=<id>``, and replaces that partition as a whole.  A batch
that is run again therefore changes nothing.  Readers bring the versions of a
key together with an aggregate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
PRESENT = "_present"
FEW_KEYS = 1_000_000  # the hashes of so many keys (tens of MB) are sent to every task to pick the stored rows


@dataclass(frozen=True)
class KeyedTable:
    """Table at ``path`` with the columns of ``schema`` (as DDL), keyed by ``keys``.

    With ``combine`` (an aggregate for every column that is no key), versions
    of a key add up.  Without it the newest batch replaces all rows of the keys
    it wrote, and a key may have several rows.  Files are sorted by the date or
    time column ``sorted_by``, so reading some days skips the rest.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: str
    sorted_by: str
    combine: dict[str, Callable[[str], Column]] | None = None

    @property
    def columns(self) -> list[str]:
        return T.StructType.fromDDL(self.schema).names

    def write(self, rows: DataFrame, batch_id: int, replaced_keys: DataFrame | None = None) -> None:
        """Store a batch's ``rows``, in place of what an earlier attempt at this batch stored.

        Keys in ``replaced_keys`` without any row in ``rows`` end up empty.
        """
        rows = rows.select(*self.columns, F.lit(True).alias(PRESENT))
        if replaced_keys is not None:
            emptied = matching(replaced_keys.select(*self.keys).distinct(), rows.select(*self.keys), "left_anti")
            rows = rows.unionByName(emptied.withColumn(PRESENT, F.lit(False)), allowMissingColumns=True)
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .sortWithinPartitions(BATCH, self.sorted_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PRESENT} boolean, {BATCH} bigint").parquet(self.path)

    def _settled(self, versions: DataFrame) -> DataFrame:
        """The rows that hold after all ``versions``."""
        if self.combine:
            return versions.groupBy(*self.keys).agg(*[how(c).alias(c) for c, how in self.combine.items()]).select(*self.columns)
        newest = F.max(BATCH).over(Window.partitionBy(*self.keys))
        latest = versions.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest"))
        return latest.where(F.col(PRESENT)).select(*self.columns)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._settled(self._stored())

    def written(self, batch_id: int) -> DataFrame:
        """The rows that one batch stored."""
        return self._stored().where((F.col(BATCH) == batch_id) & F.col(PRESENT)).select(*self.columns)

    def _on_days(self, wanted: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """All versions, up to a batch, on the days of ``wanted``, and the number of rows in ``wanted``.

        Only files that may hold one of these days are read; their number is
        that of days in the calendar at most.
        """
        days = {r[0]: r[1] for r in wanted.groupBy(self.sorted_by).count().collect()}
        day = F.col(self.sorted_by)
        on_days = day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False))
        return self._stored().where((F.col(BATCH) <= batch_id) & on_days), sum(days.values())

    def versions(self, wanted: DataFrame, batch_id: int) -> DataFrame:
        """All stored versions, up to a batch, of rows that match ``wanted`` in its columns (``sorted_by`` among them).

        Rows of the batch itself have its id in ``_batch``, all others a smaller one.
        """
        return matching(self._on_days(wanted, batch_id)[0], wanted, "left_semi")

    def versions_around(self, wanted: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`versions`, but possibly with other rows of the same days.

        Up to ``FEW_KEYS`` wanted keys go to every task, as hashes, so that few
        rows are passed on for nothing.  More would have to be joined by shuffling
        all rows of their days, so then the caller gets these rows as they are.
        """
        versions, keys = self._on_days(wanted, batch_id)
        if keys > FEW_KEYS:
            return versions
        key = F.xxhash64(*wanted.columns)
        return versions.withColumn("_key", key).join(F.broadcast(wanted.select(key.alias("_key"))), "_key", "left_semi").drop("_key")

    def read_touched(self, groups: DataFrame, batch_id: int) -> DataFrame:
        """The rows, as they are after a batch, of all ``groups`` (some of the keys) that the batch wrote to.

        For tables with ``combine``.  Rows are shuffled once, by group; windows and aggregates by group need no further shuffle.
        """
        group = groups.columns
        settled = self.versions_around(groups, batch_id).repartition(*group).groupBy(*self.keys).agg(
            *[how(c).alias(c) for c, how in self.combine.items()], F.max(BATCH).alias("_newest")
        )
        # In the order of the keys, so that later windows over a group find it sorted.
        whole = Window.partitionBy(*group).orderBy(*[k for k in self.keys if k not in group])
        newest = F.max("_newest").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return settled.withColumn("_newest", newest).where(F.col("_newest") == batch_id).select(*self.columns)

    def read_matching(self, wanted: DataFrame, batch_id: int) -> DataFrame:
        """The rows that match ``wanted`` in its columns, as they are after a batch."""
        return self._settled(self.versions(wanted, batch_id))

    def rewrite(self, path: str, batch_id: int) -> KeyedTable:
        """A copy at ``path`` with the current rows as one batch, for a table that many small batches made slow to read.

        A stream goes on with the copy if ``batch_id`` is the last one it finished.
        """
        copy = replace(self, path=path)
        copy.write(self.read(), batch_id)
        return copy


def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the columns of ``keys``, NULL equal to NULL."""
    renamed = keys.select(*[F.col(k).alias("_k_" + k) for k in keys.columns]).distinct()
    return rows.join(renamed, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col("_k_" + k)) for k in keys.columns]), how)
