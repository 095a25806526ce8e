"""Keeping stored daily attendance current as rows arrive late.

There are two tables for two ways to maintain them.  The dated table is
partitioned by ``work_date``, and a backfill recomputes and replaces whole dates.
The keyed table takes increments: each writes only the user-days it touched.
Both steps depend on the log alone, so one that was interrupted is simply run again.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.functions import calendar_date
from worktime.operators.attendance import FACT_COLUMNS, attendance_from_instants, daily_attendance
from worktime.operators.daily import KEY
from worktime.operators.idle import instant_counts
from worktime.sources.keyed import KeyedTable, matching

FACT_SCHEMA = (
    "username string, login timestamp_ntz, logout timestamp_ntz, work_seconds bigint, is_late boolean, "
    "late_seconds bigint, samples bigint, active_samples bigint, idle_samples bigint, work_date date"
)


def _by_date(facts: DataFrame):
    """A writer of one folder per date; Spark splits large dates over tasks and gathers small ones."""
    return facts.hint("rebalance", "work_date").write.partitionBy("work_date")


def write_daily_table(facts: DataFrame, table_path: str) -> None:
    """Store daily facts as a new table partitioned by work_date."""
    _by_date(facts).parquet(table_path)


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The dated table's facts, without the rows that mark backfilled dates."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_path).where("samples > 0").select(*FACT_COLUMNS)


def on_dates(log: DataFrame, first: str | date, last: str | date) -> DataFrame:
    """Log rows whose calendar date lies in [first, last], as a range on datetime so it reaches the scan."""
    lo = F.lit(first).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    return log.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))


def on_any_date(log: DataFrame, dates: list[date]) -> DataFrame:
    """Log rows of the listed dates; neighbouring dates form one range on datetime, so that the filter reaches the scan."""
    runs: list[list[date]] = []
    for day in sorted(dates):
        if runs and day - runs[-1][1] == timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    time = F.col("datetime")
    inside = [
        (time >= F.lit(first).cast("timestamp_ntz")) & (time < F.lit(last + timedelta(days=1)).cast("timestamp_ntz"))
        for first, last in runs
    ]
    return log.where(reduce(Column.__or__, inside, F.lit(False)))


def backfill(spark: SparkSession, log: DataFrame, table_path: str, first: str, last: str,
             shift_seconds: int, min_idle_samples: int) -> None:
    """Recompute daily attendance for dates in [first, last] from ``log`` and replace those dates.

    Every date of the range gets a marker row without samples, so a date that
    has no user-days any more is replaced as well.
    """
    fresh = daily_attendance(on_dates(log, first, last), shift_seconds, min_idle_samples)
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    markers = spark.range(1).select(F.explode(days).alias("work_date"), F.lit(0).cast("long").alias("samples"))
    (
        _by_date(fresh.unionByName(markers, allowMissingColumns=True))
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(table_path)
    )


def keyed_attendance(spark: SparkSession, table_path: str) -> KeyedTable:
    """The table of daily facts that increments are merged into."""
    return KeyedTable(spark, table_path, tuple(KEY), FACT_SCHEMA, "work_date")


def merge_increment(table: KeyedTable, log: DataFrame, increment: DataFrame, load_id: int,
                    shift_seconds: int, min_idle_samples: int) -> None:
    """Merge newly received rows into the stored table as load ``load_id``.

    Only user-days with increment rows are recomputed, from all of their rows
    in ``log``, of which only the increment's own dates are read.
    """
    days = increment.where(F.col("datetime").isNotNull()).select("username", calendar_date("datetime").alias("work_date"))
    touched = days.distinct().persist()
    try:
        dates = [r.work_date for r in touched.select("work_date").distinct().collect()]
        affected = matching(instant_counts(on_any_date(log, dates)), touched, "left_semi")
        table.write(attendance_from_instants(affected, shift_seconds, min_idle_samples), load_id)
    finally:
        touched.unpersist()


def restated_days(log: DataFrame, grace_days: int = 2) -> DataFrame:
    """User-days whose login or logout changed through rows received after the day after.

    The cutoff is midnight ``grace_days`` after the work date; early values use
    only rows received before it.
    """
    rows = log.where(F.col("datetime").isNotNull()).withColumn("work_date", calendar_date("datetime"))
    cutoff = F.date_add("work_date", int(grace_days)).cast("timestamp_ntz")
    early = F.when(F.col("received_at") < cutoff, F.col("datetime"))
    days = rows.groupBy("username", "work_date").agg(
        F.min(early).alias("early_login"),
        F.max(early).alias("early_logout"),
        F.min("datetime").alias("login"),
        F.max("datetime").alias("logout"),
    )
    changed = ~F.col("early_login").eqNullSafe(F.col("login")) | ~F.col("early_logout").eqNullSafe(F.col("logout"))
    return days.where(changed)
