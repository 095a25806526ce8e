"""Work shifts: samples without a long gap between them, whatever the date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import whole_seconds

MAX_GAP = timedelta(hours=4)


def unbroken_spans(log: DataFrame, keys: tuple[str, ...], max_gap: timedelta = MAX_GAP) -> DataFrame:
    """``keys``, span_start, span_end and samples: samples of equal keys without a gap above ``max_gap``.

    Samples without a time are ignored.  The log is first collapsed to one row
    per key and instant, so a shared account's many rows never meet in one window.
    """
    instants = log.where(F.col("datetime").isNotNull()).groupBy(*keys, "datetime").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*keys).orderBy("datetime")
    starts = F.col("datetime") > F.col("before") + F.lit(max_gap)
    numbered = instants.withColumn("before", F.lag("datetime").over(order)).withColumn(
        "span", F.count_if(starts).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = numbered.groupBy(*keys, "span").agg(
        F.min("datetime").alias("span_start"), F.max("datetime").alias("span_end"), F.sum("n").alias("samples")
    )
    return spans.drop("span")


def work_shifts(log: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """One row per shift; a sample more than ``max_gap`` after the one before it starts a new one."""
    seconds = (whole_seconds("span_end") - whole_seconds("span_start")).cast("long")
    return unbroken_spans(log, ("username",), max_gap).select(
        "username",
        F.col("span_start").alias("shift_start"),
        F.col("span_end").alias("shift_end"),
        seconds.alias("work_seconds"),
        "samples",
    )


def working_time_breaches(shifts: DataFrame, least_rest: timedelta = timedelta(hours=11),
                          longest_week: timedelta = timedelta(hours=48)) -> DataFrame:
    """username, rule, period_start, period_end, hours for every breach of two working-time limits.

    ``short_rest``: too little time between a shift and the next one.
    ``long_week``: shifts that start in one Monday-based week last too long
    together.  ``shifts`` are those of :func:`work_shifts`.
    """
    following = F.lead("shift_start").over(Window.partitionBy("username").orderBy("shift_start"))
    rest = (whole_seconds("period_end") - whole_seconds("period_start")).alias("seconds")
    short = (
        shifts.select("username", F.col("shift_end").alias("period_start"), following.alias("period_end"))
        .select("username", F.lit("short_rest").alias("rule"), "period_start", "period_end", rest)
        .where(F.col("seconds") < int(least_rest.total_seconds()))
    )
    monday = F.to_date(F.date_trunc("week", F.to_date("shift_start")))
    long = (
        shifts.groupBy("username", monday.alias("monday"))
        .agg(F.sum("work_seconds").alias("seconds"))
        .where(F.col("seconds") > int(longest_week.total_seconds()))
        .select(
            "username",
            F.lit("long_week").alias("rule"),
            F.col("monday").cast("timestamp_ntz").alias("period_start"),
            F.date_add("monday", 7).cast("timestamp_ntz").alias("period_end"),
            "seconds",
        )
    )
    return short.unionByName(long).select(
        "username", "rule", "period_start", "period_end", (F.col("seconds") / F.lit(3600)).alias("hours")
    )
