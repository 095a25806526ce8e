"""Every per-user attendance measure from one daily fact frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.functions import half_up
from worktime.operators.idle import idle_hundredths
from worktime.operators.lateness import average_late

SUMMARY_COLUMNS = [
    "username", "idle_hours", "total_work_hours", "late_count",
    "average_late_hours", "leave_days", "average_hours",
]


def per_user_totals(facts: DataFrame, log: DataFrame, sample_minutes: int) -> DataFrame:
    """Fold daily facts into per-user sums (every log username appears).

    Columns: username, idle_h, work_seconds, late_count, total_late_seconds,
    attendance_days.  Hundredths and seconds stay integers until the end.
    """
    days = facts.select(
        "username",
        idle_hundredths("idle_samples", sample_minutes).alias("idle_h"),
        "work_seconds",
        F.col("is_late"),
        "late_seconds",
        F.lit(1).alias("day"),
    )
    everyone = log.select(
        "username",
        F.lit(0).cast("long").alias("idle_h"),
        F.lit(None).cast("long").alias("work_seconds"),
        F.lit(False).alias("is_late"),
        F.lit(0).cast("long").alias("late_seconds"),
        F.lit(0).alias("day"),
    )
    return days.unionByName(everyone).groupBy("username").agg(
        F.sum("idle_h").cast("long").alias("idle_h"),
        F.sum("work_seconds").cast("long").alias("work_seconds"),
        F.count_if("is_late").cast("long").alias("late_count"),
        F.sum("late_seconds").cast("long").alias("total_late_seconds"),
        F.sum("day").cast("long").alias("attendance_days"),
    )


def attendance_summary(totals: DataFrame, working_days, days: int) -> DataFrame:
    """The summary row per user from :func:`per_user_totals`.

    ``working_days`` is a column (typically a scalar subquery) with the number
    of distinct dates in the log.  average_hours nets the computed idle hours.
    """
    total_h = half_up(F.col("work_seconds") * F.lit(100), 3600)
    return totals.select(
        "username",
        (F.col("idle_h") / F.lit(100)).alias("idle_hours"),
        (total_h / F.lit(100)).alias("total_work_hours"),
        "late_count",
        average_late(F.col("total_late_seconds"), F.col("late_count")).alias("average_late_hours"),
        (working_days - F.col("attendance_days")).cast("long").alias("leave_days"),
        (half_up(total_h - F.col("idle_h"), int(days)) / F.lit(100)).alias("average_hours"),
    )
