"""Calendar roll-ups of user-days: weeks, weekdays, hours of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktime.functions import active_flag, half_up


def iso_weekday(d) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, iso_weekday(d) - 1)


def weekly_work_hours(days: DataFrame) -> DataFrame:
    """Per user and Monday-based week: days present and summed spans (hours, two decimals).

    ``days`` carries username, work_date and work_seconds.
    """
    return days.groupBy("username", week_start("work_date").alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("days_present"),
        (half_up(F.sum("work_seconds") * F.lit(100), 3600) / F.lit(100)).alias("work_hours"),
    )


def weekly_lateness(days: DataFrame) -> DataFrame:
    """Per user and week: late days and late hours (two decimals); days carry is_late, late_seconds."""
    return days.groupBy("username", week_start("work_date").alias("week_start")).agg(
        F.count_if("is_late").cast("long").alias("late_count"),
        (half_up(F.sum("late_seconds") * F.lit(100), 3600) / F.lit(100)).alias("late_hours"),
    )


def late_count_by_weekday(days: DataFrame) -> DataFrame:
    return (
        days.groupBy(iso_weekday("work_date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("user_days"),
            F.count_if("is_late").cast("long").alias("late_days"),
        )
        .withColumn("late_share", F.col("late_days") / F.col("user_days"))
    )


def hourly_activity_profile(log: DataFrame) -> DataFrame:
    """Per user and hour of day: samples, active samples, active share."""
    return (
        log.where(F.col("datetime").isNotNull())
        .groupBy("username", F.hour("datetime").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("samples"),
            F.sum(active_flag()).cast("long").alias("active_samples"),
        )
        .withColumn("active_share", F.col("active_samples") / F.col("samples"))
    )
