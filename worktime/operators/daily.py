"""Per user and calendar day ("user-day") figures.

Every operator here groups by ``(username, work_date)``.  Grouping is exact on
the stored text of ``username`` and NULL forms one user, as Spark's
``groupBy`` does.  Rows with a NULL ``datetime`` belong to no day and are
ignored.  These are plain hash aggregates, so Spark combines rows map-side
before the shuffle and a user with a large share of the log does not
overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.functions import active_flag, calendar_date, shift_start_at, whole_seconds

KEY = ["username", "work_date"]


def dated_log(log: DataFrame) -> DataFrame:
    """Each sample with its calendar date (NULL for a NULL time)."""
    return log.select("datetime", calendar_date("datetime").alias("work_date"), "username")


def flagged_log(log: DataFrame) -> DataFrame:
    """Each sample marked active (1) or inactive (0)."""
    return log.select("datetime", "username", active_flag().alias("active"))


def timed(log: DataFrame) -> DataFrame:
    """Samples with a time, tagged with their date."""
    return log.where(F.col("datetime").isNotNull()).withColumn("work_date", calendar_date("datetime"))


def daily_first_login(log: DataFrame) -> DataFrame:
    return timed(log).groupBy(*KEY).agg(F.min("datetime").alias("login"))


def daily_login_logout(log: DataFrame) -> DataFrame:
    return timed(log).groupBy(*KEY).agg(
        F.min("datetime").alias("login"), F.max("datetime").alias("logout")
    )


def user_day_facts(log: DataFrame) -> DataFrame:
    """login, logout, samples and active_samples per user-day in one aggregate."""
    return timed(log).groupBy(*KEY).agg(
        F.min("datetime").alias("login"),
        F.max("datetime").alias("logout"),
        F.count(F.lit(1)).alias("samples"),
        F.sum(active_flag()).cast("long").alias("active_samples"),
    )


def with_scheduled_start(days: DataFrame, shift_seconds: int) -> DataFrame:
    return days.withColumn("scheduled_start", shift_start_at("work_date", shift_seconds))


def with_lateness(days: DataFrame, shift_seconds: int) -> DataFrame:
    """Add is_late and late_seconds to frames carrying ``login``.

    Late means strictly after the shift start at full precision; the seconds
    late drop the login's fraction first, so 09:00:00.4 is late by 0 seconds.
    """
    start = shift_start_at("work_date", shift_seconds)
    is_late = F.col("login") > start
    return days.withColumn("is_late", is_late).withColumn(
        "late_seconds",
        F.when(is_late, whole_seconds("login") - whole_seconds(start)).otherwise(F.lit(0)).cast("long"),
    )


def with_work_seconds(days: DataFrame) -> DataFrame:
    """Whole-second span from login to logout (each end's fraction dropped first)."""
    return days.withColumn(
        "work_seconds", (whole_seconds("logout") - whole_seconds("login")).cast("long")
    )


def scheduled_start(log: DataFrame, shift_seconds: int) -> DataFrame:
    return with_scheduled_start(daily_first_login(log), shift_seconds).select(
        "username", "work_date", "login", "scheduled_start"
    )


def daily_late_hours(log: DataFrame, shift_seconds: int) -> DataFrame:
    return with_lateness(daily_first_login(log), shift_seconds).select(
        "username", "work_date", "is_late", "late_seconds",
        (F.col("late_seconds") / F.lit(3600)).alias("late_hours"),
    )


def daily_work_hours(log: DataFrame) -> DataFrame:
    return with_work_seconds(daily_login_logout(log)).select(
        "username", "work_date", "work_seconds",
        (F.col("work_seconds") / F.lit(3600)).alias("work_hours"),
    )


def early_departures(log: DataFrame, shift_end_seconds: int) -> DataFrame:
    """User-days whose last sample is strictly before the shift end, with whole seconds left early.

    The seconds count from the logout with its fraction dropped to the shift end.
    """
    end = shift_start_at("work_date", shift_end_seconds)
    return (
        daily_login_logout(log)
        .where(F.col("logout") < end)
        .select(
            "username", "work_date", "logout",
            (whole_seconds(end) - whole_seconds("logout")).cast("long").alias("early_seconds"),
        )
    )
