"""Late arrivals, working days and leave per user.

A user-day is late when its earliest sample is strictly after the shift
start.  Per-user reports include every username of the log, also one whose
every time is NULL: such users join the aggregate as neutral rows through a
union, which Spark folds into the same hash aggregate instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import calendar_date, half_up
from worktime.operators.daily import daily_first_login, timed, with_lateness


def late_days(log: DataFrame, shift_seconds: int) -> DataFrame:
    """username, work_date, login, is_late, late_seconds per user-day."""
    return with_lateness(daily_first_login(log), shift_seconds)


def late_totals(log: DataFrame, shift_seconds: int) -> DataFrame:
    """late_count, total_late_seconds, attendance_days and average_late_hours per user.

    average_late_hours = total late seconds / 3600 / late days, rounded half up
    to two decimals exactly; NULL for a user never late.  attendance_days is
    the number of user-days, so leave follows without a second aggregate.
    """
    days = late_days(log, shift_seconds).select(
        "username", "is_late", "late_seconds", F.lit(1).alias("day")
    )
    everyone = log.select(
        "username", F.lit(False).alias("is_late"), F.lit(0).cast("long").alias("late_seconds"),
        F.lit(0).alias("day"),
    )
    totals = days.unionByName(everyone).groupBy("username").agg(
        F.count_if("is_late").cast("long").alias("late_count"),
        F.sum("late_seconds").cast("long").alias("total_late_seconds"),
        F.sum("day").cast("long").alias("attendance_days"),
    )
    return totals.withColumn("average_late_hours", average_late(F.col("total_late_seconds"), F.col("late_count")))


def average_late(total_late_seconds, late_count):
    """Hours late per late day, half up to two decimals; NULL when never late."""
    return F.when(
        late_count > 0,
        half_up(total_late_seconds * F.lit(100), late_count * F.lit(3600)) / F.lit(100),
    )


def working_days(log: DataFrame) -> DataFrame:
    """One row: distinct dates with any timed sample, weekends and stray dates included."""
    return timed(log).agg(F.count_distinct("work_date").cast("long").alias("working_days"))


def attendance_days(log: DataFrame) -> DataFrame:
    """Distinct dates per user; 0 for a user whose every time is NULL."""
    return log.groupBy("username").agg(
        F.count_distinct(calendar_date("datetime")).cast("long").alias("attendance_days")
    )


def leave_days(log: DataFrame) -> DataFrame:
    """Working days minus the user's attendance days.

    The working-day count is a scalar subquery: Spark runs it once and inlines
    the value, so no cross join or single-partition step is needed.
    """
    total = working_days(log).scalar()
    return attendance_days(log).select(
        "username", (total - F.col("attendance_days")).cast("long").alias("leave_days")
    )


def working_date_list(log: DataFrame):
    """Scalar subquery: sorted array of every working date.

    Its size is bounded by the number of distinct calendar dates, which the
    date type itself caps (a few million at most; in practice hundreds).
    """
    return (
        timed(log).select("work_date").distinct()
        .agg(F.array_sort(F.collect_list("work_date")))
        .scalar()
    )


def leave_dates(log: DataFrame) -> DataFrame:
    """Each (username, working date) on which the user has no timed sample."""
    attended = log.groupBy("username").agg(F.collect_set(calendar_date("datetime")).alias("dates"))
    return attended.select(
        "username", F.explode(F.array_except(working_date_list(log), F.col("dates"))).alias("leave_date")
    )


def working_date_index(log: DataFrame) -> DataFrame:
    """work_date and its 1-based place among working dates in calendar order.

    The window has no partition, but it runs over distinct dates only, which
    are bounded by the calendar, never by the log's row count.
    """
    dates = timed(log).select("work_date").distinct()
    return dates.withColumn("date_index", F.row_number().over(Window.orderBy("work_date")))


def late_streaks(log: DataFrame, shift_seconds: int) -> DataFrame:
    """Longest run of consecutive working dates on which the user was late.

    Absence or an on-time day breaks a run; non-working dates are skipped.
    Ties keep the earliest run.  A never-late user gets 0 and NULL.
    """
    index = working_date_index(log)
    late = (
        late_days(log, shift_seconds)
        .where("is_late")
        .join(F.broadcast(index), "work_date")
    )
    by_user = Window.partitionBy("username").orderBy("date_index")
    runs = (
        late.withColumn("island", F.col("date_index") - F.row_number().over(by_user))
        .groupBy("username", "island")
        .agg(F.count(F.lit(1)).alias("length"), F.max("work_date").alias("end"))
    )
    best = runs.groupBy("username").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("end").alias("end"))).alias("best")
    ).select(
        "username",
        (-F.col("best.neg_length")).cast("long").alias("longest_late_streak"),
        F.col("best.end").alias("streak_end"),
    )
    everyone = log.select(
        "username", F.lit(0).cast("long").alias("longest_late_streak"), F.lit(None).cast("date").alias("streak_end")
    )
    return best.unionByName(everyone).groupBy("username").agg(
        F.max("longest_late_streak").alias("longest_late_streak"),
        F.max("streak_end").alias("streak_end"),
    )
