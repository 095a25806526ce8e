"""Working hours: daily first-to-last spans summed per user, and the net average.

Sums are kept in whole seconds and hours are rounded to hundredths with exact
integer arithmetic, so exact ties always round half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.functions import half_up
from worktime.operators.daily import daily_login_logout, with_work_seconds


def total_work_hundredths(log: DataFrame) -> DataFrame:
    """username, total_h: summed spans in hundredths of an hour; NULL with no timed sample."""
    days = with_work_seconds(daily_login_logout(log)).select("username", "work_seconds")
    everyone = log.select("username", F.lit(None).cast("long").alias("work_seconds"))
    return days.unionByName(everyone).groupBy("username").agg(
        half_up(F.sum("work_seconds") * F.lit(100), 3600).alias("total_h")
    )


def total_work_hours(log: DataFrame) -> DataFrame:
    return total_work_hundredths(log).select(
        "username", (F.col("total_h") / F.lit(100)).alias("total_work_hours")
    )


def idle_lookup(stored_idle: DataFrame) -> DataFrame:
    """username, idle_h: the largest stored idle hours per username, in hundredths.

    Duplicate usernames collapse to one row, so joining on it cannot multiply
    rows.  NULL values are skipped; a user with only NULLs gets NULL.
    """
    return stored_idle.groupBy("username").agg(
        F.round(F.max("idlehours") * F.lit(100)).cast("long").alias("idle_h")
    )


def average_hours(totals: DataFrame, idle: DataFrame, days: int) -> DataFrame:
    """(total - idle) / days per user, half up to two decimals; may be negative.

    ``totals`` has username and total_h; ``idle`` has username and idle_h (both
    in hundredths).  Users only in ``idle`` are dropped; a missing or NULL idle
    value counts as 0.  Usernames match exactly, NULL matching NULL.
    """
    if int(days) <= 0:
        raise ValueError("days must be positive")
    joined = totals.join(
        idle.withColumnRenamed("username", "idle_user"),
        totals["username"].eqNullSafe(F.col("idle_user")),
        "left",
    )
    net = F.col("total_h") - F.coalesce(F.col("idle_h"), F.lit(0))
    return joined.select(
        "username", (half_up(net, int(days)) / F.lit(100)).alias("average_hours")
    )
