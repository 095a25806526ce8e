"""The daily attendance fact table: one row per user-day with every figure.

login, logout, work_seconds, is_late, late_seconds, samples, active_samples
and idle_samples all come out of one pipeline over the per-instant counts of
:mod:`worktime.operators.idle`, so the log is scanned and shuffled once for
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.operators.daily import KEY, with_lateness, with_work_seconds
from worktime.operators.idle import instant_counts, stretches

FACT_COLUMNS = [
    "username", "work_date", "login", "logout", "work_seconds", "is_late",
    "late_seconds", "samples", "active_samples", "idle_samples",
]


def daily_attendance(log: DataFrame, shift_seconds: int = 9 * 3600, min_idle_samples: int = 6) -> DataFrame:
    return attendance_from_instants(instant_counts(log), shift_seconds, min_idle_samples)


def attendance_from_instants(instants: DataFrame, shift_seconds: int = 9 * 3600,
                             min_idle_samples: int = 6) -> DataFrame:
    """Daily facts from per-instant active/inactive counts (see ``idle.instant_counts``)."""
    qualifies = F.col("samples") >= int(min_idle_samples)
    days = stretches(instants).groupBy(*KEY).agg(
        F.min("first_at").alias("login"),
        F.max("last_at").alias("logout"),
        F.sum("rows").cast("long").alias("samples"),
        F.sum("active_rows").cast("long").alias("active_samples"),
        F.sum(F.when(qualifies, F.col("samples")).otherwise(0)).cast("long").alias("idle_samples"),
    )
    return with_lateness(with_work_seconds(days), shift_seconds).select(*FACT_COLUMNS)
