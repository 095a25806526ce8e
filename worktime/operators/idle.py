"""Idle time: runs of consecutive inactive samples within a user-day.

A user-day's samples are ordered by time, active before inactive at equal
times; repeated rows are separate samples.  A *stretch* is a maximal run of
inactive samples; a stretch of at least ``min_idle_samples`` is an idle run
and counts in full.  Time gaps do not break a stretch; a new date does.

Rather than sorting every raw row of a user-day in one window partition (a
shared account can own a large slice of a day), the log is first collapsed to
one row per ``(username, work_date, datetime)`` carrying how many active and
inactive samples share that instant.  That aggregate combines map-side, so
the window afterwards sees at most one row per distinct instant.  In time
order the sequence at one instant is ``a`` ones then ``i`` zeros, so a stretch
is broken exactly at instants with ``a > 0``: numbering those instants with a
running count gives every stretch an id, and its length is the sum of ``i``
over the id.  The later per-stretch and per-day aggregates reuse the window's
partitioning and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import active_flag, half_up
from worktime.operators.daily import KEY, timed


def instant_counts(log: DataFrame) -> DataFrame:
    """One row per user-day instant with its active and inactive sample counts."""
    flag = active_flag()
    return timed(log).groupBy("username", "work_date", "datetime").agg(
        F.sum(flag).cast("long").alias("active_n"),
        F.sum(1 - flag).cast("long").alias("inactive_n"),
    )


def stretches(instants: DataFrame) -> DataFrame:
    """Every maximal inactive stretch per user-day, including empty ones.

    Columns: username, work_date, stretch, samples, run_start, run_end, and
    first_at, last_at, rows, active_rows of the instants in the stretch, from
    which whole-day figures follow without another pass.  Each
    user-day has at least one row (``samples`` 0 when it has no inactive
    sample before its first active one, or none at all).
    """
    order = Window.partitionBy(*KEY).orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    numbered = instants.withColumn(
        "stretch", F.sum(F.when(F.col("active_n") > 0, 1).otherwise(0)).over(order)
    )
    inactive_at = F.when(F.col("inactive_n") > 0, F.col("datetime"))
    return numbered.groupBy("username", "work_date", "stretch").agg(
        F.sum("inactive_n").alias("samples"),
        F.min(inactive_at).alias("run_start"),
        F.max(inactive_at).alias("run_end"),
        F.min("datetime").alias("first_at"),
        F.max("datetime").alias("last_at"),
        F.sum(F.col("active_n") + F.col("inactive_n")).alias("rows"),
        F.sum("active_n").alias("active_rows"),
    )


def idle_runs(log: DataFrame, min_idle_samples: int = 6) -> DataFrame:
    """Each idle run with its first and last sample time and length."""
    return (
        stretches(instant_counts(log))
        .where(F.col("samples") >= int(min_idle_samples))
        .select("username", "work_date", "run_start", "run_end", "samples")
    )


def daily_idle_samples(log: DataFrame, min_idle_samples: int = 6) -> DataFrame:
    """Idle samples and idle runs per user-day; days without a run give 0."""
    return idle_samples_of(stretches(instant_counts(log)), min_idle_samples)


def idle_samples_of(stretch_df: DataFrame, min_idle_samples: int) -> DataFrame:
    qualifies = F.col("samples") >= int(min_idle_samples)
    return stretch_df.groupBy(*KEY).agg(
        F.sum(F.when(qualifies, F.col("samples")).otherwise(0)).cast("long").alias("idle_samples"),
        F.count_if(qualifies).cast("long").alias("runs"),
    )


def longest_idle_run(log: DataFrame) -> DataFrame:
    """Longest inactive stretch per user-day, with no minimum length."""
    return stretches(instant_counts(log)).groupBy(*KEY).agg(
        F.max("samples").cast("long").alias("longest_inactive")
    )


def idle_hundredths(idle_samples, sample_minutes: int):
    """Idle hours in hundredths: samples x minutes / 60, rounded half up exactly."""
    return half_up(F.col(idle_samples) * F.lit(int(sample_minutes) * 100), 60)


def daily_idle_hours(log: DataFrame, min_idle_samples: int = 6, sample_minutes: int = 5) -> DataFrame:
    return daily_idle_samples(log, min_idle_samples).select(
        "username", "work_date",
        (idle_hundredths("idle_samples", sample_minutes) / F.lit(100)).alias("idle_hours"),
    )


def idle_hours_by_user(log: DataFrame, min_idle_samples: int = 6, sample_minutes: int = 5) -> DataFrame:
    """Sum of each user's rounded daily idle hours; every log user appears, 0 if never idle.

    Users whose every time is NULL have no day; they join the sum as a zero row
    through a union rather than a join, which Spark folds into the same
    aggregate.
    """
    daily = daily_idle_samples(log, min_idle_samples).select(
        "username", idle_hundredths("idle_samples", sample_minutes).alias("h")
    )
    everyone = log.select("username", F.lit(0).cast("long").alias("h"))
    return daily.unionByName(everyone).groupBy("username").agg(
        (F.sum("h") / F.lit(100)).alias("idle_hours")
    )


def daily_activity_sequence(log: DataFrame) -> DataFrame:
    """The ordered 0/1 flags of each user-day as an array.

    Built from the per-instant counts, so the collected list holds one entry
    per distinct instant; the array itself has one element per sample.
    """
    entries = F.array_sort(F.collect_list(F.struct("datetime", "active_n", "inactive_n")))
    expanded = F.flatten(
        F.transform(
            entries,
            lambda e: F.concat(
                F.array_repeat(F.lit(1), e["active_n"].cast("int")),
                F.array_repeat(F.lit(0), e["inactive_n"].cast("int")),
            ),
        )
    )
    return instant_counts(log).groupBy(*KEY).agg(expanded.alias("flags"))
