"""The trusted log: one spelling per person, one row per sample, impossible rows set aside."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worktime.operators.quality import folded_name

LONGEST_DELAY = timedelta(days=30)  # a row received later than this was stamped by a reset clock
SAMPLE = ("username", "datetime", "host")


def reset_clock() -> Column:
    """True for rows received impossibly long after their sample time."""
    return F.coalesce(F.col("received_at") > F.col("datetime") + F.lit(LONGEST_DELAY), F.lit(False))


def distrust_reason() -> Column:
    """Why a log row is set aside, NULL when it is trusted; the first matching reason wins."""
    return (
        F.when(F.col("datetime").isNull(), "null_time")
        .when(F.col("username").isNull() | (folded_name() == ""), "no_user")
        .when(reset_clock(), "reset_clock")
    )


def set_aside(log: DataFrame) -> DataFrame:
    """The untrusted rows, unchanged, with their ``reason``."""
    return log.withColumn("reason", distrust_reason()).where(F.col("reason").isNotNull())


def trusted_samples(log: DataFrame) -> DataFrame:
    """Trusted rows with folded usernames; copies of a sample are still apart."""
    return log.where(distrust_reason().isNull()).withColumn("username", folded_name())


def trusted_log(log: DataFrame) -> DataFrame:
    """One row per person, time and host, with the readings received last and the number of ``copies``.

    Among copies received at the same moment the largest keyboard reading
    counts, then the largest mouse reading; NULL is smallest and NaN largest.
    The copies are combined before they are shuffled.
    """
    last = F.max(F.struct("received_at", "keyboard", "mouse")).alias("last")
    merged = trusted_samples(log).groupBy(*SAMPLE).agg(last, F.count(F.lit(1)).alias("copies"))
    return merged.select("datetime", "username", "last.keyboard", "last.mouse", "host", "last.received_at", "copies")
