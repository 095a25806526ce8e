"""Arrivals over time: changes of habit, and what was known about a user when a day began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import calendar_date, seconds_of_day, shift_start_at


def arrival_shifts(samples: DataFrame, least_days: int = 5, least_seconds: int = 1800) -> DataFrame:
    """person, change_date and the mean arrival second before and after, for people whose usual arrival changed.

    A person's arrivals, in date order, are split where the squared distances to
    the means of both parts are smallest.  With a and b days in the parts and sums
    A and B, that is where (Ab - Ba)^2 / ab is largest, which decimals compare
    exactly.  ``samples`` has username and datetime.
    """
    days = samples.groupBy("username", calendar_date("datetime").alias("day")).agg(F.min("datetime").alias("login"))
    arrivals = days.select("username", "day", seconds_of_day("login").alias("second"))
    before = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("username")
    splits = arrivals.select(
        "username",
        "day",
        F.count("second").over(before).alias("a"),
        F.coalesce(F.sum("second").over(before), F.lit(0)).alias("sum_a"),
        F.count("second").over(whole).alias("n"),
        F.sum("second").over(whole).alias("total"),
    ).select("username", "day", "a", "sum_a", (F.col("n") - F.col("a")).alias("b"), (F.col("total") - F.col("sum_a")).alias("sum_b"))
    apart = F.abs(F.col("sum_a") * F.col("b") - F.col("sum_b") * F.col("a"))
    # Widths chosen for 15 decimals in the quotient, which tell any two splits of ten years apart.
    square = (apart.cast("decimal(18,0)") * apart.cast("decimal(18,0)")).cast("decimal(33,10)")
    gain = square / (F.col("a") * F.col("b")).cast("decimal(8,0)")
    best = F.max_by(F.struct("day", "a", "sum_a", "b", "sum_b"), F.struct("gain", -F.unix_date("day"))).alias("best")
    found = (
        splits.where((F.col("a") >= least_days) & (F.col("b") >= least_days))
        .withColumn("gain", gain)
        .groupBy("username")
        .agg(best)
        .select("username", "best.*")
    )
    return found.where(apart >= F.lit(least_seconds) * F.col("a") * F.col("b")).select(
        F.col("username").alias("person"),
        F.col("day").alias("change_date"),
        (F.col("sum_a") / F.col("a")).alias("mean_before_second"),
        (F.col("sum_b") / F.col("b")).alias("mean_after_second"),
    )


def arrival_history_as_known(log: DataFrame, shift_seconds: int) -> DataFrame:
    """Per user-day: what earlier days had shown by midnight, from rows received by then, and whether the user came late.

    A date's first known sample can move as rows come in late, so each date is
    turned into changes: on some day it became known, late or not, and on a later
    one an earlier sample may have cleared it.  Running sums over these changes
    give every day's history without joining days with the days before them.
    """
    received = calendar_date("received_at")
    known_on = F.greatest(calendar_date("datetime"), received)
    firsts = log.where(F.col("datetime").isNotNull()).groupBy(
        "username", calendar_date("datetime").alias("day"), F.when(received.isNotNull(), known_on).alias("known_on")
    ).agg(F.min("datetime").alias("login"))
    in_order = Window.partitionBy("username", "day").orderBy(F.col("known_on").asc_nulls_last())
    late = (F.min("login").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) > shift_start_at("day", shift_seconds)).cast("int")
    changes = firsts.select("username", "day", "known_on", late.alias("late"), F.row_number().over(in_order).alias("place")).withColumn(
        "was_late", F.coalesce(F.lag("late").over(in_order), F.lit(0))
    )
    is_first = F.col("place") == 1
    events = changes.where(F.col("known_on").isNotNull()).select(
        "username",
        F.unix_date("known_on").alias("at"),
        is_first.cast("int").alias("known"),
        (F.col("late") - F.col("was_late")).alias("late"),
        F.when(is_first, F.col("day")).alias("seen"),
    )
    # After all rows of a date its lateness is final; min also clears a date that looked late at first.
    asked = changes.groupBy("username", "day").agg((F.min("late") == 1).alias("is_late")).select(
        "username", F.unix_date("day").alias("at"), F.col("day").alias("work_date"), "is_late"
    )
    earlier_days = Window.partitionBy("username").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (
        events.unionByName(asked, allowMissingColumns=True)
        .select(
            "username",
            "work_date",
            F.coalesce(F.sum("known").over(earlier_days), F.lit(0)).alias("known_days"),
            F.coalesce(F.sum("late").over(earlier_days), F.lit(0)).alias("known_late_days"),
            F.max("seen").over(earlier_days).alias("last_known_date"),
            "is_late",
        )
        .where(F.col("work_date").isNotNull())
    )
