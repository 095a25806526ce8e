"""How many people are present: the daily peak, and stored daily summaries for weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worktime.functions import calendar_date
from worktime.operators.shifts import unbroken_spans

SKETCH_BITS = 14  # 16 KB a day for any number of users; the standard error is 0.8%


def peak_presence(log: DataFrame) -> DataFrame:
    """work_date, peak_users, peak_start: the most users present at one moment of each date, and when first.

    A user is present from the first to the last sample of a shift, both moments
    included.  The count is a running sum over arrivals and departures.  A date
    has as many of them as users, so the sum is cut into minutes: one small
    table tells how many are present when each minute begins, and the events of
    a minute are summed on their own.
    """
    shifts = unbroken_spans(log.where(F.col("username").isNotNull()), ("username",))
    days = shifts.select(
        "span_start",
        "span_end",
        F.explode(F.sequence(calendar_date("span_start"), calendar_date("span_end"))).alias("work_date"),
    )
    midnight = F.col("work_date").cast("timestamp_ntz")
    arrival = F.struct(F.greatest("span_start", midnight).alias("at"), F.lit(1).alias("came"), F.lit(0).alias("left"))
    departure = F.when(
        calendar_date("span_end") == F.col("work_date"),
        F.struct(F.col("span_end").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("left")),
    )
    moments = (
        days.select("work_date", F.explode(F.array(arrival, departure)).alias("event"))
        .where(F.col("event").isNotNull())
        .groupBy("work_date", "event.at")
        .agg(F.sum("event.came").alias("came"), F.sum("event.left").alias("left"))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    earlier_minutes = Window.partitionBy("work_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        moments.groupBy("work_date", "minute")
        .agg(F.sum(F.col("came") - F.col("left")).alias("change"))
        .select("work_date", "minute", F.coalesce(F.sum("change").over(earlier_minutes), F.lit(0)).alias("before"))
    )
    order = Window.partitionBy("work_date", "minute").orderBy("at")
    came = F.sum("came").over(order.rowsBetween(Window.unboundedPreceding, 0))
    gone = F.coalesce(F.sum("left").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    present = moments.join(minutes, ["work_date", "minute"]).withColumn("present", F.col("before") + came - gone)
    # The smallest pair of (-present, at) is the first moment with the most users.
    peak = F.min(F.struct((-F.col("present")).alias("absent"), "at")).alias("peak")
    return present.groupBy("work_date").agg(peak).select(
        "work_date", (-F.col("peak.absent")).alias("peak_users"), F.col("peak.at").alias("peak_start")
    )


def store_daily_presence(log: DataFrame, path: str) -> None:
    """Add a summary of each date's users to the table at ``path``.

    A summary is a sketch of fixed size.  A date may have several, from several
    runs, and storing the same rows twice does no harm: sketches of the same
    users add up to themselves.
    """
    known = log.where(F.col("datetime").isNotNull() & F.col("username").isNotNull())
    sketches = known.groupBy(calendar_date("datetime").alias("work_date")).agg(
        F.hll_sketch_agg("username", SKETCH_BITS).alias("users")
    )
    sketches.write.mode("append").parquet(path)


def presence_by_period(spark: SparkSession, path: str) -> DataFrame:
    """period, period_start, days, approx_users per week and month, from the stored summaries alone."""
    day = F.col("work_date")
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, day)).alias("period_start")) for p in ("week", "month")
    ])
    return (
        spark.read.schema("work_date date, users binary").parquet(path)
        .withColumn("p", F.explode(periods))
        .groupBy("p.period", "p.period_start")
        .agg(
            F.count_distinct("work_date").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users"),
        )
    )
