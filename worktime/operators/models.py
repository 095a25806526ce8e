"""Learned views of attendance: lateness chances and typical-day clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.functions import is_active, seconds_of_day
from worktime.operators.calendar import iso_weekday


def lateness_chance(late_days: DataFrame, train_before: str, predict_from: str, predict_to: str,
                    user_weight: float = 4.0, weekday_weight: float = 3.0) -> DataFrame:
    """Chance each user is late on each user-day of a prediction period.

    Only user-days dated before ``train_before`` are learned from.  The chance
    shrinks estimates toward broader ones (empirical Bayes): the overall
    weekday late rate, then the user's own rate with ``user_weight`` pseudo
    days of the weekday rate, then the user's rate on that weekday with
    ``weekday_weight`` pseudo days of the user's rate.  A user or weekday with
    no history falls back to the broader rate, so the chance is never NULL.

    ``late_days`` carries username, work_date and is_late.
    """
    days = late_days.withColumn("weekday", iso_weekday("work_date")).withColumn(
        "late", F.col("is_late").cast("double")
    )
    train = days.where(F.col("work_date") < F.lit(train_before).cast("date"))
    target = days.where(
        (F.col("work_date") >= F.lit(predict_from).cast("date"))
        & (F.col("work_date") <= F.lit(predict_to).cast("date"))
    )
    overall = train.agg(F.avg("late").alias("p")).scalar()
    by_weekday = train.groupBy("weekday").agg(F.sum("late").alias("wl"), F.count(F.lit(1)).alias("wn"))
    by_user = train.groupBy("username").agg(F.sum("late").alias("ul"), F.count(F.lit(1)).alias("un"))
    by_user_weekday = train.groupBy("username", "weekday").agg(
        F.sum("late").alias("uwl"), F.count(F.lit(1)).alias("uwn")
    )
    u = by_user.withColumnRenamed("username", "u_user")
    uw = by_user_weekday.withColumnRenamed("username", "uw_user").withColumnRenamed("weekday", "uw_weekday")
    scored = (
        target.join(by_weekday, "weekday", "left")
        .join(u, target["username"].eqNullSafe(F.col("u_user")), "left")
        .join(
            uw,
            target["username"].eqNullSafe(F.col("uw_user")) & (target["weekday"] == F.col("uw_weekday")),
            "left",
        )
    )
    base = F.coalesce(F.col("wl") / F.col("wn"), F.coalesce(overall, F.lit(0.5)))
    user_rate = (F.coalesce(F.col("ul"), F.lit(0.0)) + user_weight * base) / (
        F.coalesce(F.col("un"), F.lit(0)) + user_weight
    )
    user_weekday_rate = (F.coalesce(F.col("uwl"), F.lit(0.0)) + weekday_weight * user_rate) / (
        F.coalesce(F.col("uwn"), F.lit(0)) + weekday_weight
    )
    return scored.select(
        "username", "work_date", user_weekday_rate.cast("double").alias("p_late"), "is_late"
    )


def day_shape_features(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Per user: mean arrival hour, mean span hours, and how their active samples spread over the hours of a day.

    ``facts`` carries username, login and work_seconds per user-day.
    """
    per_user = facts.groupBy("username").agg(
        (F.avg(seconds_of_day("login")) / F.lit(3600)).alias("arrival_hour"),
        (F.avg("work_seconds") / F.lit(3600)).alias("span_hours"),
    )
    timed = log.where(F.col("datetime").isNotNull())
    active = is_active().cast("int")
    hourly = (
        timed.withColumn("h", F.hour("datetime"))
        .groupBy("username")
        .pivot("h", list(range(24)))
        .agg(F.sum(active))
    )
    total = sum(F.coalesce(F.col(f"`{h}`"), F.lit(0)) for h in range(24))
    shares = hourly.select(
        "username", *[F.coalesce(F.try_divide(F.coalesce(F.col(f"`{h}`"), F.lit(0)), total), F.lit(0.0)).alias(f"share_{h:02d}") for h in range(24)]
    )
    return per_user.join(shares.withColumnRenamed("username", "s_user"),
                         per_user["username"].eqNullSafe(F.col("s_user"))).drop("s_user")


def typical_day_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users by the shape of their day with MLlib k-means on standardized features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    inputs = ["arrival_hour", "span_hours"] + [f"share_{h:02d}" for h in range(24)]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=int(k), seed=int(seed), featuresCol="features", predictionCol="cluster"),
    ])
    # k-means passes over the features once per iteration; keep them cached
    # instead of recomputing the log pipeline each time.
    cached = features.persist()
    model = pipeline.fit(cached)
    cached.unpersist()
    return model.transform(features).select(
        "username", F.col("cluster").cast("int").alias("cluster"), "arrival_hour", "span_hours"
    )
