"""Applications at the exporting site: active time in each, and the paths people take from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import is_active
from worktime.sources.workspace import new_run_dir


def application_usage(export: DataFrame, sample_minutes: int = 5) -> DataFrame:
    """Active samples, hours and users per team and application, and the application's share of its team.

    A sample is a session and its number in it, so rows exported twice count
    once.  NULL teams and applications are values of their own.
    """
    used = export.where(is_active()).groupBy("team", "active_app").agg(
        F.count_distinct(F.struct("session_id", "sample_seq")).alias("active_samples"),
        F.count_distinct("user_name").alias("users"),
    )
    team = F.sum("active_samples").over(Window.partitionBy("team"))
    return used.select(
        "team",
        "active_app",
        "active_samples",
        (F.col("active_samples") * F.lit(int(sample_minutes)) / F.lit(60)).alias("active_hours"),
        "users",
        (F.col("active_samples") / team).alias("team_share"),
    )


def application_paths(export: DataFrame, least_sessions: int = 2, least_percent: int = 10) -> DataFrame:
    """path, sessions: applications used directly one after another in many sessions.

    Every part of a frequent path is frequent itself.  So paths grow by one step
    at a time, and only where both the path without its last and without its
    first step are frequent.  A session's steps shrink from length to length; they
    are written each time, so a long search has no long lineage.  The number of
    frequent paths is bounded by the length of sessions, not by their number.
    """
    spark = export.sparkSession
    folder = new_run_dir(spark, "application-paths")
    in_session = Window.partitionBy("session_id").orderBy("place")
    samples = export.where(is_active() & F.col("active_app").isNotNull()).groupBy("session_id", F.col("sample_seq").alias("place"))
    changed = ~F.col("app").eqNullSafe(F.col("app_before"))
    occurrences = (
        samples.agg(F.min("active_app").alias("app"))
        .withColumn("app_before", F.lag("app").over(in_session))
        .where(changed)
        .select("session_id", F.row_number().over(in_session).alias("place"), F.array("app").alias("path"))
    )
    total = export.agg(F.count_distinct("session_id")).first()[0]
    enough = (F.col("sessions") >= least_sessions) & (F.col("sessions") * 100 >= least_percent * total)
    found = spark.createDataFrame([], "path array<string>, sessions bigint")
    length = 1
    while True:
        length += 1
        next_place, next_path = (F.lead(c).over(in_session) for c in ("place", "path"))
        longer = (
            occurrences.select("session_id", "place", "path", next_place.alias("next_place"), next_path.alias("next_path"))
            .where(F.col("next_place") == F.col("place") + 1)
            .select("session_id", "place", F.concat("path", F.slice("next_path", -1, 1)).alias("path"))
        )
        longer.write.parquet(f"{folder}/steps-{length}")
        longer = spark.read.parquet(f"{folder}/steps-{length}")
        counts = longer.groupBy("path").agg(F.count_distinct("session_id").alias("sessions")).where(enough)
        counts.write.parquet(f"{folder}/paths-{length}")
        frequent = spark.read.parquet(f"{folder}/paths-{length}")
        if frequent.isEmpty():
            return found
        found = found.unionByName(frequent)
        occurrences = longer.join(frequent, "path", "left_semi")
