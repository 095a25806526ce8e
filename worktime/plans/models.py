"""Learned views of the log: lateness forecast and typical-day clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worktime.config import Params
from worktime.operators import daily, models
from worktime.plans._inputs import activity_log

DEFAULTS = Params()

# Three weeks of history, then the final week of March 2026 to predict.
TRAIN_BEFORE = "2026-03-23"
PREDICT_FROM = "2026-03-23"
PREDICT_TO = "2026-03-29"


def lateness_forecast(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Chance of a late arrival for each user-day of the final week, learned from the weeks before."""
    late = daily.with_lateness(daily.daily_first_login(activity_log(spark, data_dir)), params.shift_seconds)
    return models.lateness_chance(late, TRAIN_BEFORE, PREDICT_FROM, PREDICT_TO)


def typical_day_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users clustered by arrival hour, day length and activity by hour of day."""
    log = activity_log(spark, data_dir)
    facts = daily.with_work_seconds(daily.daily_login_logout(log))
    return models.typical_day_clusters(models.day_shape_features(facts, log), k=k)
