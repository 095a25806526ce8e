"""Loading the stored tables in the layouts the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worktime.sources.log import activity_columns
from worktime.sources.tables import ACTIVITY_EXPORT, ACTIVITY_LOG, STORED_IDLE, read_table


def activity_log(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The database log in canonical columns (plus ``extra`` ones such as host)."""
    return activity_columns(read_table(spark, data_dir, ACTIVITY_LOG), extra)


def raw_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_LOG)


def activity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACTIVITY_EXPORT)


def stored_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_IDLE).select("username", "idlehours")
