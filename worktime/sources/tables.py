"""Tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG = "activity_log"
ACTIVITY_EXPORT = "activity_export"
STORED_IDLE = "stored_idle"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
