"""JDBC tables, read in parallel ranges and replaced on write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worktime.config import JdbcSettings


def read_jdbc(spark: SparkSession, settings: JdbcSettings) -> DataFrame:
    """Read a table; with a partition column Spark issues one range query per task.

    Without range settings the read is a single task, so large tables should
    always name a partition column (the log's ``datetime`` works well).
    """
    return spark.read.format("jdbc").options(**settings.options()).load()


def write_jdbc(df: DataFrame, settings: JdbcSettings, mode: str = "overwrite",
               column_types: str | None = None) -> None:
    """Write a frame to a table; ``overwrite`` truncates and refills it.

    ``column_types`` is Spark's ``createTableColumnTypes`` (for example
    ``"username VARCHAR(256)"``) for databases whose default text type is a CLOB.
    """
    writer = df.write.format("jdbc").options(**settings.options()).option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode(mode).save()
