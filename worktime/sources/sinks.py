"""Report sinks: a table, a JSON Lines folder and an XML folder.

A report is published to all three in sequence.  Each write replaces what the
target held before, so publishing twice leaves the same output as once.  The
table is either a JDBC table (:class:`worktime.config.JdbcSettings`) or a
Parquet table folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from worktime.config import JdbcSettings
from worktime.sources.jdbc import read_jdbc, write_jdbc

ROOT_TAG = "Userlogs"
ROW_TAG = "Userlog"


def _files(df: DataFrame, single_file: bool) -> DataFrame:
    # Reports are one row per user and small next to the log; one part file
    # keeps them readable.  Large frames keep their partitions.
    return df.coalesce(1) if single_file else df


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with JSON Lines; NULL fields are written as ``null``."""
    _files(df, single_file).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_xml(df: DataFrame, path: str, root_tag: str = ROOT_TAG, row_tag: str = ROW_TAG,
              single_file: bool = False) -> None:
    """Replace ``path`` with XML: a ``root_tag`` element holding one ``row_tag`` per row."""
    (
        _files(df, single_file)
        .write.mode("overwrite")
        .format("xml")
        .option("rootTag", root_tag)
        .option("rowTag", row_tag)
        .save(path)
    )


def read_xml(spark: SparkSession, path: str, schema, row_tag: str = ROW_TAG) -> DataFrame:
    return (
        spark.read.format("xml")
        .schema(schema)
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .load(path)
    )


def write_table(df: DataFrame, table, single_file: bool = False) -> None:
    """Replace a JDBC table or a Parquet table folder with ``df``."""
    if isinstance(table, JdbcSettings):
        write_jdbc(df, table, mode="overwrite")
    else:
        _files(df, single_file).write.mode("overwrite").parquet(table)


def read_back_table(spark: SparkSession, table) -> DataFrame:
    if isinstance(table, JdbcSettings):
        return read_jdbc(spark, table)
    return spark.read.parquet(table)


@dataclass(frozen=True)
class ReportTarget:
    """Where one report goes: a table (JDBC settings or a folder), a JSON folder, an XML folder."""

    table: object
    json_path: str
    xml_path: str
    root_tag: str = ROOT_TAG
    row_tag: str = ROW_TAG


def publish_report(df: DataFrame, target: ReportTarget, single_file: bool = False) -> None:
    """Write one report to its table, JSON folder and XML folder.

    The report is persisted first so its lineage runs once for three writes.
    The three writes are not atomic together: a failure can leave earlier
    sinks updated and later ones not, and a rerun repairs that.
    """
    cached = df.persist()
    try:
        write_table(cached, target.table, single_file)
        write_json(cached, target.json_path, single_file)
        write_xml(cached, target.xml_path, target.root_tag, target.row_tag, single_file)
    finally:
        cached.unpersist()


def read_published(spark: SparkSession, target: ReportTarget, schema) -> dict[str, DataFrame]:
    """What each sink of ``target`` holds, read with the report's schema."""
    table = read_back_table(spark, target.table)
    return {
        "table": table.select(*[f.name for f in schema.fields]),
        "json": read_json(spark, target.json_path, schema),
        "xml": read_xml(spark, target.xml_path, schema, target.row_tag),
    }
