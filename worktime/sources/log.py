"""The canonical activity log: ``datetime, username, keyboard, mouse``.

Sources spell the columns differently (``Datetime``/``user_name`` in file
exports, ``username`` in the database).  :func:`activity_columns` maps any of
them onto one typed layout so every operator sees the same schema:

==========  ==============
datetime    TIMESTAMP_NTZ (wall clock, no zone)
username    STRING
keyboard    DOUBLE
mouse       DOUBLE
==========  ==============
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worktime.config import JdbcSettings
from worktime.functions import parse_sample_time
from worktime.sources.jdbc import read_jdbc

LOG_COLUMNS = ("datetime", "username", "keyboard", "mouse")

# Accepted spellings of each canonical column, matched without regard to case.
COLUMN_SPELLINGS = {
    "datetime": ("datetime",),
    "username": ("username", "user_name"),
    "keyboard": ("keyboard",),
    "mouse": ("mouse",),
    "host": ("host", "host_name"),
    "received_at": ("received_at",),
}


def _find(df: DataFrame, canonical: str) -> str | None:
    by_lower = {c.lower(): c for c in df.columns}
    for spelling in COLUMN_SPELLINGS.get(canonical, (canonical,)):
        if spelling in by_lower:
            return by_lower[spelling]
    return None


def _typed(df: DataFrame, canonical: str, source: str):
    c = F.col(f"`{source}`")
    dtype = df.schema[source].dataType
    if canonical in ("datetime", "received_at"):
        if isinstance(dtype, T.StringType):
            return parse_sample_time(c)
        return c.cast("timestamp_ntz")
    if canonical in ("keyboard", "mouse"):
        return c.cast("double")
    return c.cast("string")


def activity_columns(df: DataFrame, extra: tuple[str, ...] = (), required=LOG_COLUMNS) -> DataFrame:
    """Project a raw log onto the canonical columns (plus ``extra`` ones).

    A missing required column raises ``ValueError`` naming it.  Text times are
    parsed strictly (see :func:`worktime.functions.parse_sample_time`); zoned
    timestamps become wall-clock times in the session zone.
    """
    out = []
    for name in tuple(required) + tuple(extra):
        source = _find(df, name)
        if source is None:
            raise ValueError(f"log has no column for {name!r}; columns are {df.columns}")
        out.append(_typed(df, name, source).alias(name))
    return df.select(*out)


def read_log_parquet(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return activity_columns(spark.read.parquet(path), extra)


def read_log_jdbc(spark: SparkSession, settings: JdbcSettings, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read the log table over JDBC in parallel ranges of ``settings.partition_column``."""
    return activity_columns(read_jdbc(spark, settings), extra)
