"""Data-quality operators: rejects, repeats, spelling variants and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worktime.functions import calendar_date

# Leading or trailing white space of any script, no-break spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def strip_spaces(c):
    return F.regexp_replace(c, _EDGE_SPACE, "")


def folded_name(username="username"):
    """An account name without surrounding white space, in lower case: equal for all spellings of one person."""
    return F.lower(strip_spaces(F.col(username)))


def is_bad_reading(c):
    return c.isNull() | F.isnan(c) | (c < 0)


def rejection_reason(datetime="datetime", username="username", keyboard="keyboard", mouse="mouse"):
    """Why a log row is unusable, NULL when it is clean; the first matching reason wins."""
    kb, ms, user = F.col(keyboard), F.col(mouse), F.col(username)
    return (
        F.when(F.col(datetime).isNull(), F.lit("null_time"))
        .when(user.isNull() | (strip_spaces(user) == ""), F.lit("null_user"))
        .when(is_bad_reading(kb) | is_bad_reading(ms), F.lit("bad_reading"))
    )


def tag_rejects(log: DataFrame) -> DataFrame:
    return log.withColumn("reason", rejection_reason())


def quality_by_date(log: DataFrame) -> DataFrame:
    """Per sample date: rows, users, exactly repeated rows, rows received on a later day, NULL users.

    Rows are first grouped on all their columns (NULL equal to NULL, NaN equal
    to NaN) so repeats are counted exactly; the second aggregate then sees one
    row per distinct row.
    """
    distinct_rows = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    d = calendar_date("datetime")
    late = F.coalesce(F.to_date("received_at") > d, F.lit(False))
    return distinct_rows.groupBy(d.alias("work_date")).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct("username").cast("long").alias("users"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).cast("long").alias("late_rows"),
        F.sum(F.when(F.col("username").isNull(), F.col("copies")).otherwise(0)).cast("long").alias("null_users"),
    )


def repeated_samples(log: DataFrame) -> DataFrame:
    """(username, datetime) pairs stored more than once, with copies, hosts and distinct readings."""
    return (
        log.where(F.col("datetime").isNotNull())
        .groupBy("username", "datetime")
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.count_distinct("host").cast("long").alias("hosts"),
            F.count_distinct(F.struct("keyboard", "mouse")).cast("long").alias("distinct_readings"),
        )
        .where(F.col("copies") > 1)
    )


def username_variants(log: DataFrame) -> DataFrame:
    """Stored usernames that share a case- and space-folded form with another one."""
    names = log.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    folded = names.withColumn("folded", folded_name())
    by_fold = Window.partitionBy("folded")
    return (
        folded.withColumn("spellings", F.count(F.lit(1)).over(by_fold).cast("long"))
        .where(F.col("spellings") >= 2)
        .select("username", "folded", "rows", "spellings")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: its place, non-NULL count and distinct non-NULL values.

    Columns are unpivoted to (position, text) pairs and counted with two
    grouped aggregates, instead of one aggregate holding dozens of distinct
    counts.  Values compare through their text form, so all NaN values are one
    value; adding 0 to floating-point numbers makes 0.0 and -0.0 one as well.
    """
    names = df.columns
    floating = {c for c, kind in df.dtypes if kind in ("double", "float")}

    def text_of(name: str):
        value = F.col(f"`{name}`")
        return (value + F.lit(0.0) if name in floating else value).cast("string")

    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("position"), text_of(c).alias("value"))
                      for i, c in enumerate(names)])
        ).alias("cell")
    ).select("cell.position", "cell.value")
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("position").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("non_null"),
        F.count("value").cast("long").alias("distinct_values"),
    )
    labels = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(names)], "position int, column_name string"
    )
    return per_column.join(F.broadcast(labels), "position").select(
        "position", "column_name", "non_null", "distinct_values"
    )


def session_gaps(export: DataFrame) -> DataFrame:
    """Per export session: rows, distinct and missing sample numbers, repeats."""
    return (
        export.groupBy("session_id")
        .agg(
            F.min("user_name").alias("username"),
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct("sample_seq").cast("long").alias("distinct_seq"),
            F.min("sample_seq").cast("long").alias("first_seq"),
            F.max("sample_seq").cast("long").alias("last_seq"),
        )
        .withColumn("missing_seq", (F.col("last_seq") - F.col("first_seq") + 1 - F.col("distinct_seq")).cast("long"))
        .withColumn("repeated_rows", (F.col("rows") - F.col("distinct_seq")).cast("long"))
    )
