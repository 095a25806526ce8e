"""Stored daily attendance kept current: backfills, incremental merges, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.config import Params
from worktime.operators import incremental
from worktime.operators.attendance import FACT_COLUMNS, daily_attendance
from worktime.plans._inputs import activity_log
from worktime.plans.daily import DAILY_ATTENDANCE_SQL
from worktime.sources.workspace import new_run_dir

DEFAULTS = Params()

# The load and backfill boundaries used by these runs over the March 2026 log.
RECEIVED_CUT = "2026-03-16 00:00:00"
BACKFILL_FIRST = "2026-03-09"
BACKFILL_LAST = "2026-03-15"


def _received_before(log: DataFrame, cut: str) -> DataFrame:
    return log.where(F.col("received_at") < F.lit(cut).cast("timestamp_ntz"))


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days whose login or logout moved through rows received two days later or more."""
    return incremental.restated_days(activity_log(spark, data_dir, extra=("received_at",)))


LATE_ROW_RESTATEMENTS_SQL = """
SELECT * FROM (
  SELECT username, datetime::DATE AS work_date,
         min(datetime) FILTER (WHERE received_at < datetime::DATE + INTERVAL 2 DAY) AS early_login,
         max(datetime) FILTER (WHERE received_at < datetime::DATE + INTERVAL 2 DAY) AS early_logout,
         min(datetime) AS login, max(datetime) AS logout
  FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL)
WHERE early_login IS DISTINCT FROM login OR early_logout IS DISTINCT FROM logout
"""


def backfill_daily_attendance(spark: SparkSession, data_dir: str, params: Params = DEFAULTS,
                              cut: str = RECEIVED_CUT, first: str = BACKFILL_FIRST,
                              last: str = BACKFILL_LAST) -> DataFrame:
    """Store attendance from rows received before ``cut``, then backfill [first, last] from all rows."""
    log = activity_log(spark, data_dir, extra=("received_at",))
    table = new_run_dir(spark, "backfill")
    incremental.write_daily_table(
        daily_attendance(_received_before(log, cut), params.shift_seconds, params.min_idle_samples), table
    )
    incremental.backfill(spark, log, table, first, last, params.shift_seconds, params.min_idle_samples)
    return incremental.read_daily_table(spark, table)


_FIRST_LOAD = "SELECT * FROM activity_log WHERE received_at < TIMESTAMP '2026-03-16 00:00:00'"

BACKFILL_DAILY_ATTENDANCE_SQL = f"""
WITH early_log AS ({_FIRST_LOAD}),
full_table AS ({DAILY_ATTENDANCE_SQL}),
first_load AS ({DAILY_ATTENDANCE_SQL.replace('activity_log', 'early_log')})
SELECT * FROM first_load WHERE work_date NOT BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
UNION ALL
SELECT * FROM full_table WHERE work_date BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'
"""


def incremental_daily_merge(spark: SparkSession, data_dir: str, params: Params = DEFAULTS,
                            cut: str = RECEIVED_CUT) -> DataFrame:
    """Store attendance from rows received before ``cut`` and merge the rest in."""
    log = activity_log(spark, data_dir, extra=("received_at",))
    table = incremental.keyed_attendance(spark, new_run_dir(spark, "merge"))
    table.write(daily_attendance(_received_before(log, cut), params.shift_seconds, params.min_idle_samples), 0)
    increment = log.where(~(F.col("received_at") < F.lit(cut).cast("timestamp_ntz")))
    incremental.merge_increment(table, log, increment, 1, params.shift_seconds, params.min_idle_samples)
    return table.read().select(*FACT_COLUMNS)


INCREMENTAL_DAILY_MERGE_SQL = DAILY_ATTENDANCE_SQL
