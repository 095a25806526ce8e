"""Per-sample and per-user-day views of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.config import Params
from worktime.operators import attendance, daily, idle
from worktime.plans._inputs import activity_log

DEFAULTS = Params()

# DuckDB helpers used by the SQL below: whole seconds of a timestamp, 09:00:00 of a date.
_WHOLE = "epoch(date_trunc('second', {0}))::BIGINT"


def activity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample marked active (1) or inactive (0)."""
    return daily.flagged_log(activity_log(spark, data_dir))


ACTIVITY_FLAG_SQL = """
SELECT datetime, username,
       CASE WHEN coalesce(keyboard > 0, false) OR coalesce(mouse > 0, false) THEN 1 ELSE 0 END::INTEGER AS active
FROM activity_log
"""


def dated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample with its calendar date."""
    return daily.dated_log(activity_log(spark, data_dir))


DATED_LOG_SQL = "SELECT datetime, datetime::DATE AS work_date, username FROM activity_log"


def daily_first_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest sample per user-day."""
    return daily.daily_first_login(activity_log(spark, data_dir))


DAILY_FIRST_LOGIN_SQL = """
SELECT username, datetime::DATE AS work_date, min(datetime) AS login
FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL
"""


def scheduled_start(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """First login and the day's expected start."""
    return daily.scheduled_start(activity_log(spark, data_dir), params.shift_seconds)


SCHEDULED_START_SQL = """
SELECT username, datetime::DATE AS work_date, min(datetime) AS login,
       datetime::DATE + INTERVAL 9 HOUR AS scheduled_start
FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL
"""


def daily_late_hours(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Unrounded hours late per user-day, 0 when on time."""
    return daily.daily_late_hours(activity_log(spark, data_dir), params.shift_seconds)


_LATE_DAYS = f"""
SELECT username, work_date, login,
       login > work_date + INTERVAL 9 HOUR AS is_late,
       CASE WHEN login > work_date + INTERVAL 9 HOUR
            THEN {_WHOLE.format('login')} - epoch(work_date + INTERVAL 9 HOUR)::BIGINT ELSE 0 END AS late_seconds
FROM (SELECT username, datetime::DATE AS work_date, min(datetime) AS login
      FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL)
"""

DAILY_LATE_HOURS_SQL = f"""
SELECT username, work_date, is_late, late_seconds, late_seconds / 3600 AS late_hours
FROM ({_LATE_DAYS})
"""


def daily_login_logout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest sample per user-day."""
    return daily.daily_login_logout(activity_log(spark, data_dir))


DAILY_LOGIN_LOGOUT_SQL = """
SELECT username, datetime::DATE AS work_date, min(datetime) AS login, max(datetime) AS logout
FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL
"""


def daily_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded first-to-last hours per user-day."""
    return daily.daily_work_hours(activity_log(spark, data_dir))


DAILY_WORK_HOURS_SQL = f"""
SELECT username, work_date, work_seconds, work_seconds / 3600 AS work_hours
FROM (SELECT username, datetime::DATE AS work_date,
             {_WHOLE.format('max(datetime)')} - {_WHOLE.format('min(datetime)')} AS work_seconds
      FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL)
"""


def daily_activity_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered active/inactive flags per user-day."""
    return idle.daily_activity_sequence(activity_log(spark, data_dir))


# Flags in time order, active first at equal times.
_FLAGS = """
SELECT username, datetime::DATE AS work_date, datetime,
       CASE WHEN coalesce(keyboard > 0, false) OR coalesce(mouse > 0, false) THEN 1 ELSE 0 END AS flag
FROM activity_log WHERE datetime IS NOT NULL
"""

DAILY_ACTIVITY_SEQUENCE_SQL = f"""
SELECT username, work_date, list(flag ORDER BY datetime, flag DESC)::INTEGER[] AS flags
FROM ({_FLAGS}) GROUP BY ALL
"""

# Maximal inactive stretches by the classic gaps-and-islands numbering over
# every sample (ties broken active first; equal inactive rows are interchangeable).
_STRETCHES = f"""
SELECT username, work_date, island, count(*) AS samples, min(datetime) AS run_start, max(datetime) AS run_end
FROM (
  SELECT *, sum(flag) OVER (PARTITION BY username, work_date ORDER BY datetime, flag DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM ({_FLAGS})
) WHERE flag = 0 GROUP BY ALL
"""

_USER_DAYS = "SELECT DISTINCT username, datetime::DATE AS work_date FROM activity_log WHERE datetime IS NOT NULL"

DAILY_IDLE_SAMPLES_SQL = f"""
SELECT d.username, d.work_date,
       coalesce(sum(s.samples) FILTER (WHERE s.samples >= 6), 0)::BIGINT AS idle_samples,
       count(s.samples) FILTER (WHERE s.samples >= 6)::BIGINT AS runs
FROM ({_USER_DAYS}) d LEFT JOIN ({_STRETCHES}) s
  ON d.username IS NOT DISTINCT FROM s.username AND d.work_date = s.work_date
GROUP BY ALL
"""

# Exact half-up rounding of idle hours in hundredths: samples * 5 * 100 / 60.
DAILY_IDLE_HOURS_SQL = f"""
SELECT username, work_date, ((idle_samples * 500 * 2 + 60) // 120) / 100 AS idle_hours
FROM ({DAILY_IDLE_SAMPLES_SQL})
"""

IDLE_RUNS_SQL = f"""
SELECT username, work_date, run_start, run_end, samples::BIGINT AS samples
FROM ({_STRETCHES}) WHERE samples >= 6
"""

LONGEST_IDLE_RUN_SQL = f"""
SELECT d.username, d.work_date, coalesce(max(s.samples), 0)::BIGINT AS longest_inactive
FROM ({_USER_DAYS}) d LEFT JOIN ({_STRETCHES}) s
  ON d.username IS NOT DISTINCT FROM s.username AND d.work_date = s.work_date
GROUP BY ALL
"""


def daily_idle_samples(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Samples in qualifying idle runs per user-day."""
    return idle.daily_idle_samples(activity_log(spark, data_dir), params.min_idle_samples)


def daily_idle_hours(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Idle hours per user-day, two decimals."""
    return idle.daily_idle_hours(activity_log(spark, data_dir), params.min_idle_samples, params.sample_minutes)


def idle_runs(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Every qualifying idle run."""
    return idle.idle_runs(activity_log(spark, data_dir), params.min_idle_samples)


def longest_idle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest inactive stretch per user-day."""
    return idle.longest_idle_run(activity_log(spark, data_dir))


def daily_attendance(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """One fact row per user-day."""
    return attendance.daily_attendance(
        activity_log(spark, data_dir), params.shift_seconds, params.min_idle_samples
    )


DAILY_ATTENDANCE_SQL = f"""
SELECT f.username, f.work_date, f.login, f.logout,
       {_WHOLE.format('f.logout')} - {_WHOLE.format('f.login')} AS work_seconds,
       f.login > f.work_date + INTERVAL 9 HOUR AS is_late,
       CASE WHEN f.login > f.work_date + INTERVAL 9 HOUR
            THEN {_WHOLE.format('f.login')} - epoch(f.work_date + INTERVAL 9 HOUR)::BIGINT ELSE 0 END AS late_seconds,
       f.samples, f.active_samples, i.idle_samples
FROM (SELECT username, datetime::DATE AS work_date, min(datetime) AS login, max(datetime) AS logout,
             count(*)::BIGINT AS samples,
             count(*) FILTER (WHERE coalesce(keyboard > 0, false) OR coalesce(mouse > 0, false))::BIGINT AS active_samples
      FROM activity_log WHERE datetime IS NOT NULL GROUP BY ALL) f
JOIN ({DAILY_IDLE_SAMPLES_SQL}) i
  ON f.username IS NOT DISTINCT FROM i.username AND f.work_date = i.work_date
"""
