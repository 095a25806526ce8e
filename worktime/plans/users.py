"""Per-user and per-date totals over the whole activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worktime.config import Params, shift_seconds
from worktime.operators import attendance, daily, hours, lateness, shifts, summary
from worktime.plans import _sql
from worktime.plans._inputs import activity_log

DEFAULTS = Params()


def total_work_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed daily spans per user, hours to two decimals."""
    return hours.total_work_hours(activity_log(spark, data_dir))


TOTAL_WORK_HOURS_SQL = f"""
SELECT u.username, {_sql.half_up('sum(d.work_seconds) * 100', '3600')} / 100 AS total_work_hours
FROM ({_sql.USERS}) u LEFT JOIN ({_sql.user_days()}) d ON u.username IS NOT DISTINCT FROM d.username
GROUP BY ALL
"""


def total_late_hours(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Unrounded late hours summed per user."""
    t = lateness.late_totals(activity_log(spark, data_dir), params.shift_seconds)
    return t.select(
        "username", "total_late_seconds", (F.col("total_late_seconds") / F.lit(3600)).alias("total_late_hours")
    )


TOTAL_LATE_HOURS_SQL = f"""
SELECT username, total_late_seconds, total_late_seconds / 3600 AS total_late_hours
FROM (SELECT u.username, coalesce(sum(d.late_seconds), 0)::BIGINT AS total_late_seconds
      FROM ({_sql.USERS}) u LEFT JOIN ({_sql.user_days()}) d ON u.username IS NOT DISTINCT FROM d.username
      GROUP BY ALL)
"""


def working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates with any sample."""
    return lateness.working_days(activity_log(spark, data_dir))


WORKING_DAYS_SQL = f"SELECT count(*)::BIGINT AS working_days FROM ({_sql.WORKING_DATES})"


def attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates per user."""
    return lateness.attendance_days(activity_log(spark, data_dir))


ATTENDANCE_DAYS_SQL = """
SELECT username, count(DISTINCT datetime::DATE)::BIGINT AS attendance_days FROM activity_log GROUP BY ALL
"""


def leave_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working dates each user is absent."""
    return lateness.leave_dates(activity_log(spark, data_dir))


LEAVE_DATES_SQL = f"""
SELECT u.username, w.work_date AS leave_date
FROM ({_sql.USERS}) u, ({_sql.WORKING_DATES}) w
WHERE NOT EXISTS (SELECT 1 FROM activity_log l
                  WHERE l.username IS NOT DISTINCT FROM u.username AND l.datetime::DATE = w.work_date)
"""


def late_streaks(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Longest run of consecutive late working dates per user."""
    return lateness.late_streaks(activity_log(spark, data_dir), params.shift_seconds)


LATE_STREAKS_SQL = f"""
WITH dates AS (SELECT work_date, row_number() OVER (ORDER BY work_date) AS idx FROM ({_sql.WORKING_DATES})),
late AS (SELECT d.username, d.work_date, x.idx FROM ({_sql.user_days()}) d JOIN dates x USING (work_date)
         WHERE d.is_late),
runs AS (SELECT username, g, count(*) AS len, max(work_date) AS e
         FROM (SELECT *, idx - row_number() OVER (PARTITION BY username ORDER BY idx) AS g FROM late)
         GROUP BY ALL),
best AS (SELECT username, len, e FROM (
           SELECT *, row_number() OVER (PARTITION BY username ORDER BY len DESC, e ASC) AS rn FROM runs)
         WHERE rn = 1)
SELECT u.username, coalesce(b.len, 0)::BIGINT AS longest_late_streak, b.e AS streak_end
FROM ({_sql.USERS}) u LEFT JOIN best b ON u.username IS NOT DISTINCT FROM b.username
"""


def top_late_users(spark: SparkSession, data_dir: str, params: Params = DEFAULTS, k: int = 10) -> DataFrame:
    """The k users late most often, with their place.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition keeps
    its own k best and only those reach the final merge.
    """
    t = lateness.late_totals(activity_log(spark, data_dir), params.shift_seconds)
    order = [F.col("late_count").desc(), F.col("username").asc_nulls_last()]
    top = t.select("username", "late_count").orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), "username", "late_count"
    )


_LATE_COUNTS = f"""
SELECT u.username, count(d.work_date) FILTER (WHERE d.is_late)::BIGINT AS late_count
FROM ({_sql.USERS}) u LEFT JOIN ({_sql.user_days()}) d ON u.username IS NOT DISTINCT FROM d.username
GROUP BY ALL
"""

TOP_LATE_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY late_count DESC, username ASC NULLS LAST)::BIGINT AS position,
       username, late_count
FROM ({_LATE_COUNTS}) ORDER BY position LIMIT 10
"""


def daily_headcount(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Per date: users present, users late, samples."""
    days = daily.with_lateness(daily.user_day_facts(activity_log(spark, data_dir)), params.shift_seconds)
    return days.groupBy("work_date").agg(
        F.count(F.lit(1)).cast("long").alias("users_present"),
        F.count_if("is_late").cast("long").alias("users_late"),
        F.sum("samples").cast("long").alias("samples"),
    )


DAILY_HEADCOUNT_SQL = f"""
SELECT work_date, count(*)::BIGINT AS users_present, count(*) FILTER (WHERE is_late)::BIGINT AS users_late,
       sum(samples)::BIGINT AS samples
FROM ({_sql.user_days()}) GROUP BY ALL
"""


def attendance_summary(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Every attendance measure per user in one table."""
    log = activity_log(spark, data_dir)
    facts = attendance.daily_attendance(log, params.shift_seconds, params.min_idle_samples)
    totals = summary.per_user_totals(facts, log, params.sample_minutes)
    return summary.attendance_summary(totals, lateness.working_days(log).scalar(), params.days)


ATTENDANCE_SUMMARY_SQL = f"""
WITH d AS ({_sql.user_days()}),
i AS ({_sql.idle_samples()}),
per_day AS (SELECT d.*, coalesce({_sql.half_up('i.idle_samples * 500', '60')}, 0) AS idle_h
            FROM d LEFT JOIN i ON d.username IS NOT DISTINCT FROM i.username AND d.work_date = i.work_date),
t AS (SELECT u.username, coalesce(sum(p.idle_h), 0) AS idle_h,
             {_sql.half_up('sum(p.work_seconds) * 100', '3600')} AS total_h,
             count(p.work_date) FILTER (WHERE p.is_late)::BIGINT AS late_count,
             coalesce(sum(p.late_seconds), 0) AS late_s,
             count(p.work_date) AS days
      FROM ({_sql.USERS}) u LEFT JOIN per_day p ON u.username IS NOT DISTINCT FROM p.username GROUP BY ALL)
SELECT username, idle_h / 100 AS idle_hours, total_h / 100 AS total_work_hours, late_count,
       CASE WHEN late_count > 0 THEN {_sql.half_up('late_s * 100', 'late_count * 3600')} / 100 END
         AS average_late_hours,
       ((SELECT count(*) FROM ({_sql.WORKING_DATES})) - days)::BIGINT AS leave_days,
       {_sql.half_up('total_h - idle_h', '6')} / 100 AS average_hours
FROM t
"""


def early_departures(spark: SparkSession, data_dir: str, shift_end: str = "17:00:00") -> DataFrame:
    """User-days that ended before the shift end, and by how many seconds."""
    return daily.early_departures(activity_log(spark, data_dir), shift_seconds(shift_end))


EARLY_DEPARTURES_SQL = f"""
SELECT username, work_date, logout,
       epoch(work_date + INTERVAL 17 HOUR)::BIGINT - {_sql.whole('logout')} AS early_seconds
FROM ({_sql.user_days()}) WHERE logout < work_date + INTERVAL 17 HOUR
"""


def work_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's shifts, which may cross midnight, so that night work counts as worked."""
    return shifts.work_shifts(activity_log(spark, data_dir))


WORK_SHIFTS_SQL = f"""
WITH gaps AS (SELECT username, datetime,
                     datetime > lag(datetime) OVER (PARTITION BY username ORDER BY datetime) + INTERVAL 4 HOUR AS starts
              FROM activity_log WHERE datetime IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY username ORDER BY datetime) AS shift FROM gaps)
SELECT username, min(datetime) AS shift_start, max(datetime) AS shift_end,
       {_sql.whole('max(datetime)')} - {_sql.whole('min(datetime)')} AS work_seconds, count(*)::BIGINT AS samples
FROM numbered GROUP BY username, shift
"""
