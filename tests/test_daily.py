"""Per-sample and per-user-day queries against their SQL statements."""

import pytest

from tests.compare import assert_same
from worktime.plans import daily

CASES = [
    ("activity_flag", daily.activity_flag, daily.ACTIVITY_FLAG_SQL),
    ("dated_log", daily.dated_log, daily.DATED_LOG_SQL),
    ("daily_first_login", daily.daily_first_login, daily.DAILY_FIRST_LOGIN_SQL),
    ("scheduled_start", daily.scheduled_start, daily.SCHEDULED_START_SQL),
    ("daily_late_hours", daily.daily_late_hours, daily.DAILY_LATE_HOURS_SQL),
    ("daily_login_logout", daily.daily_login_logout, daily.DAILY_LOGIN_LOGOUT_SQL),
    ("daily_work_hours", daily.daily_work_hours, daily.DAILY_WORK_HOURS_SQL),
    ("daily_activity_sequence", daily.daily_activity_sequence, daily.DAILY_ACTIVITY_SEQUENCE_SQL),
    ("daily_idle_samples", daily.daily_idle_samples, daily.DAILY_IDLE_SAMPLES_SQL),
    ("daily_idle_hours", daily.daily_idle_hours, daily.DAILY_IDLE_HOURS_SQL),
    ("idle_runs", daily.idle_runs, daily.IDLE_RUNS_SQL),
    ("longest_idle_run", daily.longest_idle_run, daily.LONGEST_IDLE_RUN_SQL),
    ("daily_attendance", daily.daily_attendance, daily.DAILY_ATTENDANCE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_dirty_tables(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,query,sql", CASES[6:], ids=[c[0] for c in CASES[6:]])
def test_matches_sql_at_small_scale(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), sql, small_dir)
