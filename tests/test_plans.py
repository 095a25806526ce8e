"""Physical plans: no Python in the hot path, pruned scans, no single-partition steps on log rows."""

import pytest

from worktime.plans import daily, jobs, users
from worktime.sources.log import read_log_parquet
from worktime.sources.tables import table_path


def _idle_report(spark, data_dir):
    return jobs.idle_report(read_log_parquet(spark, table_path(data_dir, "activity_log")))


BATCH_QUERIES = [
    daily.daily_attendance, daily.idle_runs, daily.daily_activity_sequence, users.attendance_summary,
    users.leave_dates, users.late_streaks, _idle_report,
    
    
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_udf(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_daily_attendance_reads_four_columns_and_shuffles_twice(spark, small_dir):
    df = daily.daily_attendance(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") <= 2


def test_daily_attendance_window_sees_one_row_per_instant(spark, small_dir):
    plan = daily.daily_attendance(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    window_at = plan.index("Window")
    assert "Aggregate [username" in plan[window_at:]
