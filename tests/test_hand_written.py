"""Small logs with results worked out by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from worktime.functions.columns import SAMPLE_TIME_PATTERN
from worktime.operators.hosts import shared_workstation_groups
from worktime.operators.models import day_shape_features
from worktime.operators.quality import rejection_reason
from worktime.operators.applications import application_usage
from worktime.operators.shifts import work_shifts
from worktime.plans import jobs
from worktime.sources.workspace import new_run_dir

LOG = "datetime timestamp_ntz, username string, keyboard double, mouse double"


def test_a_long_chain_of_shared_hosts_is_one_group(spark):
    uses = [(f"u{i:03d}", f"h{i + k}") for i in range(300) for k in (0, 1)] + [("alone", "own"), ("nowhere", None), (None, "h1")]
    groups = {r["username"]: r for r in shared_workstation_groups(spark.createDataFrame(uses, "username string, host string")).collect()}
    assert len(groups) == 302
    assert {groups[f"u{i:03d}"]["group_id"] for i in range(300)} == {"u000"} and groups["u007"]["group_size"] == 300
    assert groups["alone"]["group_id"] == "alone" and groups["nowhere"]["group_size"] == 1


def test_time_text_with_a_line_break_does_not_parse(spark):
    texts = spark.createDataFrame([("2026-03-02 09:00:00",), ("2026-03-02 09:00:00.5",), ("2026-03-02 09:00:00\n",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(SAMPLE_TIME_PATTERN)).collect()] == [True, True, False]


def test_a_name_of_a_no_break_space_is_no_name(spark):
    row = spark.createDataFrame([(datetime(2026, 3, 2, 9), " ", 1.0, 1.0)], LOG)
    assert row.select(rejection_reason()).first()[0] == "null_user"


def test_day_shape_counts_active_samples(spark):
    log = spark.createDataFrame([(datetime(2026, 3, 2, h), "a", k, 0.0) for h, k in ((8, 1.0), (9, 0.0), (10, 2.0), (10, 0.0))], LOG)
    facts = spark.createDataFrame([("a", datetime(2026, 3, 2, 8), 7200)], "username string, login timestamp_ntz, work_seconds long")
    shape = day_shape_features(facts, log).first()
    assert (shape["share_08"], shape["share_09"], shape["share_10"]) == (0.5, 0.0, 0.5)


def test_average_hours_take_idle_hours_from_the_log_when_none_are_stored(spark):
    # Six idle samples of 5 minutes are half an hour; the span is 12 hours, over 6 days.
    times = [datetime(2026, 3, 2, 8, 5 * i) for i in range(6)]
    rows = [(t, "a", 0.0, 0.0) for t in times] + [(datetime(2026, 3, 2, 20), "a", 1.0, 0.0)]
    root = new_run_dir(spark, "average-test")
    spark.createDataFrame(rows, LOG).write.parquet(f"{root}/log")
    targets = jobs.run_average_hours_jobs(spark, jobs.JobConfig(f"{root}/out", log=f"{root}/log"))
    for target in targets.values():
        assert [tuple(r) for r in spark.read.parquet(target.table).collect()] == [(1, "a", 1.92)]


def test_leave_counts_from_the_given_working_days(spark):
    rows = [(datetime(2026, 3, d, 8), who, 1.0, 0.0) for who, days in (("a", (2, 3, 4)), ("b", (3,))) for d in days]
    log = spark.createDataFrame(rows, LOG)
    for given, expected in ((None, {"a": 0, "b": 2}), (22, {"a": 19, "b": 21})):
        report = jobs.lateness_report(log, jobs.Params(working_days=given))
        assert {r["username"]: r["leave_days"] for r in report.collect()} == expected


def test_shifts_cross_midnight_and_end_at_long_gaps(spark):
    night = [datetime(2026, 3, 2, 22), datetime(2026, 3, 3, 2), datetime(2026, 3, 3, 2), datetime(2026, 3, 3, 6, 0, 0, 1)]
    rows = [(t, None, 0.0, 0.0) for t in night] + [(None, "a", 1.0, 1.0)]
    assert {tuple(r) for r in work_shifts(spark.createDataFrame(rows, LOG)).collect()} == {
        (None, night[0], night[2], 4 * 3600, 3),
        (None, night[3], night[3], 0, 1),
    }


def test_application_usage_counts_repeated_rows_once(spark):
    rows = [
        ("x", "mail", 1, 0, "a", 2.0), ("x", "mail", 1, 0, "a", 2.0), ("x", "mail", 1, None, None, float("nan")),
        ("x", None, 2, 0, "b", 1.0), ("x", None, 2, 1, "b", 1.0), ("x", "chat", 1, 5, "a", -1.0), (None, "mail", 3, 0, "c", 1.0),
    ]
    columns = "team string, active_app string, session_id long, sample_seq long, user_name string, keyboard double"
    usage = application_usage(spark.createDataFrame(rows, columns).selectExpr("*", "0D mouse"))
    assert {tuple(r) for r in usage.collect()} == {
        ("x", "mail", 2, 10 / 60, 1, 0.5), ("x", None, 2, 10 / 60, 1, 0.5), (None, "mail", 1, 5 / 60, 1, 1.0),
    }
