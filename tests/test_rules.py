"""The attendance rules on small logs built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from worktime.config import Params, shift_seconds
from worktime.operators import attendance, daily, hours, idle, lateness, summary
from worktime.sources.log import activity_columns

LOG = "datetime timestamp_ntz, username string, keyboard double, mouse double"


def build(spark, specs):
    """Rows from (username, first sample, step minutes, keyboard digits); mouse is 0."""
    rows = []
    for user, first, step, digits in specs:
        t0 = dt.datetime.fromisoformat(first)
        for i, d in enumerate(digits):
            rows.append((t0 + dt.timedelta(minutes=step * i), user, float(d), 0.0))
    return spark.createDataFrame(rows, LOG)


EDGE_CASES = [
    ("five", "2024-03-04 09:00:00", 5, "1000001"),
    ("six", "2024-03-04 09:00:01", 5, "1000000"),
    ("golden", "2024-03-04 10:30:00", 5, "11100000001000000"),
    ("midnight", "2024-03-04 23:40:00", 5, "00000000"),
    ("gap", "2024-03-04 08:00:00", 60, "000000"),
    ("daily", "2024-03-04 09:30:00", 5, "0000000"),
    ("daily", "2024-03-05 10:00:00", 5, "0000000"),
    ("single", "2024-03-05 12:00:00", 5, "1"),
]

# username: idle_hours, total_work_hours, late_count, average_late_hours, leave_days, average_hours
EXPECTED = {
    "daily": (1.16, 1.00, 2, 0.75, 0, -0.03),
    "five": (0.00, 0.50, 0, None, 1, 0.08),
    "gap": (0.50, 5.00, 0, None, 1, 0.75),
    "golden": (1.08, 1.33, 1, 1.50, 1, 0.04),
    "midnight": (0.00, 0.50, 1, 14.67, 0, 0.08),
    "single": (0.00, 0.00, 1, 3.00, 1, 0.00),
    "six": (0.50, 0.50, 1, 0.00, 1, 0.00),
}


def summarize(log, params=Params()):
    facts = attendance.daily_attendance(log, params.shift_seconds, params.min_idle_samples)
    totals = summary.per_user_totals(facts, log, params.sample_minutes)
    return summary.attendance_summary(totals, lateness.working_days(log).scalar(), params.days)


def test_edge_case_log_gives_the_expected_summary(spark):
    got = {r.username: tuple(r)[1:] for r in summarize(build(spark, EDGE_CASES)).collect()}
    assert got == EXPECTED


def test_known_sequence_gives_13_samples_and_108(spark):
    log = build(spark, [("u", "2019-05-21 06:05:02", 5, "11100000001000000")])
    r = idle.daily_idle_hours(log).first()
    assert r.idle_hours == 1.08
    assert idle.daily_idle_samples(log).first().idle_samples == 13


def test_work_span_and_average_with_idle_lookup(spark):
    log = spark.createDataFrame(
        [
            (dt.datetime(2019, 5, 21, 6, 5, 2), "xyzname", 10.0, 41.0),
            (dt.datetime(2019, 5, 21, 15, 5, 2), "xyzname", 10.0, 41.0),
            (dt.datetime(2019, 5, 21, 6, 5, 2), "testname", 30.0, 45.0),
        ],
        LOG,
    )
    stored = spark.createDataFrame([("xyzname", 2.0), ("testname", 0.0)], "username string, idlehours double")
    totals = {r.username: r.total_work_hours for r in hours.total_work_hours(log).collect()}
    assert totals == {"xyzname": 9.0, "testname": 0.0}
    avg = hours.average_hours(hours.total_work_hundredths(log), hours.idle_lookup(stored), 1)
    assert {r.username: r.average_hours for r in avg.collect()} == {"xyzname": 7.0, "testname": 0.0}


def test_equal_times_put_active_first(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(t + dt.timedelta(minutes=5 * i), "u", 0.0, 0.0) for i in range(5)]
    rows.append((t + dt.timedelta(minutes=20), "u", 1.0, 0.0))  # same instant as the fifth inactive
    rows.append((t + dt.timedelta(minutes=25), "u", 0.0, 0.0))
    log = spark.createDataFrame(rows, LOG)
    flags = idle.daily_activity_sequence(log).first().flags
    assert flags == [0, 0, 0, 0, 1, 0, 0]
    # runs are 4 and 2 samples long, so nothing reaches six
    assert idle.daily_idle_samples(log).first().idle_samples == 0


def test_lateness_is_strict_and_drops_fractions(spark):
    log = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 9, 0, 0), "on_time", 1.0, 0.0),
            (dt.datetime(2024, 1, 1, 9, 0, 0, 1), "micro_late", 1.0, 0.0),
            (dt.datetime(2024, 1, 1, 9, 0, 1, 999999), "one_second", 1.0, 0.0),
            (dt.datetime(2024, 1, 1, 7, 0, 0), "early", 1.0, 0.0),
        ],
        LOG,
    )
    got = {r.username: (r.is_late, r.late_seconds) for r in daily.daily_late_hours(log, 9 * 3600).collect()}
    assert got == {
        "on_time": (False, 0), "micro_late": (True, 0), "one_second": (True, 1), "early": (False, 0)
    }


def test_readings_null_nan_and_negative(spark):
    nan = float("nan")
    t = dt.datetime(2024, 1, 1, 10, 0)
    log = spark.createDataFrame(
        [(t, "a", nan, None), (t, "b", None, None), (t, "c", -1.0, 0.0), (t, "d", None, 3.0), (t, "e", 0.0, nan)],
        LOG,
    )
    got = {r.username: r.active for r in daily.flagged_log(log).collect()}
    assert got == {"a": 1, "b": 0, "c": 0, "d": 1, "e": 1}


def test_null_users_and_times(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    log = spark.createDataFrame(
        [(t, None, 1.0, 0.0), (None, None, 0.0, 0.0), (None, "ghost", 0.0, 0.0), (t, "x", 1.0, 0.0)], LOG
    )
    rows = {r.username: r for r in summarize(log).collect()}
    assert set(rows) == {None, "ghost", "x"}
    assert rows["ghost"].total_work_hours is None and rows["ghost"].average_hours is None
    assert rows["ghost"].late_count == 0 and rows["ghost"].average_late_hours is None
    assert rows["ghost"].leave_days == 1 and rows["ghost"].idle_hours == 0.0
    assert rows[None].late_count == 1 and rows[None].leave_days == 0


def test_duplicate_and_missing_idle_rows(spark):
    log = build(spark, [("a", "2024-01-01 08:00:00", 60, "111"), ("b", "2024-01-01 08:00:00", 60, "11")])
    stored = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("a", None), ("nobody", 5.0)], "username string, idlehours double"
    )
    avg = hours.average_hours(hours.total_work_hundredths(log), hours.idle_lookup(stored), 1)
    assert sorted(tuple(r) for r in avg.collect()) == [("a", -1.0), ("b", 1.0)]


def test_empty_log(spark):
    log = spark.createDataFrame([], LOG)
    assert lateness.working_days(log).first().working_days == 0
    assert summarize(log).count() == 0


def test_bad_parameters_are_rejected():
    with pytest.raises(ValueError):
        shift_seconds("9:00")
    with pytest.raises(ValueError):
        Params(shift_start="25:00:00")
    with pytest.raises(ValueError):
        Params(days=0)
    with pytest.raises(ValueError):
        Params(min_idle_samples=0)


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), "u")], "datetime timestamp_ntz, username string")
    with pytest.raises(ValueError, match="keyboard"):
        activity_columns(df)


def test_export_spellings_map_to_canonical_columns(spark):
    df = spark.createDataFrame(
        [("2024-01-01 09:00:00.25", "u", 1.0, 0.0), ("N/A", "u", 1.0, 0.0), ("2024-13-01 09:00:00", "u", 1.0, 0.0)],
        "Datetime string, user_name string, keyboard double, mouse double",
    )
    got = [r.datetime for r in activity_columns(df).collect()]
    assert got == [dt.datetime(2024, 1, 1, 9, 0, 0, 250000), None, None]


def run_lengths_model(flags, k):
    total, run = 0, 0
    for f in list(flags) + [1]:
        if f == 0:
            run += 1
        else:
            if run >= k:
                total += run
            run = 0
    return total


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=40), min_size=1, max_size=6),
       st.integers(1, 8))
def test_idle_samples_equal_a_run_length_model(spark, days, k):
    rows, expected = [], {}
    for i, flags in enumerate(days):
        t0 = dt.datetime(2024, 1, 1 + i, 8, 0)
        for j, f in enumerate(flags):
            rows.append((t0 + dt.timedelta(minutes=5 * j), "u", float(f), 0.0))
        expected[t0.date()] = run_lengths_model(flags, k)
    random.Random(len(rows)).shuffle(rows)
    log = spark.createDataFrame(rows, LOG).repartition(3)
    got = {r.work_date: r.idle_samples for r in idle.daily_idle_samples(log, k).collect()}
    assert got == expected


def test_half_up_rounding_is_exact(spark):
    from worktime.functions import half_up

    df = spark.createDataFrame([(n,) for n in range(-400, 401)], "n long")
    got = {r.n: r.h for r in df.select("n", half_up(F.col("n"), 8).alias("h")).collect()}
    for n, h in got.items():
        assert h == int(math.copysign(math.floor(abs(n) / 8 + 0.5), n)) or (h == 0 and abs(n) < 4)
