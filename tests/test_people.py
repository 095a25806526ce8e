"""Presence, shifts, habits and released logs: hand-worked logs, exhaustive searches and SQL."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from worktime.operators import applications, arrivals, hosts, presence, release, shifts, trusted
from worktime.plans import jobs, people
from worktime.sources.workspace import new_run_dir

LOG = "datetime timestamp_ntz, username string, keyboard double, mouse double, host string, received_at timestamp_ntz"
WITH_SQL = [
    "trusted_log", "peak_presence", "host_handovers", "working_time_breaches", "arrival_shifts",
    "arrival_history_as_known", "attendance_cube",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql_on_dirty_tables(spark, odd_dir, name):
    assert_same(getattr(people, name)(spark, odd_dir), getattr(people, f"{name.upper()}_SQL"), odd_dir)


def test_average_hours_come_from_the_log_alone(spark, odd_dir):
    assert_same(jobs.average_hours_from_log(spark, odd_dir), jobs.AVERAGE_HOURS_FROM_LOG_SQL, odd_dir)


def test_refresh_replaces_the_stored_idle_table(spark, odd_dir):
    root = new_run_dir(spark, "refresh-test")
    spark.createDataFrame([("gone", 99.0)], "username string, idlehours double").write.parquet(f"{root}/idle")
    config = jobs.JobConfig(root, log=f"{odd_dir}/activity_log.parquet", idle=f"{root}/idle")
    jobs.refreshed_average_hours(spark, config)
    stored = {r.username: r.idlehours for r in spark.read.parquet(f"{root}/idle").collect()}
    report = {r.username: r.idle_hours for r in jobs.idle_job(spark, odd_dir).collect()}
    assert stored == report and "gone" not in stored


def _log(spark, *rows):
    """Rows of (username, time[, host[, received_at]])."""
    full = [(at, who, 1.0, 0.0, *(rest + ["h", at][len(rest):])) for who, at, *rest in rows]
    return spark.createDataFrame(full, LOG)


def _at(day, hour=0, minute=0, second=0, micro=0):
    return datetime(2026, 3, day, hour, minute, second, micro)


def test_peak_counts_both_ends_of_a_shift_and_carries_over_midnight(spark):
    log = _log(
        spark,
        ("ann", _at(2, 9)), ("ann", _at(2, 12)), ("ann", _at(2, 12)),
        ("bob", _at(2, 12)), ("bob", _at(2, 13)),  # arrives at the moment ann leaves: two people
        ("eve", _at(2, 12, 0, 0, 1)),  # one microsecond later ann is gone: still two
        ("kim", _at(2, 22)), ("kim", _at(3, 1)), ("lee", _at(2, 23)), ("lee", _at(3, 2)), (None, _at(2, 12)),
        ("ann", _at(3, 9)),
    )
    got = {tuple(r) for r in presence.peak_presence(log).collect()}
    assert got == {(date(2026, 3, 2), 2, _at(2, 12)), (date(2026, 3, 3), 2, _at(3))}


def test_peak_equals_counting_at_every_instant(spark):
    pick = random.Random(8)
    spans = {}
    for who in range(40):
        start = _at(2, 0) + timedelta(seconds=pick.randrange(40 * 3600))
        spans[f"u{who}"] = start, start + timedelta(seconds=pick.choice([0, 30, 90, 4000, 14000]))
    log = _log(spark, *[(who, at) for who, span in spans.items() for at in span])
    wanted = {}
    for day in (2, 3):
        moments = {_at(day)} | {s for s, _ in spans.values() if s.day == day}
        counts = {m: sum(s <= m <= e for s, e in spans.values()) for m in moments}
        most = max(counts.values())
        wanted[date(2026, 3, day)] = most, min(m for m, n in counts.items() if n == most)
    assert {r.work_date: (r.peak_users, r.peak_start) for r in presence.peak_presence(log).collect()} == wanted


def test_handovers_join_overlapping_stays_once(spark):
    log = _log(
        spark,
        ("ann", _at(2, 9), "a"), ("ann", _at(2, 12, 30), "a"),
        ("bob", _at(2, 12, 30), "a"), ("bob", _at(2, 14), "a"),  # shares one moment with ann
        ("eve", _at(2, 9), "a"), ("eve", _at(2, 11), "a"),  # starts together with ann
        ("eve", _at(2, 13), "b"), ("ann", _at(2, 13), "b"), ("ann", _at(2, 18), "b"),  # stays are apart by five hours
    )
    got = {tuple(r) for r in hosts.host_handovers(log.union(log)).collect()}
    assert got == {
        ("a", "ann", "bob", _at(2, 12, 30), _at(2, 12, 30)),
        ("a", "ann", "eve", _at(2, 9), _at(2, 11)),
        ("b", "ann", "eve", _at(2, 13), _at(2, 13)),
    }


def test_exactly_eleven_hours_of_rest_are_enough(spark):
    log = _log(spark, ("ann", _at(2, 9)), ("ann", _at(2, 20)), ("ann", _at(3, 7)), ("bob", _at(2, 20)), ("bob", _at(3, 6, 59, 59)))
    breaches = shifts.working_time_breaches(shifts.work_shifts(log, timedelta(hours=10, minutes=59))).collect()
    assert [(r.username, r.rule) for r in breaches] == [("bob", "short_rest")]


def test_trusted_log_of_itself_changes_only_copies(spark, odd_dir):
    once = people.trusted_log(spark, odd_dir)
    again = trusted.trusted_log(once.drop("copies"))
    assert again.where("copies <> 1").isEmpty()
    assert again.drop("copies").exceptAll(once.drop("copies")).isEmpty() and again.count() == once.count()
    log = spark.read.parquet(f"{odd_dir}/activity_log.parquet")
    assert once.agg(F.sum("copies")).first()[0] + trusted.set_aside(log).count() == log.count()


def test_arrival_changes_equal_an_exhaustive_search(spark):
    pick = random.Random(2)
    seconds = {}
    for who in range(60):
        size, move = pick.randint(8, 24), pick.choice([0, 1700, 1900, 7200])
        cut = pick.randint(3, size - 3)
        seconds[f"u{who}"] = [30000 + pick.choice([0, 0, 600]) + (move if i >= cut else 0) for i in range(size)]
    seconds["step"] = [30000] * 5 + [31800] * 5  # exactly half an hour
    rows = [(who, _at(1) + timedelta(days=i, seconds=s)) for who, series in seconds.items() for i, s in enumerate(series)]

    def distance(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)

    wanted = {}
    for who, series in seconds.items():
        cuts = [(distance(series[:k]) + distance(series[k:]), k) for k in range(5, len(series) - 4)]
        if cuts:
            k = min(cuts)[1]
            means = Fraction(sum(series[:k]), k), Fraction(sum(series[k:]), len(series) - k)
            if abs(means[0] - means[1]) >= 1800:
                wanted[who] = (date(2026, 3, 1) + timedelta(days=k), float(means[0]), float(means[1]))
    got = {r.person: (r.change_date, r.mean_before_second, r.mean_after_second) for r in arrivals.arrival_shifts(_log(spark, *rows)).collect()}
    assert got == wanted and "step" in got and len(got) > 10


def test_history_holds_only_what_had_arrived_by_midnight(spark):
    log = _log(
        spark,
        ("ann", _at(2, 10), "h", _at(2, 10)), ("ann", _at(2, 8), "h", _at(4, 12)),  # the early sample comes in on the 4th
        ("ann", _at(3, 8), "h", _at(5, 1)), ("ann", _at(4, 11), "h", _at(4, 11)), ("ann", _at(5, 8), "h", _at(5, 8)),
    )
    got = [tuple(r)[2:] for r in arrivals.arrival_history_as_known(log, 9 * 3600).orderBy("work_date").collect()]
    second, fourth = date(2026, 3, 2), date(2026, 3, 4)
    assert got == [(0, 0, None, False), (1, 1, second, False), (1, 1, second, True), (2, 1, fourth, False)]


def test_application_paths_equal_enumeration(spark):
    pick = random.Random(6)
    sessions = {s: [pick.choice("aabc") for _ in range(pick.randint(1, 12))] for s in range(30)}
    sessions |= {s: list("xyzxyzxyz") for s in range(30, 36)}
    rows = [(s, i, app, 1.0, None) for s, apps in sessions.items() for i, app in enumerate(apps)]
    rows += rows[:20] + [(0, 500, None, 1.0, None), (99, 0, "a", 0.0, 0.0)]
    export = spark.createDataFrame(rows, "session_id long, sample_seq long, active_app string, keyboard double, mouse double")
    found = Counter()
    for apps in sessions.values():
        steps = [a for i, a in enumerate(apps) if i == 0 or apps[i - 1] != a]
        found.update({tuple(steps[i:j]) for i in range(len(steps)) for j in range(i + 2, len(steps) + 1)})
    wanted = {path: n for path, n in found.items() if n >= 2 and n * 10 >= 37}
    got = {tuple(r.path): r.sessions for r in applications.application_paths(export).collect()}
    assert got == wanted and max(map(len, got)) == 9


def test_weekly_users_come_from_summaries_stored_in_several_runs(spark):
    users = spark.range(30_000).select(F.concat(F.lit("u"), "id").alias("username"), (F.col("id") % 20).cast("int").alias("day"))
    log = users.union(users.withColumn("day", (F.col("day") + 1) % 20)).select(
        "username", F.date_add(F.lit(date(2026, 3, 25)), F.col("day")).cast("timestamp_ntz").alias("datetime")
    )
    path = new_run_dir(spark, "rollup-test")
    for part in (log.where("datetime < '2026-04-01'"), log.where("datetime >= '2026-03-30'")):
        presence.store_daily_presence(part, path)
    got = {(r.period, r.period_start): (r.days, r.approx_users) for r in presence.presence_by_period(spark, path).collect()}
    for period in ("week", "month"):
        exact = log.groupBy(F.to_date(F.date_trunc(period, "datetime")).alias("p")).agg(
            F.count_distinct(F.to_date("datetime")).alias("days"), F.count_distinct("username").alias("users"))
        for r in exact.collect():
            days, users_found = got.pop((period, r.p))
            assert days == r.days and abs(users_found - r.users) <= 0.05 * r.users
    assert not got


# Made up for these tests.
SECRET = "not a real secret, only for tests"


def test_released_log_reports_the_same_figures(spark, odd_dir):
    spark.conf.set(release.SECRET_SETTING, SECRET)
    try:
        released = people.pseudonymous_log(spark, odd_dir)
    finally:
        spark.conf.unset(release.SECRET_SETTING)
    assert released.columns == ["datetime", "person", "keyboard", "mouse"]
    idle = jobs.idle_report(released.withColumnRenamed("person", "username"))
    _, original = duck(jobs.IDLE_JOB_SQL, odd_dir)
    assert sorted(r.idle_hours for r in idle.collect()) == sorted(r[2] for r in original)
    _, names = duck("SELECT count(*), count(username), count(DISTINCT username) FROM activity_log", odd_dir)
    assert released.agg(F.count(F.lit(1)), F.count("person"), F.count_distinct("person")).first() == names[0]


def test_pseudonyms_depend_on_name_and_secret_alone(spark):
    log = _log(spark, ("ann", _at(2)), ("Ann", _at(2)), ("ann ", _at(3)), (None, _at(3)), ("ann", _at(4)))

    def people_of(rows, secret):
        return [r.person for r in release.pseudonymous_log(rows, secret).collect()]

    names = people_of(log, SECRET)
    assert names[0] == names[4] and len(set(names)) == 4 and names[3] is None
    assert people_of(log.where("username = 'ann'"), SECRET) == [names[0]] * 2
    assert names[0] not in people_of(log, SECRET + "!")
    assert SECRET not in release.pseudonymous_log(log, SECRET)._jdf.queryExecution().toString()


@pytest.mark.parametrize("secret", [None, "short"])
def test_no_log_is_released_without_a_proper_secret(spark, odd_dir, secret):
    if secret:
        spark.conf.set(release.SECRET_SETTING, secret)
    try:
        with pytest.raises(ValueError, match="secret"):
            people.pseudonymous_log(spark, odd_dir)
    finally:
        spark.conf.unset(release.SECRET_SETTING)
