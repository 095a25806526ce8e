"""Tables written by micro-batches: replays, versions of a key, rewrites and alert events."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from worktime.operators.idle import stretches
from worktime.operators.incremental import on_any_date
from worktime.streaming import agents, jobs
from worktime.sources import keyed
from worktime.sources.keyed import KeyedTable

SCHEMA = "who string, day date, n bigint"
DAY = date(2026, 3, 2)


def _rows(spark, *rows):
    return spark.createDataFrame([(who, DAY, n) for who, n in rows], SCHEMA)


def _content(table):
    return sorted((r.who or "", r.n) for r in table.read().collect())


@pytest.fixture
def newest(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "newest"), ("who", "day"), SCHEMA, "day")


@pytest.fixture
def summed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "summed"), ("who", "day"), SCHEMA, "day", {"n": F.sum})


def test_newest_batch_replaces_all_rows_of_its_keys(spark, newest):
    newest.write(_rows(spark, ("ann", 1), ("ann", 2), (None, 3)), 0)
    newest.write(_rows(spark, ("ann", 5)), 1, replaced_keys=_rows(spark, ("ann", 0), (None, 0)))
    newest.write(_rows(spark, ("bob", 7)), 2)
    assert _content(newest) == [("ann", 5), ("bob", 7)]


def test_versions_add_up_also_after_a_rewrite(spark, summed, tmp_path):
    for batch in range(5):
        summed.write(_rows(spark, ("ann", 1), (None, batch)), batch)
    copy = summed.rewrite(str(tmp_path / "copy"), 4)
    assert _content(summed) == _content(copy) == [("", 10), ("ann", 5)]
    copy.write(_rows(spark, ("ann", 1)), 5)
    assert _content(copy) == [("", 10), ("ann", 6)]


def test_replayed_batch_replaces_its_first_attempt(spark, newest, summed):
    for table in (newest, summed):
        for batch in (0, 1, 1, 1):
            table.write(_rows(spark, ("ann", batch + 1)), batch)
    assert (_content(newest), _content(summed)) == ([("ann", 2)], [("ann", 3)])


def test_matching_rows_are_those_after_the_given_batch(spark, summed):
    for batch in range(3):
        summed.write(_rows(spark, ("ann", 1), ("bob", 1)), batch)
    wanted = _rows(spark, ("ann", 0)).select("who", "day")
    assert [(r.who, r.n) for r in summed.read_matching(wanted, 1).collect()] == [("ann", 2)]


@pytest.mark.parametrize("few", [0, keyed.FEW_KEYS])
def test_touched_days_are_read_whole_and_shuffled_once(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(keyed, "FEW_KEYS", few)
    table = KeyedTable(spark, str(tmp_path / "instants"), ("username", "work_date", "datetime"), jobs.INSTANTS, "work_date",
                       {"active_n": F.sum, "inactive_n": F.sum})

    def instants(*rows):
        return spark.createDataFrame([(who, at and at.date(), at, 1, 0) for who, at in rows], jobs.INSTANTS)

    nine, ten = datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 10)
    table.write(instants(("ann", nine), ("bob", nine), (None, nine), ("ann", None)), 0)
    table.write(instants(("ann", nine), ("ann", ten), (None, ten), ("bob", None)), 1)
    table.write(instants(("ann", ten), ("bob", ten)), 2)
    touched = table.written(1).select("username", "work_date").distinct()
    rows = table.read_touched(touched, 1)
    assert {(r.username, r.datetime, r.active_n) for r in rows.collect()} == {
        ("ann", nine, 2), ("ann", ten, 1), (None, nine, 1), (None, ten, 1), ("bob", None, 1)}
    if few == 0:
        plan = stretches(rows)._jdf.queryExecution().sparkPlan().toString()
        prepared = stretches(rows)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and prepared.count("Exchange hashpartitioning") == 1


def test_rows_of_other_keys_are_left_out_also_with_many_keys(spark, summed):
    def numbered(first, last):
        return spark.range(first, last).selectExpr("if(id = 0, null, string(id)) AS who", f"DATE'{DAY}' AS day", "id AS n")

    summed.write(numbered(0, 300_000), 0)
    summed.write(numbered(0, 150_000), 1)
    wanted = summed.written(1).select("who", "day")
    assert summed.versions_around(wanted, 1).count() == 300_000


def test_all_files_landed_since_the_last_batch_form_one_batch(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / d) for d in ("landing", "tables", "checkpoint"))
    for day in (2, 3):
        rows = [(datetime(2026, 3, day, 10, m), f"user{m}", 1.0, 0.0, "h1", datetime(2026, 3, day, 11)) for m in range(4)]
        spark.createDataFrame(rows, jobs.LOG_SCHEMA).repartition(4, "username").write.parquet(f"{source}/{day}")
        jobs.start_late_alerts(jobs.log_stream(spark, f"{source}/*/*.parquet"), root, checkpoint).awaitTermination()
    events = jobs.read_alert_events(spark, root).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in events} == {0: 4, 1: 4}


def test_empty_batches_leave_a_readable_table(spark, newest):
    newest.write(_rows(spark), 0)
    assert _content(newest) == []


def test_only_the_listed_dates_are_read(spark):
    days = [date(1970, 1, 1), DAY, date(2026, 3, 3), None]
    rows = [(datetime(d.year, d.month, d.day, 23, 59) if d else None,) for d in [*days, date(2026, 3, 4), date(2000, 1, 1)]]
    log = spark.createDataFrame(rows, "datetime timestamp_ntz")
    assert sorted(r[0].date() for r in on_any_date(log, days[:3]).collect()) == days[:3]
    assert on_any_date(log, []).count() == 0


def test_alerts_are_raised_corrected_and_withdrawn_once(spark, tmp_path):
    def sample(who, hour, minute):
        return (datetime(2026, 3, 2, hour, minute), who, 1.0, 0.0, "h1", datetime(2026, 3, 3))

    batches = [
        [sample("ann", 9, 30), sample("bob", 10, 0), sample("eve", 8, 0), sample(None, 9, 1)],
        [sample("ann", 9, 10), sample("bob", 8, 59), sample("eve", 11, 0)],
        [sample("ann", 12, 0), sample("bob", 13, 0)],
    ]
    source, root, checkpoint = (str(tmp_path / d) for d in ("landing", "tables", "checkpoint"))
    for place, rows in enumerate(batches):
        spark.createDataFrame(rows, jobs.LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/{place}")
        jobs.start_late_alerts(jobs.log_stream(spark, f"{source}/*/*.parquet"), root, checkpoint).awaitTermination()
    events = sorted((r.batch_id, r.username or "", r.event) for r in jobs.read_alert_events(spark, root).collect())
    assert events == [(0, "", "raised"), (0, "ann", "raised"), (0, "bob", "raised"),
                      (1, "ann", "corrected"), (1, "bob", "withdrawn")]
    standing = sorted((r.username or "", r.late_seconds) for r in jobs.read_late_alerts(spark, root).collect())
    assert standing == [("", 60), ("ann", 600)]


def test_silences_are_reported_while_they_last_and_corrected_by_late_rows(spark, tmp_path):
    def sample(host, hour, minute, received=None):
        at = datetime(2026, 3, 2, hour, minute)
        return (at, "ann", 1.0, 0.0, host, received or at)

    def at(hour, minute=0):
        return datetime(2026, 3, 2, hour, minute)

    batches = [
        [sample("quiet", 9, 0), sample("busy", 9, 0), sample("busy", 9, 5), sample("filled", 9, 0)],
        [sample("busy", 9, 10), sample("busy", 9, 15)],  # quiet and filled have been silent for 15 minutes
        [sample("busy", 9, 20)],  # still silent: no second alert
        [sample("quiet", 10, 0), sample("filled", 9, 10, at(10)), sample("busy", 10, 0)],
        [sample("busy", 15, 0)],  # the others have gone home: filled is withdrawn
        [sample("quiet", 9, 30, at(15, 1))],  # splits the finished silence
    ]
    source, root, checkpoint = (str(tmp_path / d) for d in ("landing", "tables", "checkpoint"))
    for place, rows in enumerate(batches):
        spark.createDataFrame(rows, jobs.LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/{place}")
        stream = jobs.log_stream(spark, f"{source}/*/*.parquet")
        agents.start_silence_alerts(stream, root, checkpoint).awaitTermination()
    events = {}
    for r in agents.read_silence_events(spark, root).orderBy("batch_id", "last_sample").collect():
        events.setdefault(r.host, []).append((r.batch_id, r.event, r.last_sample, r.next_sample))
    assert events == {
        "quiet": [(1, "raised", at(9), None), (3, "ended", at(9), at(10)),
                  (5, "corrected", at(9), at(9, 30)), (5, "raised", at(9, 30), at(10))],
        "filled": [(1, "raised", at(9), None), (3, "withdrawn", at(9), None), (3, "raised", at(9, 10), None),
                   (4, "withdrawn", at(9, 10), None)],
        "busy": [(3, "raised", at(9, 20), at(10))],
    }
    silences = sorted((r.host, r.last_sample, r.silent_seconds) for r in agents.read_silences(spark, root).collect())
    assert silences == [("busy", at(9, 20), 2400), ("quiet", at(9), 1800), ("quiet", at(9, 30), 1800)]
