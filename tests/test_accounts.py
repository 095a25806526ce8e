"""Accounts erased on request, and people found at two sites."""

import random
import re
import unicodedata

import pytest

from tests.small_tables import write_small_tables
from worktime.operators.matching import ACCENTED, PLAIN, _accounts, matching_accounts
from worktime.plans.erasure import StoredTable, erase_accounts, erase_from
from worktime.plans.jobs import REPORT_NAMES, JobConfig, targets_under
from worktime.sources.tables import table_path


@pytest.fixture
def stored(spark):
    """Small tables of this test's own, as an erasure job gets them."""
    root = write_small_tables(spark)
    log, export, idle = (table_path(root, n) for n in ("activity_log", "activity_export", "stored_idle"))
    tables = [StoredTable("activity_log", log), StoredTable("activity_export", export, "user_name"), StoredTable("stored_idle", idle)]
    return tables, JobConfig(f"{root}/reports", log=log, idle=idle)


def _rows(spark, table):
    return sorted(map(repr, spark.read.parquet(table.place).collect()))


def test_all_spellings_of_a_listed_account_go_and_other_rows_stay_unchanged(spark, stored):
    tables, config = stored
    before = [_rows(spark, t) for t in tables]
    record = erase_accounts(spark, [" Bob", "bob", "an", "KIM\t"], tables, config).collect()
    assert [tuple(r) for r in record] == [("activity_log", 4, 10), ("activity_export", 4, 2), ("stored_idle", 0, 4)]
    for table, rows in zip(tables, before):
        assert _rows(spark, table) == [r for r in rows if not re.search(r"'(bob|BOB |kim)'", r)]


def test_reports_are_published_without_the_erased_account(spark, stored):
    tables, config = stored
    for names, expected in (([], {"ann", "bob", "BOB ", None}), (["ann"], {"bob", "BOB ", None})):
        erase_accounts(spark, names, tables, config)
        for report in REPORT_NAMES:
            target = targets_under(config.output_root, report)
            for published in (spark.read.parquet(target.table), spark.read.schema("username string").json(target.json_path)):
                assert {r.username for r in published.collect()} == expected


def test_a_second_run_removes_nothing(spark, stored):
    tables, config = stored
    first = erase_accounts(spark, ["ann"], tables, config).collect()
    second = erase_accounts(spark, ["ann"], tables, config).collect()
    assert [(r.table_name, 0, r.kept_rows) for r in first] == [tuple(r) for r in second]


def test_each_table_loses_the_exact_spellings_it_holds(spark, tmp_path):
    place = str(tmp_path / "log")
    rows = [("Bob",), ("bob ",), ("bob",), ("bobby",), (None,), ("",)]
    spark.createDataFrame(rows * 2, "username string").write.parquet(place)
    assert erase_from(spark, ["BOB"], StoredTable("log", place)) == (6, 6)
    assert sorted(r.username or "-" for r in spark.read.parquet(place).collect()) == ["-"] * 4 + ["bobby"] * 2
    assert erase_from(spark, ["BOB"], StoredTable("log", place)) == (0, 6)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _parts(account):
    plain = "".join(c for c in unicodedata.normalize("NFD", account.lower()) if not unicodedata.combining(c))
    return [p for p in re.split(r"[^a-z]+", plain) if p]


def test_matches_equal_comparing_all_accounts(spark):
    draw = random.Random(5)
    first, family = ["anna", "änna", "ann", "bo", "jo", "marta"], ["berg", "bergs", "borg", "li", "annas", "lindqvist"]
    here = sorted({f"{draw.choice(first)}.{draw.choice(family)}{draw.randrange(3)}" for _ in range(60)})
    there = sorted({draw.choice(["{1}_{0}", "{0}{1}", "{0} {1}-x", "{0}.{1}9"]).format(draw.choice(first).upper(), draw.choice(family)) for _ in range(60)})
    expected = set()
    for account in there:
        name, found = "".join(_parts(account)), []
        for other in here:
            parts = _parts(other)
            orders = ["".join(parts[i:] + parts[:i]) for i in range(len(parts))]
            near = [e for o in orders if (e := _edits(name, o)) <= (min(len(o), len(name)) >= 8)]
            found += [(min(near), other)] if near else []
        if found:
            expected.add((account, min(found)[1], min(found)[0], len(found)))
    assert {e[2] for e in expected} == {0, 1}
    got = matching_accounts(
        spark.createDataFrame([(a,) for a in [*here, *here, None, "", "17"]], "username string"),
        spark.createDataFrame([(a,) for a in [*there, None, "17"]], "login string"),
        there_account="login",
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_names_are_taken_apart_once_per_account(spark):
    plan = _accounts(spark.range(9).selectExpr("concat('ann.berg', id % 3) AS login"), "login")._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "split(" in above and "split(" not in below


def test_accents_have_plain_forms():
    assert [unicodedata.normalize("NFD", c)[0] for c in ACCENTED.replace("ø", "o")] == list(PLAIN)
