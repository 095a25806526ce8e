"""Per-user totals, report jobs and their SQL statements."""

import pytest
from tests.compare import assert_same
from worktime.plans import jobs, users


def test_publish_all_reports_matches_sql(spark, odd_dir):
    assert_same(jobs.publish_all_reports(spark, odd_dir), jobs.PUBLISH_ALL_REPORTS_SQL, odd_dir)


def test_sorted_reports_are_in_position_order(spark, medium_dir):
    rows = jobs.lowest_hours_job(spark, medium_dir).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    values = [r.average_hours for r in rows if r.average_hours is not None]
    assert values == sorted(values)
    assert all(r.average_hours is not None for r in rows[: len(values)])
