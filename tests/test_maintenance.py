"""Incremental maintenance, restatements and learned views."""

from datetime import datetime

import pytest

from tests.compare import assert_same, duck
from worktime.operators import incremental
from worktime.operators.attendance import daily_attendance
from worktime.plans import maintenance, models

CASES = [
    ("late_row_restatements", maintenance.late_row_restatements, maintenance.LATE_ROW_RESTATEMENTS_SQL),
    ("backfill_daily_attendance", maintenance.backfill_daily_attendance, maintenance.BACKFILL_DAILY_ATTENDANCE_SQL),
    ("incremental_daily_merge", maintenance.incremental_daily_merge, maintenance.INCREMENTAL_DAILY_MERGE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_dirty_tables(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_small_scale(spark, small_dir, name, query, sql):
    assert_same(query(spark, small_dir), sql, small_dir)


def test_backfill_removes_a_date_without_rows_and_can_be_repeated(spark, tmp_path):
    def log(*days):
        rows = [(datetime(2026, 3, d, 8), "ann", 1.0, 0.0) for d in days]
        return spark.createDataFrame(rows, "datetime timestamp_ntz, username string, keyboard double, mouse double")

    table = str(tmp_path / "daily")
    incremental.write_daily_table(daily_attendance(log(1, 2, 3, 4)), table)
    for _ in range(2):
        incremental.backfill(spark, log(3, 5), table, "2026-03-02", "2026-03-03", 9 * 3600, 6)
        assert sorted(r.work_date.day for r in incremental.read_daily_table(spark, table).collect()) == [1, 3, 4]


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_covers_final_week_and_ranks_well(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = models.lateness_forecast(spark, data_dir).collect()
    _, keys = duck(
        "SELECT DISTINCT username, datetime::DATE FROM activity_log "
        "WHERE datetime::DATE BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'",
        data_dir,
    )
    assert sorted((r.username or "", r.work_date) for r in rows) == sorted((u or "", d) for u, d in keys)
    assert all(r.p_late is not None and 0.0 <= r.p_late <= 1.0 for r in rows)
    assert _auc([(r.p_late, r.is_late) for r in rows]) >= 0.75


def test_clusters_cover_every_timed_user(spark, odd_dir):
    rows = models.typical_day_clusters(spark, odd_dir).collect()
    _, users = duck("SELECT DISTINCT username FROM activity_log WHERE datetime IS NOT NULL", odd_dir)
    assert sorted((r.username or "") for r in rows) == sorted((u or "") for (u,) in users)
    assert {r.cluster for r in rows} <= set(range(4))
    assert len({r.cluster for r in rows}) > 1
