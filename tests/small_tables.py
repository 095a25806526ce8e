"""Small stored tables whose reports can be worked out by hand.

Monday 2 to Thursday 5 March 2026.  ann is late on Tuesday and Wednesday, bob on
Wednesday; one of ann's samples came twice, and bob's Wednesday three days late.
"""

from datetime import datetime

from worktime.sources.tables import table_path
from worktime.sources.workspace import new_run_dir

LOG = "datetime timestamp_ntz, username string, keyboard double, mouse double, host string, received_at timestamp_ntz"


def at(day, hour=0, minute=0, second=0, micro=0):
    return datetime(2026, 3, day, hour, minute, second, micro)


LOG_ROWS = [
    (at(2, 8), "ann", 1.0, 0.0, "h1", at(2, 8)),
    (at(2, 17), "ann", 0.0, 2.0, "h1", at(2, 17)),
    (at(3, 9, 30), "ann", 3.0, 0.0, "h1", at(3, 10)),
    (at(3, 9, 30), "ann", 3.0, 0.0, "h1", at(3, 10)),
    (at(3, 9, 31), "ann", 0.0, 0.0, "h2", at(3, 10)),
    (at(3, 18), "ann", 1.0, 0.0, "h1", at(3, 18)),
    (at(4, 9, 10), "ann", 1.0, 0.0, "h1", at(4, 9, 10)),
    (at(4, 16), "ann", 1.0, 0.0, "h1", at(4, 16)),
    (None, "ann", 1.0, 0.0, "h1", at(4, 16)),
    (at(2, 9), "bob", 1.0, 0.0, "h3", at(2, 9)),
    (at(2, 19), "bob", 1.0, 0.0, "h3", at(2, 19)),
    (at(4, 12), "bob", 1.0, 0.0, "h3", at(7, 8)),
    (at(5, 7), "BOB ", None, -1.0, "h3", at(5, 7)),
    (at(3, 10), None, 1.0, 1.0, "h4", at(3, 10)),
]

EXPORT = (
    "datetime string, user_name string, team string, keyboard double, mouse double, host_name string, "
    "session_id long, sample_seq long"
)
EXPORT_ROWS = [
    ("2026-03-02 08:00:00", "kim", "x", 1.0, 0.0, "l1", 1, 0),
    ("2026-03-02 08:05:00", "kim", "x", -0.0, 0.0, "l1", 1, 1),
    ("2026-03-02 08:05:00", "kim", "x", 0.0, 0.0, "l1", 1, 1),
    ("2026-03-02 08:20:00", "kim", "x", 1.0, 0.0, "l1", 1, 4),
    ("2026-03-02 09:00:00.5", "lee", "x", 1.0, None, "l2", 2, 3),
    ("N/A", "lee", "x", 1.0, None, "l2", 2, 4),
]
IDLE_ROWS = [("ann", 1.5), ("ann", 1.0), ("gone", 2.0), (None, 0.0)]


def write_small_tables(spark) -> str:
    root = new_run_dir(spark, "small-tables")
    for name, rows, schema in (
        ("activity_log", LOG_ROWS, LOG),
        ("activity_export", EXPORT_ROWS, EXPORT),
        ("stored_idle", IDLE_ROWS, "username string, idlehours double"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(root, name))
    return root
