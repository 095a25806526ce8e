"""Sources and sinks: round trips through Parquet table folders, JSON, XML and CSV."""

from __future__ import annotations

import math

import pytest

from worktime.config import JdbcSettings
from worktime.plans.jobs import STORED_IDLE_SCHEMA, JobConfig, published_rows, targets_under
from worktime.sources.sinks import publish_report
from worktime.sources.workspace import new_run_dir

# Made-up names for the test: markup characters, non-ASCII letters, spaces and empty text.
ODD_ROWS = [
    ("plain.user", 1.25),
    ("köly.gúntsa", 0.0),
    ("<b>&amp;\"quoted\"</b>", 3.5),
    ("  padded  ", 2.0),
    ("", 1.0),
    (None, 6.75),
    ("nan.value", float("nan")),
    ("no.value", None),
    ("plain.user", 1.25),
]


def _norm(rows):
    return sorted(
        ((u, "nan" if isinstance(v, float) and math.isnan(v) else v) for u, v in rows),
        key=lambda r: (r[0] is None, str(r[0]), str(r[1])),
    )


def test_publish_round_trip_keeps_rows_text_and_nulls(spark):
    df = spark.createDataFrame(ODD_ROWS, STORED_IDLE_SCHEMA)
    target = targets_under(new_run_dir(spark, "sink-test"), "odd")
    publish_report(df, target)
    publish_report(df, target)
    back = published_rows(spark, target, STORED_IDLE_SCHEMA).collect()
    for sink in ("table", "json", "xml"):
        got = [(r.username, r.idlehours) for r in back if r.sink == sink]
        assert _norm(got) == _norm(ODD_ROWS), sink


def test_xml_has_root_and_row_tags(spark):
    df = spark.createDataFrame([("a", 1.0)], STORED_IDLE_SCHEMA)
    target = targets_under(new_run_dir(spark, "xml-test"), "tags")
    publish_report(df, target)
    text = "".join(r.value for r in spark.read.text(target.xml_path).collect())
    assert "<Userlogs>" in text and "<Userlog>" in text and "<username>a</username>" in text


def test_publish_empty_report(spark):
    df = spark.createDataFrame([], STORED_IDLE_SCHEMA)
    target = targets_under(new_run_dir(spark, "empty-test"), "empty")
    publish_report(df, target)
    assert published_rows(spark, target, STORED_IDLE_SCHEMA).count() == 0


def test_jdbc_settings_validate_and_build_options():
    # Made-up connection settings for the test.
    s = JdbcSettings(url="jdbc:mysql://db.example/attendance", table="userlog", user="reader", password="secret",
                     partition_column="datetime", lower_bound="2026-03-01", upper_bound="2026-04-01",
                     num_partitions=16)
    opts = s.options()
    assert opts["preferTimestampNTZ"] == "true" and opts["partitionColumn"] == "datetime" and opts["numPartitions"] == "16"
    with pytest.raises(ValueError):
        JdbcSettings(url="", table="t")
    with pytest.raises(ValueError):
        JdbcSettings(url="jdbc:x", table="t", partition_column="datetime")
    conf = {"w.url": "jdbc:x", "w.table": "t", "w.numPartitions": None}
    assert JdbcSettings.from_conf(conf, "w").table == "t"
