"""The attendance report jobs and their publication.

Each ``*_report`` function builds a report from frames; each query function
of ``(spark, data_dir)`` runs it over the stored tables; each ``run_*``
function is the end-to-end job that reads its inputs from configured
sources and publishes the result to a table, a JSON folder and an XML folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worktime.config import JdbcSettings, Params
from worktime.operators import attendance, hours, idle, lateness, summary
from worktime.operators.reports import sorted_report
from worktime.plans import _sql
from worktime.plans._inputs import activity_export, activity_log, stored_idle
from worktime.sources.export import export_as_log, read_export_csv
from worktime.sources.log import activity_columns, read_log_jdbc, read_log_parquet
from worktime.sources.jdbc import read_jdbc
from worktime.sources.sinks import ReportTarget, publish_report as publish, read_back_table, read_published, write_table
from worktime.sources.tables import ACTIVITY_LOG, STORED_IDLE, table_path
from worktime.sources.workspace import new_run_dir

DEFAULTS = Params()


# ---------------------------------------------------------------- idle hours


def idle_report(log: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """position, username, idle_hours: most idle first."""
    per_user = idle.idle_hours_by_user(log, params.min_idle_samples, params.sample_minutes)
    return sorted_report(per_user, "idle_hours", descending=True)


def idle_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Publish idle hours per user of the whole activity log, most idle first; return the published table."""
    config = JobConfig(new_run_dir(spark, "idle-job"), log=table_path(data_dir, ACTIVITY_LOG), params=params)
    return read_back_table(spark, run_idle_job(spark, config)["idle_hours"].table)


IDLE_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY idle_hours DESC, username ASC NULLS LAST)::BIGINT AS position,
       username, idle_hours
FROM ({_sql.idle_by_user()})
"""


# ------------------------------------------------------------- average hours


def average_hours_of(log: DataFrame, idle_table: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """username, average_hours: (summed spans - stored idle) / days per log user."""
    return hours.average_hours(hours.total_work_hundredths(log), hours.idle_lookup(idle_table), params.days)


def highest_hours_report(log: DataFrame, idle_table: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    return sorted_report(average_hours_of(log, idle_table, params), "average_hours", descending=True)


def lowest_hours_report(log: DataFrame, idle_table: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    return sorted_report(average_hours_of(log, idle_table, params), "average_hours", descending=False)


def _average_hours_job(spark: SparkSession, data_dir: str, name: str, params: Params) -> DataFrame:
    config = JobConfig(
        new_run_dir(spark, "average-hours-job"),
        log=table_path(data_dir, ACTIVITY_LOG),
        idle=table_path(data_dir, STORED_IDLE),
        params=params,
    )
    return read_back_table(spark, run_average_hours_jobs(spark, config, (name,))[name].table)


def highest_hours_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Publish average daily hours net of stored idle hours, highest first; return the published table."""
    return _average_hours_job(spark, data_dir, "highest_average_hours", params)


def lowest_hours_job(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Publish average daily hours net of stored idle hours, lowest first; return the published table."""
    return _average_hours_job(spark, data_dir, "lowest_average_hours", params)


def average_hours_from_log(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Replace stored idle hours by those of the log, publish both average-hours reports, and return them joined."""
    root = new_run_dir(spark, "average-hours-from-log")
    config = JobConfig(root, log=table_path(data_dir, ACTIVITY_LOG), idle=f"{root}/stored_idle", params=params)
    return refreshed_average_hours(spark, config)


def refreshed_average_hours(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Refresh the configured idle table, publish the reports, and return idle, average and both places per user."""
    refresh_stored_idle(spark, config)
    targets = run_average_hours_jobs(spark, config)
    highest = read_back_table(spark, targets["highest_average_hours"].table)
    lowest = read_back_table(spark, targets["lowest_average_hours"].table).select(
        F.col("username").alias("low_user"), F.col("position").alias("lowest_position")
    )
    stored = _read_idle(spark, config.idle).select(F.col("username").alias("idle_user"), F.col("idlehours").alias("idle_hours"))
    user = F.col("username")
    return (
        highest.join(lowest, user.eqNullSafe(F.col("low_user")))
        .join(stored, user.eqNullSafe(F.col("idle_user")))
        .select("username", "idle_hours", "average_hours", F.col("position").alias("highest_position"), "lowest_position")
    )


AVERAGE_HOURS_FROM_LOG_SQL = f"""
WITH t AS (SELECT u.username, {_sql.half_up('sum(d.work_seconds) * 100', '3600')} AS total_h
           FROM ({_sql.USERS}) u LEFT JOIN ({_sql.user_days()}) d ON u.username IS NOT DISTINCT FROM d.username
           GROUP BY ALL),
a AS (SELECT t.username, i.idle_hours,
             {_sql.half_up('t.total_h - round(i.idle_hours * 100)::BIGINT', '6')} / 100 AS average_hours
      FROM t JOIN ({_sql.idle_by_user()}) i ON t.username IS NOT DISTINCT FROM i.username)
SELECT username, idle_hours, average_hours,
       row_number() OVER (ORDER BY average_hours DESC NULLS LAST, username ASC NULLS LAST)::BIGINT AS highest_position,
       row_number() OVER (ORDER BY average_hours ASC NULLS LAST, username ASC NULLS LAST)::BIGINT AS lowest_position
FROM a
"""


_AVERAGE_HOURS = f"""
WITH t AS (SELECT u.username, {_sql.half_up('sum(d.work_seconds) * 100', '3600')} AS total_h
           FROM ({_sql.USERS}) u LEFT JOIN ({_sql.user_days()}) d ON u.username IS NOT DISTINCT FROM d.username
           GROUP BY ALL),
i AS (SELECT username, round(max(idlehours) * 100)::BIGINT AS idle_h FROM stored_idle GROUP BY ALL)
SELECT t.username, {_sql.half_up('t.total_h - coalesce(i.idle_h, 0)', '6')} / 100 AS average_hours
FROM t LEFT JOIN i ON t.username IS NOT DISTINCT FROM i.username
"""

HIGHEST_HOURS_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY average_hours DESC NULLS LAST, username ASC NULLS LAST)::BIGINT AS position,
       username, average_hours
FROM ({_AVERAGE_HOURS})
"""

LOWEST_HOURS_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY average_hours ASC NULLS LAST, username ASC NULLS LAST)::BIGINT AS position,
       username, average_hours
FROM ({_AVERAGE_HOURS})
"""


# ------------------------------------------------------------------ lateness


def _working_days(log: DataFrame, params: Params):
    """The working-day count that leave is taken from: the caller's, or the distinct dates of the log."""
    return lateness.working_days(log).scalar() if params.working_days is None else F.lit(params.working_days)


def lateness_report(log: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """username, late_count, average_late_hours, leave_days from any canonical log."""
    totals = lateness.late_totals(log, params.shift_seconds)
    return totals.select(
        "username",
        "late_count",
        "average_late_hours",
        (_working_days(log, params) - F.col("attendance_days")).cast("long").alias("leave_days"),
    )


def lateness_of_export(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Publish the three lateness reports of the configured export; return them joined, one row per user."""
    targets = run_lateness_job(spark, config)
    late, average, leave = (
        read_back_table(spark, targets[name].table).withColumnRenamed("username", f"u{i}")
        for i, name in enumerate(("late_count", "average_late_hours", "leave_days"))
    )
    return (
        late.join(average, F.col("u0").eqNullSafe(F.col("u1")))
        .join(leave, F.col("u0").eqNullSafe(F.col("u2")))
        .select(F.col("u0").alias("username"), "late_count", "average_late_hours", "leave_days")
    )


def leave_days(spark: SparkSession, data_dir: str, working_days: int = 20) -> DataFrame:
    """Publish each exported user's days of leave out of ``working_days``; return the published table."""
    log = export_as_log(activity_export(spark, data_dir))
    report = lateness_report(log, Params(working_days=working_days)).select("username", "leave_days")
    target = _publish(report, targets_under(new_run_dir(spark, "leave-days"), "leave_days"))
    return read_back_table(spark, target.table)


LEAVE_DAYS_SQL = f"""
SELECT username, (20 - count(DISTINCT datetime::DATE))::BIGINT AS leave_days FROM ({_sql.EXPORT_AS_LOG}) GROUP BY ALL
"""

_EXPORT_DAYS = _sql.user_days("export_log")

LATENESS_JOB_SQL = f"""
WITH export_log AS ({_sql.EXPORT_AS_LOG}),
d AS ({_EXPORT_DAYS}),
t AS (SELECT u.username, count(d.work_date) FILTER (WHERE d.is_late)::BIGINT AS late_count,
             coalesce(sum(d.late_seconds), 0) AS late_s, count(d.work_date) AS days
      FROM (SELECT DISTINCT username FROM export_log) u
      LEFT JOIN d ON u.username IS NOT DISTINCT FROM d.username GROUP BY ALL)
SELECT username, late_count,
       CASE WHEN late_count > 0 THEN {_sql.half_up('late_s * 100', 'late_count * 3600')} / 100 END
         AS average_late_hours,
       ((SELECT count(DISTINCT datetime::DATE) FROM export_log) - days)::BIGINT AS leave_days
FROM t
"""


# ---------------------------------------------------------------- publishing

STORED_IDLE_SCHEMA = T.StructType(
    [T.StructField("username", T.StringType()), T.StructField("idlehours", T.DoubleType())]
)


def targets_under(root: str, name: str) -> ReportTarget:
    """A table folder, JSON folder and XML folder for report ``name`` under ``root``."""
    return ReportTarget(table=f"{root}/table/{name}", json_path=f"{root}/json/{name}", xml_path=f"{root}/xml/{name}")


def published_rows(spark: SparkSession, target: ReportTarget, schema: T.StructType) -> DataFrame:
    """One frame of every sink's content, tagged with the sink name."""
    frames = read_published(spark, target, schema)
    out = None
    for sink in ("table", "json", "xml"):
        tagged = frames[sink].select(F.lit(sink).alias("sink"), *[f.name for f in schema.fields])
        out = tagged if out is None else out.unionByName(tagged)
    return out


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored idle table as a report (twice, to show it replaces) and read it back."""
    report = stored_idle(spark, data_dir)
    target = targets_under(new_run_dir(spark, "publish-report"), "idle_hours")
    publish(report, target)
    publish(report, target)
    return published_rows(spark, target, STORED_IDLE_SCHEMA)


PUBLISH_REPORT_SQL = """
SELECT s.sink, i.username, i.idlehours
FROM stored_idle i, (VALUES ('table'), ('json'), ('xml')) s(sink)
"""

REPORT_VALUE_SCHEMA = T.StructType(
    [T.StructField("username", T.StringType()), T.StructField("value", T.DoubleType())]
)

REPORT_NAMES = (
    "late_count", "average_late_hours", "leave_days",
    "idle_hours", "highest_average_hours", "lowest_average_hours",
)


def per_user_figures(log: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    facts = attendance.daily_attendance(log, params.shift_seconds, params.min_idle_samples)
    return summary.per_user_totals(facts, log, params.sample_minutes)


def reports_from_figures(figures: DataFrame, log: DataFrame, idle_table: DataFrame,
                         params: Params = DEFAULTS) -> dict[str, DataFrame]:
    from worktime.functions import half_up

    total_h = figures.select("username", half_up(F.col("work_seconds") * F.lit(100), 3600).alias("total_h"))
    average = hours.average_hours(total_h, hours.idle_lookup(idle_table), params.days).persist()
    working = _working_days(log, params)
    return {
        "late_count": sorted_report(figures.select("username", "late_count"), "late_count", True),
        "average_late_hours": figures.select(
            "username",
            lateness.average_late(F.col("total_late_seconds"), F.col("late_count")).alias("average_late_hours"),
        ),
        "leave_days": figures.select(
            "username", (working - F.col("attendance_days")).cast("long").alias("leave_days")
        ),
        "idle_hours": sorted_report(
            figures.select("username", (F.col("idle_h") / F.lit(100)).alias("idle_hours")), "idle_hours", True
        ),
        "highest_average_hours": sorted_report(average, "average_hours", True),
        "lowest_average_hours": sorted_report(average, "average_hours", False),
    }


def publish_all_reports(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Compute and publish the six reports from the log; return what the JSON folders hold."""
    config = JobConfig(
        new_run_dir(spark, "all-reports"),
        log=table_path(data_dir, ACTIVITY_LOG),
        idle=table_path(data_dir, STORED_IDLE),
        params=params,
    )
    targets = run_all_reports(spark, config)
    out = None
    for name in REPORT_NAMES:
        stored = read_back_table(spark, targets[name].table)
        measure = [c for c in stored.columns if c not in ("position", "username")][0]
        schema = T.StructType([T.StructField("username", T.StringType()),
                               T.StructField(measure, stored.schema[measure].dataType)])
        back = spark.read.schema(schema).json(targets[name].json_path).select(
            F.lit(name).alias("report"), "username", F.col(measure).cast("double").alias("value")
        )
        out = back if out is None else out.unionByName(back)
    return out


_SUMMARY_FIGURES = f"""
WITH d AS ({_sql.user_days()}),
i AS ({_sql.idle_samples()}),
per_day AS (SELECT d.*, coalesce({_sql.half_up('i.idle_samples * 500', '60')}, 0) AS idle_h
            FROM d LEFT JOIN i ON d.username IS NOT DISTINCT FROM i.username AND d.work_date = i.work_date)
SELECT u.username, coalesce(sum(p.idle_h), 0) AS idle_h,
       count(p.work_date) FILTER (WHERE p.is_late)::BIGINT AS late_count,
       coalesce(sum(p.late_seconds), 0) AS late_s, count(p.work_date) AS days
FROM ({_sql.USERS}) u LEFT JOIN per_day p ON u.username IS NOT DISTINCT FROM p.username GROUP BY ALL
"""

PUBLISH_ALL_REPORTS_SQL = f"""
WITH f AS ({_SUMMARY_FIGURES}), a AS ({_AVERAGE_HOURS})
SELECT 'late_count' AS report, username, late_count::DOUBLE AS value FROM f
UNION ALL
SELECT 'average_late_hours', username,
       CASE WHEN late_count > 0 THEN {_sql.half_up('late_s * 100', 'late_count * 3600')} / 100 END FROM f
UNION ALL
SELECT 'leave_days', username, ((SELECT count(*) FROM ({_sql.WORKING_DATES})) - days)::DOUBLE FROM f
UNION ALL
SELECT 'idle_hours', username, idle_h / 100 FROM f
UNION ALL
SELECT 'highest_average_hours', username, average_hours FROM a
UNION ALL
SELECT 'lowest_average_hours', username, average_hours FROM a
"""


# --------------------------------------------------------- configured runs


@dataclass(frozen=True)
class JobConfig:
    """Inputs and outputs of a report job.

    ``log`` and ``idle`` are JDBC settings or Parquet paths; ``export_csv`` is
    the wide export's headered CSV path (``export_null_value`` is its text
    for NULL); ``output_root`` holds the JSON and
    XML folders; ``tables`` maps report names to JDBC settings (reports not
    listed get a Parquet table folder under ``output_root``).
    """

    output_root: str
    log: object = None
    idle: object = None
    export_csv: str | None = None
    export_null_value: str = ""
    export_multi_line: bool = False
    tables: dict = field(default_factory=dict)
    params: Params = DEFAULTS

    def target(self, name: str) -> ReportTarget:
        t = targets_under(self.output_root, name)
        if name in self.tables:
            t = ReportTarget(table=self.tables[name], json_path=t.json_path, xml_path=t.xml_path)
        return t


def _read_log(spark: SparkSession, source) -> DataFrame:
    if isinstance(source, JdbcSettings):
        return read_log_jdbc(spark, source)
    return read_log_parquet(spark, source)


def _read_idle(spark: SparkSession, source) -> DataFrame:
    if isinstance(source, JdbcSettings):
        return read_jdbc(spark, source).select("username", "idlehours")
    return spark.read.parquet(source).select("username", "idlehours")


def run_lateness_job(spark: SparkSession, config: JobConfig) -> dict[str, ReportTarget]:
    """Export CSV -> late-count (highest first), average-lateness and leave reports, published."""
    log = activity_columns(read_export_csv(spark, config.export_csv, config.export_null_value, config.export_multi_line))
    report = lateness_report(log, config.params).persist()
    try:
        reports = {
            "late_count": sorted_report(report.select("username", "late_count"), "late_count", True),
            "average_late_hours": report.select("username", "average_late_hours"),
            "leave_days": report.select("username", "leave_days"),
        }
        return {name: _publish(df, config.target(name)) for name, df in reports.items()}
    finally:
        report.unpersist()


def run_idle_job(spark: SparkSession, config: JobConfig) -> dict[str, ReportTarget]:
    report = idle_report(_read_log(spark, config.log), config.params)
    return {"idle_hours": _publish(report, config.target("idle_hours"))}


def refresh_stored_idle(spark: SparkSession, config: JobConfig) -> None:
    """Replace the configured idle table by the idle hours of the configured log."""
    computed = idle.idle_hours_by_user(
        _read_log(spark, config.log), config.params.min_idle_samples, config.params.sample_minutes
    )
    write_table(computed.withColumnRenamed("idle_hours", "idlehours"), config.idle)


def run_average_hours_jobs(
    spark: SparkSession, config: JobConfig, names: tuple[str, ...] = ("highest_average_hours", "lowest_average_hours")
) -> dict[str, ReportTarget]:
    """Average-hours reports, published.  Without a stored idle table, idle hours come from the log itself."""
    log = _read_log(spark, config.log)
    if config.idle is None:
        computed = idle.idle_hours_by_user(log, config.params.min_idle_samples, config.params.sample_minutes)
        stored = computed.withColumnRenamed("idle_hours", "idlehours")
    else:
        stored = _read_idle(spark, config.idle)
    average = average_hours_of(log, stored, config.params).persist()
    try:
        return {
            name: _publish(sorted_report(average, "average_hours", name.startswith("highest")), config.target(name))
            for name in names
        }
    finally:
        average.unpersist()


def run_all_reports(spark: SparkSession, config: JobConfig) -> dict[str, ReportTarget]:
    """All six attendance reports of the configured log and idle table, published."""
    log = _read_log(spark, config.log)
    figures = per_user_figures(log, config.params).persist()
    try:
        reports = reports_from_figures(figures, log, _read_idle(spark, config.idle), config.params)
        return {name: _publish(df, config.target(name)) for name, df in reports.items()}
    finally:
        figures.unpersist()


def _publish(df: DataFrame, target: ReportTarget) -> ReportTarget:
    publish(df, target)
    return target
