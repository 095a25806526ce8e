"""Presence, shifts and habits of people, each over the stored tables and as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.config import Params
from worktime.functions import calendar_date, shift_start_at
from worktime.operators import applications, arrivals, hosts, presence, release, shifts, trusted
from worktime.plans import _sql
from worktime.plans._inputs import activity_export, activity_log
from worktime.plans.jobs import targets_under
from worktime.sources.export import export_as_log
from worktime.sources.sinks import publish_report, read_back_table
from worktime.sources.workspace import new_run_dir

DEFAULTS = Params()


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted samples of persons, copies included."""
    return trusted.trusted_samples(activity_log(spark, data_dir, extra=("host", "received_at")))


_FOLDED = r"lower(regexp_replace(username, '^\s+|\s+$', '', 'g'))"

_TRUSTED = f"""
SELECT {_FOLDED} AS username, datetime, host, keyboard, mouse, received_at FROM activity_log
WHERE datetime IS NOT NULL AND {_FOLDED} <> '' AND received_at <= datetime + INTERVAL 30 DAY
"""


def _spans(source: str, keys: str) -> str:
    """Spans of samples without a gap above four hours, per ``keys``."""
    return f"""
SELECT {keys}, min(datetime) AS span_start, max(datetime) AS span_end FROM (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY {keys} ORDER BY datetime) AS span FROM (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY {keys} ORDER BY datetime) + INTERVAL 4 HOUR AS starts
    FROM ({source}) WHERE datetime IS NOT NULL))
GROUP BY {keys}, span
"""


def trusted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted log and, apart from it, the rows set aside; return the trusted log."""
    log = activity_log(spark, data_dir, extra=("host", "received_at"))
    root = new_run_dir(spark, "trusted-log")
    trusted.set_aside(log).write.parquet(f"{root}/quarantine")
    trusted.trusted_log(log).write.parquet(f"{root}/trusted")
    return spark.read.parquet(f"{root}/trusted")


TRUSTED_LOG_SQL = f"""
SELECT datetime, username, keyboard, mouse, host, received_at, copies FROM (
  SELECT *, (count(*) OVER (PARTITION BY username, datetime, host))::BIGINT AS copies,
         row_number() OVER (PARTITION BY username, datetime, host
                            ORDER BY received_at DESC, keyboard DESC NULLS LAST, mouse DESC NULLS LAST) AS place
  FROM ({_TRUSTED})) WHERE place = 1
"""


def pseudonymous_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with pseudonyms for outside analysis, under the configured secret; return it."""
    path = new_run_dir(spark, "released-log")
    release.pseudonymous_log(activity_log(spark, data_dir), release.pseudonym_secret(spark)).write.parquet(path)
    return spark.read.parquet(path)


def peak_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most people at work at one moment of each date, and when that was first reached."""
    return presence.peak_presence(activity_log(spark, data_dir))


PEAK_PRESENCE_SQL = f"""
WITH shifts AS ({_spans('SELECT * FROM activity_log WHERE username IS NOT NULL', 'username')}),
days AS (SELECT username, unnest(generate_series(span_start::DATE, span_end::DATE, INTERVAL 1 DAY))::DATE AS work_date,
                span_start, span_end FROM shifts),
moments AS (SELECT DISTINCT work_date, greatest(span_start, work_date::TIMESTAMP) AS moment FROM days),
present AS (SELECT m.work_date, moment, count(DISTINCT username)::BIGINT AS n
            FROM moments m JOIN days d ON m.work_date = d.work_date AND moment BETWEEN span_start AND span_end GROUP BY ALL)
SELECT work_date, n AS peak_users, moment AS peak_start
FROM (SELECT *, row_number() OVER (PARTITION BY work_date ORDER BY n DESC, moment) AS place FROM present) WHERE place = 1
"""


def host_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workstations on which the stays of two people overlap."""
    return hosts.host_handovers(_samples(spark, data_dir))


HOST_HANDOVERS_SQL = f"""
WITH stays AS ({_spans(_TRUSTED, 'host, username')})
SELECT a.host, a.username AS person_a, b.username AS person_b,
       greatest(a.span_start, b.span_start) AS overlap_start, least(a.span_end, b.span_end) AS overlap_end
FROM stays a JOIN stays b ON a.host = b.host AND a.username < b.username
  AND a.span_start <= b.span_end AND b.span_start <= a.span_end
"""


def working_time_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every breach of the limits on rest and weekly hours; return the published table."""
    breaches = shifts.working_time_breaches(shifts.work_shifts(_samples(spark, data_dir))).withColumnRenamed("username", "person")
    target = targets_under(new_run_dir(spark, "breaches"), "working_time_breaches")
    publish_report(breaches, target)
    return read_back_table(spark, target.table)


WORKING_TIME_BREACHES_SQL = f"""
WITH s AS (SELECT username AS person, span_start, span_end,
                  lead(span_start) OVER (PARTITION BY username ORDER BY span_start) AS next_start
           FROM ({_spans(_TRUSTED, 'username')}))
SELECT person, 'short_rest' AS rule, span_end AS period_start, next_start AS period_end,
       ({_sql.whole('next_start')} - {_sql.whole('span_end')}) / 3600 AS hours
FROM s WHERE {_sql.whole('next_start')} - {_sql.whole('span_end')} < 11 * 3600
UNION ALL
SELECT person, 'long_week', monday, monday + INTERVAL 7 DAY, seconds / 3600
FROM (SELECT person, date_trunc('week', span_start)::TIMESTAMP AS monday,
             sum({_sql.whole('span_end')} - {_sql.whole('span_start')}) AS seconds FROM s GROUP BY ALL)
WHERE seconds > 48 * 3600
"""


def arrival_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose usual arrival time changed by half an hour or more, and since when."""
    return arrivals.arrival_shifts(_samples(spark, data_dir))


ARRIVAL_SHIFTS_SQL = f"""
WITH a AS (SELECT username AS person, datetime::DATE AS day, {_sql.whole('min(datetime)')} - epoch(datetime::DATE)::BIGINT AS second
           FROM ({_TRUSTED}) GROUP BY username, datetime::DATE),
n AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY day) - 1 AS place,
             count(*) OVER (PARTITION BY person) AS days FROM a),
splits AS (SELECT s.person, s.day, s.place AS a, s.days - s.place AS b,
                  sum(o.second) FILTER (WHERE o.place < s.place)::HUGEINT AS sum_a,
                  sum(o.second) FILTER (WHERE o.place >= s.place)::HUGEINT AS sum_b
           FROM n s JOIN n o ON s.person = o.person WHERE s.place >= 5 AND s.days - s.place >= 5 GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY
                     round((sum_a * b - sum_b * a)::DOUBLE ^ 2 / (a * b), 4) DESC, day) AS place FROM splits)
SELECT person, day AS change_date, sum_a / a AS mean_before_second, sum_b / b AS mean_after_second
FROM best WHERE place = 1 AND abs(sum_a * b - sum_b * a) >= 1800 * a * b
"""


def arrival_history_as_known(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Per user-day, what was known of the user's arrivals when it began, and whether they then came late."""
    log = activity_log(spark, data_dir, extra=("received_at",))
    return arrivals.arrival_history_as_known(log.where(~trusted.reset_clock()), params.shift_seconds)


ARRIVAL_HISTORY_AS_KNOWN_SQL = """
WITH l AS (SELECT username, datetime, datetime::DATE AS day, received_at FROM activity_log
           WHERE datetime IS NOT NULL AND received_at <= datetime + INTERVAL 30 DAY),
w AS (SELECT username, day AS work_date, min(datetime) AS login FROM l GROUP BY username, day),
k AS (SELECT w.username, work_date, day, min(datetime) AS login
      FROM w JOIN l ON w.username IS NOT DISTINCT FROM l.username AND datetime < work_date AND received_at < work_date
      GROUP BY w.username, work_date, day)
SELECT w.username, w.work_date, count(k.day)::BIGINT AS known_days,
       count(*) FILTER (WHERE k.login > k.day + INTERVAL 9 HOUR)::BIGINT AS known_late_days,
       max(k.day) AS last_known_date, w.login > w.work_date + INTERVAL 9 HOUR AS is_late
FROM w LEFT JOIN k ON w.username IS NOT DISTINCT FROM k.username AND w.work_date = k.work_date
GROUP BY w.username, w.work_date, w.login
"""


def presence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of users per date, and answer weekly and monthly user counts from the summaries."""
    path = new_run_dir(spark, "daily-presence")
    presence.store_daily_presence(activity_log(spark, data_dir), path)
    return presence.presence_by_period(spark, path)


def attendance_cube(spark: SparkSession, data_dir: str, params: Params = DEFAULTS) -> DataFrame:
    """Arrivals, late arrivals and people of the export by team, weekday and week, with all subtotals."""
    log = export_as_log(activity_export(spark, data_dir), ("team",))
    first = (
        log.where(F.col("username").isNotNull() & F.col("datetime").isNotNull())
        .groupBy("team", "username", calendar_date("datetime").alias("work_date"))
        .agg(F.min("datetime").alias("login"))
        .select(
            "team",
            (F.weekday("work_date") + 1).alias("weekday"),
            F.to_date(F.date_trunc("week", "work_date")).alias("week_start"),
            "username",
            (F.col("login") > shift_start_at("work_date", params.shift_seconds)).alias("late"),
        )
    )
    return first.cube("team", "weekday", "week_start").agg(
        (F.grouping("team") == 1).alias("all_teams"),
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if("late").alias("late_arrivals"),
        F.count_distinct("username").alias("users_present"),
    ).select("all_teams", "team", "weekday", "week_start", "arrivals", "late_arrivals", "users_present")


ATTENDANCE_CUBE_SQL = f"""
SELECT grouping(team) = 1 AS all_teams, team, weekday, week_start, count(*)::BIGINT AS arrivals,
       count(*) FILTER (WHERE late)::BIGINT AS late_arrivals, count(DISTINCT username)::BIGINT AS users_present
FROM (SELECT team, username, isodow(d)::INT AS weekday, date_trunc('week', d)::DATE AS week_start, login > d + INTERVAL 9 HOUR AS late
      FROM (SELECT team, username, datetime::DATE AS d, min(datetime) AS login
            FROM ({_sql.export_as_log(", team")}) WHERE username IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL))
GROUP BY CUBE (team, weekday, week_start)
"""


def application_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that many sessions of the export use directly one after another."""
    return applications.application_paths(activity_export(spark, data_dir))
