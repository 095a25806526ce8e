"""Streaming attendance jobs: each starts a query and reads back its result table.

Every ``start_*`` function takes a streaming log frame (see :func:`log_stream`),
a folder the job owns for its tables, a checkpoint folder and the trigger,
and returns the running :class:`StreamingQuery`.  The matching ``read_*``
function returns the current result.  Stopping a query and starting it again
with the same folders resumes where it stopped.

A micro-batch is reduced to partial figures (first and last samples, counts) and
added to a :class:`KeyedTable`.  The tables are the only memory: rows may arrive
any time late, and no streaming state grows with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worktime.config import Params
from worktime.functions import active_flag, calendar_date, shift_start_at, whole_seconds
from worktime.operators.attendance import FACT_COLUMNS, attendance_from_instants
from worktime.operators.idle import idle_hundredths, stretches
from worktime.sources.keyed import BATCH, KeyedTable

LOG_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("keyboard", T.DoubleType()),
    T.StructField("mouse", T.DoubleType()),
    T.StructField("host", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

DEFAULTS = Params()
USER_DAY = ("username", "work_date")


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The log as a stream of Parquet files landing under ``source`` (a folder or glob).

    A micro-batch takes all files that landed since the last one, unless
    ``files_per_batch`` limits them.  Every batch reads the days that it touches
    again, so a large delivery cut into many batches costs many times as much.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def start_batches(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True):
    """Start a query that hands every micro-batch to ``handler(batch, batch_id)``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ ingest

SAMPLE_KEYS = ("datetime", "username", "keyboard", "mouse", "host")
SAMPLES = (
    "datetime timestamp_ntz, username string, keyboard double, mouse double, host string, received_at timestamp_ntz"
)


def _samples(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/samples", SAMPLE_KEYS, SAMPLES, "datetime", {"received_at": F.min})


def start_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Append new samples to a table with one row per distinct sample.

    Copies (equal on all five sample columns, NULL equal to NULL and NaN to
    NaN) keep the earliest received_at, however the copies are split across
    batches.
    """
    table = _samples(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int):
        table.write(batch.groupBy(*SAMPLE_KEYS).agg(F.min("received_at").alias("received_at")), batch_id)

    return start_batches(stream, handle, checkpoint, "log_ingest", available_now)


def read_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _samples(spark, root).read()


# ------------------------------------------------------ login and logout

LOGIN_LOGOUT = "username string, work_date date, login timestamp_ntz, logout timestamp_ntz"


def _login_logout(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/login_logout", USER_DAY, LOGIN_LOGOUT, "work_date",
                      {"login": F.min, "logout": F.max})


def start_daily_login_logout(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep each user-day's first and last sample current."""
    table = _login_logout(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int):
        days = (
            batch.where(F.col("datetime").isNotNull())
            .groupBy("username", calendar_date("datetime").alias("work_date"))
            .agg(F.min("datetime").alias("login"), F.max("datetime").alias("logout"))
        )
        table.write(days, batch_id)

    return start_batches(stream, handle, checkpoint, "daily_login_logout", available_now)


def read_daily_login_logout(spark: SparkSession, root: str) -> DataFrame:
    return _login_logout(spark, root).read()


# ---------------------------------------------- first samples and lateness

FIRSTS = "username string, work_date date, login timestamp_ntz"


def _first_sample_changes(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's first samples and return, per user-day in it, the first sample now and before.

    Columns: username, work_date, login and earlier_login, which is NULL for a
    day without earlier batches.  NULL times form a NULL day per user.
    """
    firsts = KeyedTable(spark, f"{root}/firsts", USER_DAY, FIRSTS, "work_date", {"login": F.min})
    days = batch.groupBy("username", calendar_date("datetime").alias("work_date"))
    firsts.write(days.agg(F.min("datetime").alias("login")), batch_id)
    touched = firsts.written(batch_id).select(*USER_DAY)
    before = F.when(F.col(BATCH) < batch_id, F.col("login"))
    return firsts.versions(touched, batch_id).groupBy(*USER_DAY).agg(
        F.min("login").alias("login"), F.min(before).alias("earlier_login")
    )


def _is_late(login: str, params: Params):
    return F.coalesce(F.col(login) > shift_start_at("work_date", params.shift_seconds), F.lit(False))


LATE_COUNTS = "username string, work_date date, late_count bigint"


def _late_counts(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/late_counts", USER_DAY, LATE_COUNTS, "work_date", {"late_count": F.sum})


def start_late_count(stream: DataFrame, root: str, checkpoint: str, params: Params = DEFAULTS,
                     available_now: bool = True):
    """Keep each user's count of late user-days current.

    A batch adds 1 for a day that becomes late and takes 1 away when an earlier
    sample turns a late day on time again.  A user whose times are all NULL
    has a count of 0.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int):
        change = _is_late("login", params).cast("long") - _is_late("earlier_login", params).cast("long")
        days = _first_sample_changes(spark, root, batch, batch_id)
        _late_counts(spark, root).write(days.select(*USER_DAY, change.alias("late_count")), batch_id)

    return start_batches(stream, handle, checkpoint, "late_count", available_now)


def read_late_count(spark: SparkSession, root: str) -> DataFrame:
    return _late_counts(spark, root).read().groupBy("username").agg(F.sum("late_count").alias("late_count"))


ALERT_EVENTS = (
    "username string, work_date date, batch_id bigint, event string, login timestamp_ntz, late_seconds bigint"
)


def _alert_events(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/alert_events", (*USER_DAY, "batch_id"), ALERT_EVENTS, "work_date")


def start_late_alerts(stream: DataFrame, root: str, checkpoint: str, params: Params = DEFAULTS,
                      available_now: bool = True):
    """Emit late-arrival alerts as rows, each once.

    An event is ``raised`` when a user-day's first sample is late, ``corrected``
    when an earlier sample is late as well, and ``withdrawn`` when one is on time.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int):
        timed = batch.where(F.col("datetime").isNotNull())
        late, was_late = _is_late("login", params), _is_late("earlier_login", params)
        event = (
            F.when(late & ~was_late, "raised")
            .when(late & (F.col("login") < F.col("earlier_login")), "corrected")
            .when(~late & was_late, "withdrawn")
        )
        start = shift_start_at("work_date", params.shift_seconds)
        events = _first_sample_changes(spark, root, timed, batch_id).select(
            *USER_DAY, F.lit(batch_id).cast("long").alias("batch_id"), event.alias("event"), "login",
            (whole_seconds("login") - whole_seconds(start)).cast("long").alias("late_seconds"),
        )
        _alert_events(spark, root).write(events.where(F.col("event").isNotNull()), batch_id)

    return start_batches(stream, handle, checkpoint, "late_alerts", available_now)


def read_alert_events(spark: SparkSession, root: str) -> DataFrame:
    """Every alert event so far, with the batch that emitted it."""
    return _alert_events(spark, root).read()


def read_late_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The standing alerts: the last event of each user-day, unless it withdrew the alert."""
    last = F.max_by(F.struct("event", "login", "late_seconds"), "batch_id").alias("last")
    standing = read_alert_events(spark, root).groupBy(*USER_DAY).agg(last).where(F.col("last.event") != "withdrawn")
    return standing.select(*USER_DAY, "last.login", "last.late_seconds")


# -------------------------------------------- per-instant activity counts

INSTANTS = (
    "username string, work_date date, datetime timestamp_ntz, active_n bigint, inactive_n bigint"
)


def _start_on_instants(stream: DataFrame, root: str, checkpoint: str, name: str, on_days, available_now: bool):
    """Maintain per-instant activity counts and hand each batch's touched user-days to ``on_days``.

    ``on_days(instants, touched, batch_id)`` receives every stored instant of the
    user-days the batch touched (NULL-time rows form a NULL day per user) and
    those user-days.
    """
    instants = KeyedTable(stream.sparkSession, f"{root}/instants", (*USER_DAY, "datetime"), INSTANTS, "work_date",
                          {"active_n": F.sum, "inactive_n": F.sum})
    flag = active_flag()

    def handle(batch: DataFrame, batch_id: int):
        counts = batch.groupBy("username", calendar_date("datetime").alias("work_date"), "datetime").agg(
            F.sum(flag).cast("long").alias("active_n"), F.sum(1 - flag).cast("long").alias("inactive_n")
        )
        instants.write(counts, batch_id)
        touched = instants.written(batch_id).select(*USER_DAY).distinct()
        on_days(instants.read_touched(touched, batch_id), touched, batch_id)

    return start_batches(stream, handle, checkpoint, name, available_now)


# ------------------------------------------------------------- idle hours

DAY_IDLE = "username string, work_date date, idle_h bigint"


def _day_idle(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/day_idle", USER_DAY, DAY_IDLE, "work_date")


def start_idle_hours(stream: DataFrame, root: str, checkpoint: str, params: Params = DEFAULTS,
                     available_now: bool = True):
    """Keep idle time per user-day current, recomputing only the user-days a batch touched."""
    table = _day_idle(stream.sparkSession, root)

    def on_days(instants: DataFrame, touched: DataFrame, batch_id: int):
        qualifies = F.col("samples") >= params.min_idle_samples
        per_day = stretches(instants.where(F.col("datetime").isNotNull())).groupBy(*USER_DAY).agg(
            F.sum(F.when(qualifies, F.col("samples")).otherwise(0)).cast("long").alias("idle_samples")
        ).select(*USER_DAY, idle_hundredths("idle_samples", params.sample_minutes).alias("idle_h"))
        untimed = touched.where(F.col("work_date").isNull()).withColumn("idle_h", F.lit(0).cast("long"))
        table.write(per_day.unionByName(untimed), batch_id)

    return _start_on_instants(stream, root, checkpoint, "idle_hours", on_days, available_now)


def read_idle_hours(spark: SparkSession, root: str) -> DataFrame:
    """Idle hours of every user seen, 0 for one without any time."""
    return _day_idle(spark, root).read().groupBy("username").agg((F.sum("idle_h") / F.lit(100)).alias("idle_hours"))


# -------------------------------------------------------------- idle runs

RUNS = "username string, work_date date, run_start timestamp_ntz, run_end timestamp_ntz, samples bigint"


def _runs(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/runs", USER_DAY, RUNS, "work_date")


def start_idle_runs(stream: DataFrame, root: str, checkpoint: str, params: Params = DEFAULTS,
                    available_now: bool = True):
    """Keep the idle runs of every user-day current; a touched day's runs are replaced as a whole."""
    table = _runs(stream.sparkSession, root)

    def on_days(instants: DataFrame, touched: DataFrame, batch_id: int):
        found = stretches(instants.where(F.col("datetime").isNotNull())).where(
            F.col("samples") >= params.min_idle_samples
        ).withColumn("samples", F.col("samples").cast("long"))
        table.write(found, batch_id, replaced_keys=touched)

    return _start_on_instants(stream, root, checkpoint, "idle_runs", on_days, available_now)


def read_idle_runs(spark: SparkSession, root: str) -> DataFrame:
    return _runs(spark, root).read()


# ----------------------------------------------------- attendance upsert

ATTENDANCE = (
    "username string, work_date date, login timestamp_ntz, logout timestamp_ntz, work_seconds bigint, "
    "is_late boolean, late_seconds bigint, samples bigint, active_samples bigint, idle_samples bigint"
)


def _attendance(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/attendance", USER_DAY, ATTENDANCE, "work_date")


def start_attendance_upsert(stream: DataFrame, root: str, checkpoint: str, params: Params = DEFAULTS,
                            available_now: bool = True):
    """Upsert the daily attendance facts of every user-day a batch touches."""
    table = _attendance(stream.sparkSession, root)

    def on_days(instants: DataFrame, touched: DataFrame, batch_id: int):
        timed = instants.where(F.col("datetime").isNotNull())
        facts = attendance_from_instants(timed, params.shift_seconds, params.min_idle_samples)
        table.write(facts.select(*FACT_COLUMNS), batch_id)

    return _start_on_instants(stream, root, checkpoint, "attendance_upsert", on_days, available_now)


def read_attendance(spark: SparkSession, root: str) -> DataFrame:
    return _attendance(spark, root).read()


# ------------------------------------------------------ presence windows

WINDOW_USERS = (
    "window_start timestamp_ntz, window_end timestamp_ntz, username string, samples bigint, active boolean"
)


def _window_users(spark, root) -> KeyedTable:
    return KeyedTable(spark, f"{root}/window_users", ("window_start", "window_end", "username"), WINDOW_USERS,
                      "window_start", {"samples": F.sum, "active": F.max})


def start_presence_windows(stream: DataFrame, root: str, checkpoint: str, minutes: int = 5,
                           available_now: bool = True):
    """Keep samples and activity per user and five-minute window of sample time current."""
    table = _window_users(stream.sparkSession, root)
    w = F.window("datetime", f"{int(minutes)} minutes")

    def handle(batch: DataFrame, batch_id: int):
        cells = (
            batch.where(F.col("datetime").isNotNull())
            .groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "username")
            .agg(F.count(F.lit(1)).alias("samples"), F.max(active_flag() == 1).alias("active"))
        )
        table.write(cells, batch_id)

    return start_batches(stream, handle, checkpoint, "presence_windows", available_now)


def read_presence_windows(spark: SparkSession, root: str) -> DataFrame:
    """Samples and distinct active users per window."""
    return _window_users(spark, root).read().groupBy("window_start", "window_end").agg(
        F.sum("samples").alias("samples"),
        F.count_if(F.col("active") & F.col("username").isNotNull()).alias("active_users"),
    )
