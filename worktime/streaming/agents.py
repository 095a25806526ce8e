"""Watching the incoming log for workstations whose agent stops sending during a shift.

A silence is a gap between two neighbouring samples of a host that is longer than
ten minutes and no longer than four hours; after a longer gap the shift was over.
While a silence lasts it is open: its next sample isn't known yet.  Every
micro-batch recomputes the silences of the host-days it touched and compares
them with those before, so each alert is raised once, also after a restart.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worktime.functions import calendar_date, whole_seconds
from worktime.operators.trusted import reset_clock
from worktime.sources.keyed import KeyedTable, matching
from worktime.streaming.jobs import start_batches

SHORTEST = timedelta(minutes=10)
LONGEST = timedelta(hours=4)

HOST_DAY = ("host", "work_date")
SAMPLES = "host string, work_date date, datetime timestamp_ntz, received_at timestamp_ntz"
SILENCES = "host string, work_date date, last_sample timestamp_ntz, next_sample timestamp_ntz"
EVENTS = f"{SILENCES}, batch_id bigint, event string"


def _tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable, KeyedTable, KeyedTable]:
    """Samples per host, finished silences, open silences (the whole set in every batch) and alert events."""
    return (
        KeyedTable(spark, f"{root}/host_samples", (*HOST_DAY, "datetime"), SAMPLES, "work_date", {"received_at": F.min}),
        KeyedTable(spark, f"{root}/silences", HOST_DAY, SILENCES, "work_date"),
        KeyedTable(spark, f"{root}/open_silences", HOST_DAY, SILENCES, "work_date"),
        KeyedTable(spark, f"{root}/silence_events", (*HOST_DAY, "batch_id"), EVENTS, "work_date"),
    )


def _with_shifted_dates(host_days: DataFrame, days: int) -> DataFrame:
    """``host_days`` and the same hosts ``days`` later."""
    return host_days.union(host_days.select("host", F.date_add("work_date", days))).distinct()


def silences_between(samples: DataFrame) -> DataFrame:
    """Silences between neighbouring samples (host, datetime), dated by the last sample before each."""
    following = F.lead("datetime").over(Window.partitionBy("host").orderBy("datetime"))
    gap = F.col("next_sample") - F.col("last_sample")
    return (
        samples.select("host", F.col("datetime").alias("last_sample"), following.alias("next_sample"))
        .where((gap > F.lit(SHORTEST)) & (gap <= F.lit(LONGEST)))
        .select("host", calendar_date("last_sample").alias("work_date"), "last_sample", "next_sample")
    )


def _still_silent(samples: DataFrame, now) -> DataFrame:
    """Hosts whose last sample lies so long before ``now`` that they count as silent, but not as gone."""
    since = F.lit(now).cast("timestamp_ntz") - F.col("last_sample")
    recent = samples.where(F.col("work_date") >= F.lit((now - LONGEST).date()))
    return (
        recent.groupBy("host")
        .agg(F.max("datetime").alias("last_sample"))
        .where((since > F.lit(SHORTEST)) & (since <= F.lit(LONGEST)))
        .select("host", calendar_date("last_sample").alias("work_date"), "last_sample", F.lit(None).cast("timestamp_ntz").alias("next_sample"))
    )


def _changes(before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    """``raised`` for new silences, ``ended`` or ``corrected`` for a new next sample, ``withdrawn`` for those disproved."""
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("host", "last_sample")]
    event = (
        F.when(F.col("old_last_sample").isNull(), "raised")
        .when(F.col("last_sample").isNull(), "withdrawn")
        .when(F.col("old_next_sample").isNull() & F.col("next_sample").isNotNull(), "ended")
        .when(~F.col("next_sample").eqNullSafe(F.col("old_next_sample")), "corrected")
    )
    known = [F.coalesce(c, f"old_{c}").alias(c) for c in ("host", "work_date", "last_sample", "next_sample")]
    return (
        after.join(old, reduce(lambda a, b: a & b, same), "full")
        .select(*known, F.lit(batch_id).cast("long").alias("batch_id"), event.alias("event"))
        .where(F.col("event").isNotNull())
    )


def start_silence_alerts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the silences of all hosts and their alerts current.

    Rows without a time, or received more than 30 days after it, are ignored.  The
    time of day is that of the latest received row, so replaying an old log
    raises the alerts of its own time.
    """
    samples, silences, still_open, events = _tables(stream.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int):
        now = batch.agg(F.max("received_at")).first()[0]
        usable = batch.where(F.col("datetime").isNotNull() & ~reset_clock())
        instants = usable.groupBy("host", calendar_date("datetime").alias("work_date"), "datetime")
        samples.write(instants.agg(F.min("received_at").alias("received_at")), batch_id)

        # A new sample can end a silence that began the day before, and one that begins today may end tomorrow.
        changed = _with_shifted_dates(samples.written(batch_id).select(*HOST_DAY), -1)
        around = samples.versions_around(_with_shifted_dates(changed, 1), batch_id).repartition("host")
        found = silences_between(around.select("host", "datetime").distinct())
        silences.write(matching(found, changed, "left_semi"), batch_id, replaced_keys=changed)
        if now is None:
            still_open.write(still_open.written(batch_id - 1) if batch_id else silences.written(-1), batch_id)
        else:
            still_open.write(_still_silent(samples.read(), now), batch_id)

        before = silences.read_matching(changed, batch_id - 1).unionByName(still_open.written(batch_id - 1))
        after = silences.written(batch_id).unionByName(still_open.written(batch_id))
        events.write(_changes(before, after, batch_id), batch_id)

    return start_batches(stream, handle, checkpoint, "silence_alerts", available_now)


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """Every finished silence: host, last_sample, next_sample and its whole seconds."""
    silences = _tables(spark, root)[1].read()
    seconds = (whole_seconds("next_sample") - whole_seconds("last_sample")).cast("long")
    return silences.select("host", "last_sample", "next_sample", seconds.alias("silent_seconds"))


def read_silence_events(spark: SparkSession, root: str) -> DataFrame:
    """Every alert event so far, with the batch that emitted it."""
    return _tables(spark, root)[3].read()
