"""Workstation use: accounts on several hosts at once, overlapping stays, and groups linked by shared hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.operators.components import connected_components
from worktime.operators.shifts import unbroken_spans
from worktime.sources.workspace import checkpoint_root


def concurrent_host_sessions(log: DataFrame, slot: str = "5 minutes") -> DataFrame:
    """(username, slot) pairs with samples from two or more hosts.

    Slots are tumbling windows aligned to midnight; the hot shared account's
    rows are combined map-side before the shuffle.
    """
    return (
        log.where(F.col("datetime").isNotNull() & F.col("username").isNotNull())
        .groupBy("username", F.window("datetime", slot).start.alias("slot_start"))
        .agg(
            F.count_distinct("host").cast("long").alias("hosts"),
            F.count(F.lit(1)).cast("long").alias("samples"),
        )
        .where(F.col("hosts") >= 2)
    )


def shared_workstation_groups(log: DataFrame) -> DataFrame:
    """Connected components of the account-host graph, labelled by their smallest username.

    Each host links its accounts to the smallest of them, which keeps one edge
    per (account, host) pair however many accounts a host has; the components
    of those edges are the groups.  Accounts linked to nobody form their own.
    """
    checkpoint_root(log.sparkSession)
    uses = log.where(F.col("username").isNotNull()).select("username", "host").distinct().checkpoint(eager=True)
    first = uses.where(F.col("host").isNotNull()).groupBy("host").agg(F.min("username").alias("b"))
    labels = connected_components(uses.join(first, "host").select(F.col("username").alias("a"), "b"))
    groups = (
        uses.select("username")
        .distinct()
        .join(labels, F.col("username") == F.col("node"), "left")
        .select("username", F.coalesce("component", "username").alias("group_id"))
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return groups.join(sizes, "group_id").select("username", "group_id", "group_size")


def host_handovers(samples: DataFrame) -> DataFrame:
    """Pairs of stays of two persons on one host that share a moment, and when they do.

    ``samples`` has host, username and datetime.  Stays are joined through the
    hours they touch.  The one that began later appears in its first hour only
    and meets those that began before it, so each pair is found once and a busy
    host is spread over its hours.
    """
    stays = unbroken_spans(samples.where(F.col("host").isNotNull()), ("host", "username")).drop("samples")
    first_hour, last_hour = (F.unix_date(F.to_date(c)) * 24 + F.hour(c) for c in ("span_start", "span_end"))
    later = stays.select("host", first_hour.alias("hour"), *[F.col(c).alias(f"later_{c}") for c in ("username", "span_start", "span_end")])
    there = stays.select("host", F.explode(F.sequence(first_hour, last_hour)).alias("hour"), "username", "span_start", "span_end")
    start, later_start = F.col("span_start"), F.col("later_span_start")
    began_before = (start < later_start) | ((start == later_start) & (F.col("username") < F.col("later_username")))
    return (
        there.join(later, ["host", "hour"])
        .where((F.col("username") != F.col("later_username")) & began_before & (F.col("span_end") >= later_start))
        .select(
            "host",
            F.least("username", "later_username").alias("person_a"),
            F.greatest("username", "later_username").alias("person_b"),
            F.col("later_span_start").alias("overlap_start"),
            F.least("span_end", "later_span_end").alias("overlap_end"),
        )
    )
