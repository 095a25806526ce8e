"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place on a 64-bit line.  A source
that shall give a fraction of its words takes the documents up to a threshold
on that line, so a smaller budget always takes a subset of a larger one.  The
threshold comes from a histogram of words over hash buckets, refined only
inside the bucket where the budget ends; no document is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worktime.llm.text import word_count
from worktime.operators.reports import with_position
from worktime.sources.workspace import checkpoint_root, new_run_dir

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
BUCKET_BITS = 16  # each histogram splits a bucket into 65,536
LEVELS = 3  # 48 bits of the hash tell single documents apart


def _source_key(source: Column) -> Column:
    """A text that is never NULL and tells a NULL source from every other."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def _bucket(place: Column, level: int) -> Column:
    """The leading bits of a document's place, which name its bucket at a level."""
    return F.shiftrightunsigned(place, 64 - BUCKET_BITS * (level + 1))


def _written(plan: DataFrame) -> DataFrame:
    """``plan`` (one row per source), written so that its size is known.

    Spark then sends it to all tasks if it is small, and shuffles the documents
    by source only if not.
    """
    path = new_run_dir(plan.sparkSession, "mix")
    plan.write.parquet(path)
    return plan.sparkSession.read.parquet(path)


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row each) with ``weight``, which repeats ``weights`` in code-point order, NULL last."""
    placed = with_position(sources, [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int") + 1
    return placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double")).drop("position")


def source_targets(sources: DataFrame, budget: float | None = None, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` with ``target``: the share of the budget by ``weight``, at most ``most`` times ``source_size``.

    What a full source can't take is shared among the others by weight until
    none is above its limit.  ``budget`` defaults to the sum of all sizes.
    Each pass is one aggregate, and only its three sums reach the driver.
    """
    limit = most * F.col("source_size")
    rate = 0.0
    while True:
        full = F.lit(rate) * F.col("weight") >= limit
        size, fixed, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        wanted = float(size or 0) if budget is None else budget
        higher = (wanted - float(fixed or 0)) / open_weight if open_weight else rate
        if higher <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.when(full, limit).otherwise(F.lit(rate) * F.col("weight")).cast("double"))
        rate = higher


def hash_thresholds(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with ``threshold``: taking the documents in finer buckets below it gives about ``wanted`` words.

    ``places`` has key, size and place; ``budgets`` has key and wanted.  There
    is one histogram per level, and each covers only the bucket in which the
    budget ended a level before, so the later ones read few rows.
    """
    edge = _written(budgets.select("key", F.col("wanted").alias("left"), F.lit(0).cast("long").alias("bucket")))
    order = Window.partitionBy("key").orderBy("at")
    for level in range(LEVELS):
        rows = places.join(edge, "key")
        if level:
            rows = rows.where(_bucket(F.col("place"), level - 1) == F.col("bucket"))
        histogram = rows.groupBy("key", "left", _bucket(F.col("place"), level).alias("at")).agg(F.sum("size").alias("words"))
        ends = (
            histogram.withColumn("upto", F.sum("words").over(order))
            .where(F.col("upto") > F.col("left"))
            .groupBy("key")
            .agg(F.min(F.struct("at", "words", "upto")).alias("end"))
        )
        # Without such a bucket the budget takes everything there is: the threshold moves behind the bucket.
        edge = _written(
            edge.join(ends, "key", "left").select(
                "key",
                F.when(F.col("end").isNull(), 0.0).otherwise(F.col("left") - F.col("end.upto") + F.col("end.words")).alias("left"),
                F.coalesce("end.at", F.shiftleft(F.col("bucket") + (1 if level else 1 << BUCKET_BITS), BUCKET_BITS if level else 0)).alias("bucket"),
                F.coalesce("end.words", F.lit(0)).alias("words"),
            )
        )
    # The last bucket holds one document (or copies of one row): take it if that comes nearer to the budget.
    take = ((F.col("words") > 0) & (2 * F.col("left") >= F.col("words"))).cast("long")
    return budgets.join(edge.select("key", (F.col("bucket") + take).alias("threshold")), "key")


def _unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores behind it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (words of its source) and ``repeats``.

    ``repeats`` says how often the mix takes a document: every document of a
    source as often as the target holds the whole source, and those below the
    source's hash threshold once more.  It depends on ``doc_id``, the text and
    ``seed`` alone, so reruns agree.  NULL sources form one source, NULL texts
    have no words, and a source without words gives nothing.  Rows equal in id
    and text are taken alike.  Columns named like the new ones are replaced.
    """
    checkpoint_root(docs.sparkSession)
    new = ("size", "source_size", "target", "repeats")
    kept = docs.select(*[c for c in docs.columns if c not in new])
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = kept.select("*", word_count(F.col("text")).alias("size"))
    places = sized.select("source", _source_key(F.col("source")).alias("key"), "size", place.alias("place")).checkpoint(eager=True)
    sources = places.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    planned = source_targets(cyclic_weights(sources, weights), most=most)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = planned.select(
        "key", "source_size", "target", whole.cast("int").alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("wanted")
    )
    key, own_plan = _unused("key", kept), _unused("plan", kept)
    plan = _written(hash_thresholds(places, budgets)).select(
        F.col("key").alias(key), F.struct("source_size", "target", "whole", "threshold").alias(own_plan)
    )
    of = F.col(own_plan)
    once_more = (_bucket(place, LEVELS - 1) < of["threshold"]).cast("int")
    return (
        sized.withColumn(key, _source_key(F.col("source")))
        .join(plan, key)
        .select(
            *sized.columns,
            of["source_size"].alias("source_size"),
            of["target"].alias("target"),
            F.when(of["source_size"] > 0, of["whole"] + once_more).otherwise(0).alias("repeats"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it."""
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc"))
    return mix(packed).where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("doc.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source) and taken, the words the mix takes from it."""
    return mix(docs.select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
