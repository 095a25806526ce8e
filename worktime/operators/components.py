"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worktime.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest reachable node.

    Alternates large-star and small-star steps (Kiveris et al., 2014).  Each
    step points nodes at the smallest neighbour known so far, so a chain of n
    nodes settles in about log(n) rounds, and the edge set never outgrows the
    input.  Edges stay distributed and every round is checkpointed; only the
    edge count and a checksum reach the driver.  Rows with a NULL end and
    self-loops are ignored.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint(eager=True)
    )
    before = None
    while True:
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        before = state
        current = _small_star(_large_star(current)).checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node next to it (itself included)."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()
