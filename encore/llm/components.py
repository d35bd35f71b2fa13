"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import written



def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component: columns `node`, `component` (bigint).

    Links are re-hung in rounds of a large and a small star step, until every node hangs on the smallest
    node of its component; the number of rounds grows with the logarithm of the graph's size. Each round
    aggregates minima before it shuffles, and is written out, so a hub with many links is no single task's
    work and a lost executor repeats one round at most. Nodes that are null or without links are left out.
    """
    high, low = F.greatest(a, b).cast("bigint"), F.least(a, b).cast("bigint")
    edges = written(links.where(F.col(a) != F.col(b)).select(high.alias("a"), low.alias("b")).distinct(), "links")
    seen = None
    while (now := _fingerprint(edges)) != seen:
        edges, seen = written(_small_star(_large_star(edges)), "links"), now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()
