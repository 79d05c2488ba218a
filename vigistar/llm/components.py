"""Connected components of a link table, with every step a distributed join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigistar.llm.common import stored


def _nearest(links: DataFrame) -> DataFrame:
    """For each node the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node that has a link.

    ``links`` has long columns a and b; direction, repeats and self links don't
    matter.  Each turn hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, so that stars grow and the number of turns
    follows the logarithm of the number of nodes.  No turn stores more links than
    it was given, and a node with very many links is spread by the joins.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = large.filter("a <> b").distinct()
        low = _nearest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
