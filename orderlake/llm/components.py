"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: its component's least node.

    Two steps alternate until nothing changes.  First every node points its
    larger neighbours at the least node it sees, then its smaller ones.  Each
    step only takes minima and joins them back, so a node with very many
    neighbours is aggregated before the shuffle and its rows can be split among
    tasks.  The edge list never grows, and the number of rounds grows with the
    logarithm of the longest chain.  Each round's edges are kept in shared
    storage.
    """
    def links(pairs: DataFrame) -> DataFrame:
        """Distinct links from the larger node to the smaller one."""
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def summary(e: DataFrame):
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())

    now = stored(links(edges), "components")
    state = summary(now)
    while state[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours of every node, linked to the least node it sees.
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(links(larger), "components")
        # Smaller neighbours, and the node itself, linked to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(links(smaller.union(least.select("a", F.col("least").alias("b")))), "components")
        before, state = state, summary(now)
        if state == before:
            break
    # Every node now links straight to its component's least node.
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
