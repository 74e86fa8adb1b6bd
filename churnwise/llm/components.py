"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.store import stored


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Each round hangs every neighbour of a node, and the node itself, on the
    smallest of them, first towards larger nodes and then towards smaller ones.
    A path shrinks to a star in a number of rounds that grows with the logarithm
    of its length.  All rows stay on the executors; a round's edges are written,
    so that a lost executor costs one round at most.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    pairs = stored(pairs, "components")
    while True:
        # Every larger neighbour goes to the smallest neighbour or the node itself.
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every smaller neighbour, and the node itself, goes to the smallest one.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        after = stored(small, "components")
        change = (F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
        done = after.agg(*change).first() == pairs.agg(*change).first()
        pairs = after
        if done:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct())
