"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import stored


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """``node, component`` (the smallest node reachable) of all nodes of ``edges`` (``a, b``).

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) hang every node below the smallest node near it until only stars
    are left.  Minima are combined before the shuffle, so a node with many edges is no
    hot spot.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, f"{name}-0")
    before, step = None, 0
    while True:
        # Large star: larger neighbours move to the smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: smaller neighbours and the node itself move to the smallest one.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        edges = stored(moved.union(least.select("a", "m")).distinct(), folder, f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
