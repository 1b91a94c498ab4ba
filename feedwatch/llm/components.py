"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, both
    long): the root is the smallest node that can be reached.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node near it, until only stars are left. A node's neighbours are only
    joined and aggregated, never collected, so a node may have any number of links.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        # Larger neighbours b of a go to a's smallest neighbour (or a itself).
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Of those, the smaller neighbours b of a go to the smallest of them, and so does a.
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
        edges = checkpointed(small.distinct())
