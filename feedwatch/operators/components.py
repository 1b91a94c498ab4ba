"""Groups of things that are linked to each other directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.session import checkpointed


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every value in the columns ``a`` and ``b`` of ``links``: the
    root is the smallest value that can be reached.

    In each pass every node is tied to the smallest node known near it, first by its larger
    neighbours, then by its smaller ones, which shortens long chains quickly. Neighbours are
    joined and aggregated, never collected, so a node may have any number of them.
    """
    downward = lambda pairs: pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ties, seen = checkpointed(downward(links)), None
    while True:
        mark = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("root")).union(ties.select("b", "b").distinct())
        seen = mark
        lowest = ties.groupBy("a").agg(F.min("b").alias("low"))
        # A node b without smaller neighbours is the lowest near its larger ones.
        raised = downward(ties.join(lowest.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b")).union(lowest))
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        ties = checkpointed(downward(raised.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)))
