"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histovault.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (a, b: longs): (node, component), each node once.

    In each round all nodes join the neighbour that comes first in a random order of that round, and
    links inside a merged node vanish.  A long chain shrinks by a constant factor per round, a star
    in two rounds.
    """
    links = settled(links.filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    merges = []
    while not links.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(merges))), "b")
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order)["b"].alias("b"))
        own, other = F.struct(F.xxhash64("a", F.lit(len(merges))), "a"), order
        merge = settled(first.select(F.col("a").alias("node"), F.when(own < other, F.col("a")).otherwise(F.col("b")).alias("into")))
        merges.append(merge)
        for side in ("a", "b"):
            links = links.join(merge.select(F.col("node").alias(side), F.col("into").alias(f"{side}_into")), side)
        links = settled(links.filter("a_into != b_into").select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct())
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[-1].select("node", F.col("into").alias("component"))
    for merge in reversed(merges[:-1]):  # a node's component is that of the node it joined
        found = merge.join(found.withColumnRenamed("node", "into"), "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return found
