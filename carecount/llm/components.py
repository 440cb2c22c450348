"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecount.llm.shared import saved


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node on an edge ``a, b``; the component is its smallest node.

    Each round joins every node's larger neighbours to its smallest neighbour,
    then does the same with the smaller ones, until all edges point straight at
    the smallest node. A node with many edges is joined, never collected.
    """
    linked = saved(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "links")
    before = _digest(linked)
    while True:
        both = linked.select(F.col("high").alias("node"), F.col("low").alias("other")).union(linked.select("low", "high"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high")
        moved = smaller.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        after = saved(moved.union(smallest.select("high", "least")).distinct(), "links")
        linked, last, before = after, before, _digest(after)
        if before == last:
            break
    nodes = linked.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(linked.select("low", "low").distinct())
