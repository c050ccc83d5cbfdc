"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.stage import staged


def _lowest(directed: DataFrame) -> DataFrame:
    """Each edge (u, v) with the lowest number among u and its neighbours."""
    low = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return directed.join(low, "u")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node it is linked to, from links (a, b).

    Only nodes with a link to another node are returned. Alternates two steps that hang
    neighbours onto lower nodes until every node hangs onto its root; their number grows
    with the logarithm of the longest chain. Each round is stored, so lost executors
    cost one round, and the driver sees only counts.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = staged(_lowest(both).where("v > u")
                        .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "higher")
        found = _lowest(higher)
        edges = staged(found.select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(found.select("u", F.col("low").alias("v")))
                       .where("u <> v").distinct(), "links")
        counts = edges.groupBy("u").count()
        hanging = edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi")
        if counts.where("count > 1").isEmpty() and hanging.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
