"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.storage import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either larger neighbours only or a single smaller one."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return ends.groupBy("a").agg((F.sum("smaller") + F.max("larger")).alias("n")).where("n > 1").count() == 0


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable, for every node of edges (a, b).

    Alternates two steps until all nodes are linked with the smallest one of
    their component alone: every node tells its larger neighbours, then its
    smaller ones, of the smallest node it knows. Only minima are gathered by
    node, so a node may have any number of edges.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Stored, as the next step reads it twice and would join all links for each.
        large = stored(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        links = stored(small, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
