"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round links every node to the smallest neighbour of its smaller neighbours, and these to the smallest of them,
    until nothing changes.  A round is made of partial aggregations and joins, so the links of a node are
    never gathered in one list, and the rounds grow with the logarithm of the longest path.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before, now = None, _content(edges)
    while now != before:
        parents = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "v")
        large = edges.join(parents, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        small = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = stored(small.where("u <> v").distinct())
        before, now = now, _content(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _content(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes, which differ if the edges do."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
