"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwindows.llm.storage import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node (all, or the larger ones only) to its smallest neighbour or itself."""
    smallest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = edges.join(smallest, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    own = smallest.select(F.col("m").alias("a"), F.col("u").alias("b"))
    return joined.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(own)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), where root is the smallest node it is connected with.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  The
    number of rounds grows with the logarithm of the longest chain, and the
    number of links never grows.  Each round is written to the shared
    checkpoint folder.  Repeated links and links to oneself change nothing.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    edges = stored(ordered, "links")
    before = _signature(edges)
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _to_smallest(both, larger_only=True).where("a < b").distinct()
        down = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        edges = stored(_to_smallest(down, larger_only=False).where("a < b").distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return nodes.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
