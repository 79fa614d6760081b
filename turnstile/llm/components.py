"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with its component.

    Each round points every node at its smallest neighbour, merges nodes with
    the one they point at and keeps the links between merged nodes, so the graph
    shrinks until no link is left. Returns ``node`` and ``component``, where two
    nodes have the same component exactly when links connect them. A missing end
    or a link from a node to itself adds nothing.
    """
    links = settle(links.filter("a <> b").select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        # Mixed numbers as order: runs of neighbouring ids would else merge one by one.
        smallest = F.min(F.struct(F.xxhash64("b").alias("mixed"), F.col("b").alias("to")))
        nearest = both.groupBy("a").agg(smallest.alias("least"))
        moved = nearest.filter(F.struct(F.xxhash64("a"), F.col("a")) > F.col("least"))
        moved = settle(moved.select(F.col("a").alias("from"), "least.to"))
        labels = settle(
            labels.join(moved, F.col("component") == F.col("from"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
        for end in ("a", "b"):
            links = links.join(moved, F.col(end) == F.col("from"), "left")
            links = links.withColumn(end, F.coalesce("to", end)).drop("from", "to")
        links = settle(links.filter("a <> b").distinct())
    return labels
