"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``; a
    component is named by its smallest node.

    Each round points every larger neighbour of a node at the node's smallest
    neighbour, then every smaller one (the large-star and small-star steps of
    Kiveris et al., 2014), until all nodes point at the smallest of their
    component. Rounds grow with the logarithm of the longest path. A hub's
    neighbours are joined with its minimum, never gathered. Edges with a null end
    are ignored, and a node with only an edge to itself is a component.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.where("a is not null and b is not null").select("a", "b")
    links = given.where("a != b").distinct().checkpoint()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = small.union(lowest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        # Done once every node has one target, and no target has one of its own.
        settled = links.groupBy("a").agg(F.count("*").alias("targets")).where("targets > 1").isEmpty()
        if settled and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    roots = given.select(F.explode(F.array("a", "b")).alias("node")).join(links.select(F.col("a").alias("node")), "node", "left_anti").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
