"""Link-graph jobs over ``link_lines`` (link_id, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import graph
from millrace.operators.components import connected_components
from millrace.operators.depth import page_depths
from millrace.sources.links import load_edges
from millrace.sources.tables import read_table


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_edges(read_table(spark, tables_dir, "link_lines"))


def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, neighbors, out_degree`` of every page with outgoing links."""
    return graph.adjacency(_edges(spark, tables_dir)).select(
        "src", "neighbors", F.col("out_degree").cast("int").alias("out_degree")
    )


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds with damping 0.85."""
    return graph.pagerank(_edges(spark, tables_dir), iterations=iterations)


def transitive_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` for every pair joined by a directed path."""
    return graph.transitive_closure(_edges(spark, tables_dir))


def link_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page, island, pages``: the group of pages joined by links in either direction,
    named by its smallest URL, and how many pages it has."""
    islands = connected_components(_edges(spark, tables_dir).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    sizes = islands.groupBy("component").agg(F.count("*").alias("pages"))
    return islands.join(sizes, "component").select(F.col("node").alias("page"), F.col("component").alias("island"), "pages")


def page_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page, site, depth``: clicks from the site's home page, to find pages that are buried
    or cannot be reached."""
    return page_depths(_edges(spark, tables_dir))
