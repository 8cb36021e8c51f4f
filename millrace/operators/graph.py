"""Link-graph operators: adjacency, PageRank and transitive closure.

The iterative ones are short driver loops whose data work is a join and an
aggregation per round. Each round's result is stored under the shared
checkpoint folder (PageRank as a checkpoint, the closure as a table of its own),
which cuts the lineage so plans stay the same size however many rounds run, and
lets a lost executor's work be re-read instead of replayed from the first round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root, run_folder
from millrace.sources.tables import partitions_for

log = logging.getLogger(__name__)

#: Links of one page that stay together.
SOURCE_LINKS = 1_000_000


def adjacency(edges: DataFrame) -> DataFrame:
    """``src, neighbors`` (distinct targets, ascending), ``out_degree``."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("neighbors")).select(
        "src", "neighbors", F.size("neighbors").alias("out_degree")
    )


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
             partitions: int | None = None) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds over distinct ``src, dst`` edges.

    Every node with outgoing edges starts at 1.0. Each round a node sends
    rank / out-degree along each edge; a node's new rank is
    ``(1 - damping) + damping * received`` and nodes that receive nothing drop
    out. Rank sent to nodes without outgoing edges stops there; nothing is
    normalised.

    Edges are partitioned once and cached. The links of a page with more than
    ``SOURCE_LINKS`` are in several parts, and each part gets a copy of its rank.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = partitions or partitions_for(edges)
    degree = edges.groupBy("src").agg(F.count("*").alias("_deg")).withColumn("_parts", F.ceil(F.col("_deg") / SOURCE_LINKS).cast("int")).checkpoint()
    split = degree.where("_parts > 1").select(F.col("src").alias("node"), "_parts")
    weighted = (
        edges.join(degree, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "_parts").cast("int").alias("_part"), "dst", (F.lit(1.0) / F.col("_deg")).alias("_w"))
        .repartition(n, "src", "_part")
        .cache()
    )
    ranks = degree.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    for _ in range(iterations):
        last_part = F.coalesce("_parts", F.lit(1)) - 1
        copies = ranks.join(split, "node", "left").select("node", "rank", F.explode(F.sequence(F.lit(0), last_part)).alias("_at"))
        sent = weighted.join(copies.repartition(n, "node", "_at"), (F.col("src") == F.col("node")) & (F.col("_part") == F.col("_at")))
        ranks = sent.groupBy("dst").agg(F.sum(F.col("rank") * F.col("_w")).alias("_s")).select(
            F.col("dst").alias("node"), (F.lit(1.0 - damping) + F.lit(damping) * F.col("_s")).alias("rank")).checkpoint()
    weighted.unpersist()
    return ranks


class ClosureDidNotConverge(RuntimeError):
    """Raised when the closure still grows at the iteration cap."""


def transitive_closure(edges: DataFrame, max_iterations: int = 60, work_dir: str | None = None) -> DataFrame:
    """All ``src, dst`` pairs joined by a directed path of one or more edges.

    Each round doubles the length of the paths known: of all pairs whose shortest path has up
    to ``2^k`` edges, those of exactly ``2^k`` are extended by all pairs that go on from there.
    That finds every pair up to twice as far, so a path of thousands of edges takes a dozen
    rounds, and a pair is derived once for each page half-way, not for each way to cut its paths.
    Every round's new pairs are written below ``work_dir`` (default: a fresh folder under the
    checkpoint root). It stops when no path is long enough to go on, and raises instead of
    returning a partial answer if that has not happened after ``max_iterations`` rounds. The
    number of pairs is logged.
    """
    spark = edges.sparkSession
    folder = work_dir or run_folder(spark, "transitive_closure")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in edges.select("src", "dst").schema) + ", length bigint, round int"
    edges.select("src", "dst", F.lit(1).cast("long").alias("length")).distinct().write.parquet(f"{folder}/round=0")
    for round_no in range(1, max_iterations + 2):
        known = spark.read.schema(schema).parquet(folder)
        farthest = known.where((F.col("round") == round_no - 1) & (F.col("length") == 2 ** (round_no - 1)))
        if farthest.isEmpty():
            closure = known.select("src", "dst")
            log.info("transitive closure: %d pairs after %d rounds", closure.count(), round_no)
            return closure
        if round_no > max_iterations:
            break
        onwards = known.select(F.col("src").alias("_via"), F.col("dst").alias("_to"), F.col("length").alias("_more"))
        # Sort-merge joins, as files of many similar pairs are far smaller than the pairs in memory.
        found = farthest.hint("merge").join(onwards, F.col("dst") == F.col("_via")).groupBy("src", F.col("_to").alias("dst")).agg(
            F.min(F.col("length") + F.col("_more")).alias("length"))
        found.hint("merge").join(known.select("src", "dst"), ["src", "dst"], "left_anti").write.parquet(f"{folder}/round={round_no}")
    raise ClosureDidNotConverge(f"closure still growing after {max_iterations} rounds")
