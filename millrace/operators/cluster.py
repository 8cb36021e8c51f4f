"""Clustering: label centroids, nearest-centre assignment, cost and k-means."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.vectors import as_vector

#: Distances that a task computes at once.
DISTANCES = 1 << 22
#: Centres that every task holds.
LEADERS = 4096
#: Points and centres of one cell that a task compares.
POINT_BLOCK, CENTRE_BLOCK = 65_536, 8192
#: Share by which distances are widened before cells are left out.
ROUNDING = 1e-9


def label_centroids(points: DataFrame, width: int) -> DataFrame:
    """``label, features``: the mean feature vector of every distinct label."""
    return points.groupBy("label").agg(F.array(*[F.avg(F.get("features", i)) for i in range(width)]).alias("features"))


def distances(features: pd.Series, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Squared distances of the vectors to every row of ``matrix``, some vectors at a time."""
    step = max(1, DISTANCES // max(1, matrix.size))
    for i in range(0, len(features), step):
        x = np.stack(features.iloc[i : i + step].to_numpy())
        yield ((x[:, None, :] - matrix[None]) ** 2).sum(2)


def nearest(points: DataFrame, centres: Sequence[tuple[float, Sequence[float]]], keep: tuple[str, ...]) -> DataFrame:
    """``*keep, cluster, sq_distance`` of each point's nearest centre.

    Ties go to the centre listed first. The centres go to every task as one matrix;
    ``nearest_in_table`` takes any number of them.
    """
    labels = np.array([label for label, _ in centres], float)
    matrix = np.array([centre for _, centre in centres], float)

    @F.pandas_udf("cluster double, sq_distance double")
    def assigned(features: pd.Series) -> pd.DataFrame:
        found = [np.zeros((0, 2))]
        for far in distances(features, matrix):
            best = far.argmin(1)
            found.append(np.column_stack([labels[best], far[np.arange(len(far)), best]]))
        return pd.DataFrame(np.concatenate(found), columns=["cluster", "sq_distance"])

    return points.select(*keep, assigned("features").alias("_best")).select(*keep, "_best.cluster", "_best.sq_distance")


def listed(centres: DataFrame) -> list[tuple[float, list[float]]]:
    return sorted((float(r["label"]), list(r["features"])) for r in centres.select("label", "features").collect())


def nearest_in_table(points: DataFrame, centres: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, cluster, sq_distance`` of each point's nearest centre of a table ``label, features``.

    Ties go to the smallest label. Up to ``LEADERS`` centres are sent to every task. Of more, that
    many at most lead a cell each: every centre belongs to its nearest leader, and no centre of a
    cell is nearer to a point than the leader's distance less the cell's radius. A point is compared
    with the cells that this leaves, each a join of blocks of bounded size.
    """
    total = centres.count()
    if total <= LEADERS:
        return nearest(points, listed(centres), keep)
    centres = centres.select(F.col("label").cast("double").alias("label"), "features").distinct()
    leaders = centres.orderBy(F.xxhash64("features", "label")).limit(min(LEADERS, math.isqrt(total)))
    heads = [centre for _, centre in listed(leaders)]
    members = nearest(centres, list(enumerate(heads)), ("label", "features")).withColumnRenamed("cluster", "cell").checkpoint()
    numbered = points.select(*keep, "features").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    radii = members.groupBy("cell").agg(F.sqrt(F.max("sq_distance")).alias("radius")).collect()
    open_to = numbered.select("_row", "features", F.explode(cells_in_reach(heads, {int(r["cell"]): r["radius"] for r in radii})("features")).alias("cell"))
    open_to = open_to.checkpoint()

    # Both sides of a cell are cut into blocks, and every block of points meets every one of centres.
    blocks = F.broadcast(open_to.groupBy("cell").agg(F.ceil(F.count("*") / POINT_BLOCK).alias("teams")).join(
        members.groupBy("cell").agg(F.ceil(F.count("*") / CENTRE_BLOCK).alias("parts")), "cell"))
    asked = open_to.join(blocks, "cell").select(
        "cell", F.pmod(F.xxhash64("_row"), "teams").alias("team"), F.explode(F.sequence(F.lit(1), "parts")).alias("part"), "_row", "features")
    given = members.join(blocks, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("teams") - 1)).alias("team"), (F.pmod(F.xxhash64("features", "label"), "parts") + 1).alias("part"), "label", "features")

    def closest(block: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if block.empty or near.empty:
            return pd.DataFrame({"_row": [], "sq_distance": [], "cluster": []})
        near = near.sort_values("label")
        far = [(part.argmin(1), part.min(1)) for part in distances(block["features"], np.stack(near["features"].to_numpy()))]
        at, least = (np.concatenate(values) for values in zip(*far))
        return pd.DataFrame({"_row": block["_row"].to_numpy(), "sq_distance": least, "cluster": near["label"].to_numpy()[at]})

    keys = ("cell", "team", "part")
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(closest, "_row bigint, sq_distance double, cluster double")
    best = found.groupBy("_row").agg(F.min(F.struct("sq_distance", "cluster")).alias("_best"))
    return numbered.join(best, "_row").select(*keep, "_best.cluster", "_best.sq_distance")


def cells_in_reach(heads: list[list[float]], radii: dict[int, float]) -> Callable[[str], Column]:
    """A function of points that lists the cells which may hold their nearest centre."""
    matrix, cells = np.array(heads, float), np.array(sorted(radii))
    reach = np.array([radii[cell] for cell in cells])

    @F.pandas_udf("array<double>")
    def in_reach(features: pd.Series) -> pd.Series:
        found = []
        for far in distances(features, matrix):
            away = np.sqrt(far)
            # A little more, as distances are rounded.
            near = away[:, cells] - reach <= away.min(1, keepdims=True) + ROUNDING * (away[:, cells] + reach)
            found += [cells[row].astype(float) for row in near]
        return pd.Series(found, dtype=object)

    return in_reach


def clustering_cost(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``wssse, n, k``: summed squared distance to the nearest centre of a table ``label, features``."""
    k = centres.count()
    return nearest_in_table(points, centres, ()).agg(
        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wssse"), F.count("*").alias("n")
    ).withColumn("k", F.lit(k).cast("int"))


def kmeans_best_of(points: DataFrame, k: int, max_iter: int = 20, runs: int = 10, seed: int = 0) -> tuple[list[list[float]], float]:
    """The centres, sorted, and the cost of the best of ``runs`` k-means fits.

    Each run draws its starts from all points (k-means||), so clusters that are few
    among many repeated points get one too. The points are cached once for all runs.
    """
    data = as_vector(points).select("features_vec").cache()
    try:
        if data.isEmpty():
            return [], 0.0
        fits = []
        for run in range(runs):
            model = KMeans(featuresCol="features_vec", k=k, maxIter=max_iter, seed=seed + run, initMode="k-means||").fit(data)
            fits.append((float(model.summary.trainingCost), sorted(c.tolist() for c in model.clusterCenters())))
        cost, centres = min(fits)
        return centres, cost
    finally:
        data.unpersist()


def kmeans_report(spark: SparkSession, points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``cluster, center, size, cost`` for centres numbered in the given order.

    One aggregation gives each cluster's size and cost (k rows, model-sized); the
    total cost is repeated on every row.
    """
    indexed = [(float(i), c) for i, c in enumerate(centres)]
    stats = {
        int(r["cluster"]): (int(r["size"]), float(r["cost"]))
        for r in nearest(points, indexed, ()).groupBy("cluster")
        .agg(F.count("*").alias("size"), F.sum("sq_distance").alias("cost"))
        .collect()
    }
    total = sum(c for _, c in stats.values())
    rows = [(i, c, stats.get(i, (0, 0.0))[0], total) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, cost double")
