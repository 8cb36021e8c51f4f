"""Linear support vector machines on sparse samples, trained until proven good enough.

The mean hinge loss is bounded from below by planes that touch it (cutting planes,
Joachims 2006; Franc and Sonnenburg, 2008). One pass over the samples gives the loss and
a plane at several points at once. The driver then finds the lowest point of all planes
and the penalty together, which no weights can beat, and the next points lie between it
and the best weights so far. Training ends once those are within ``tolerance`` of that bound.

Samples stay sparse and distributed. The driver and each task hold arrays as long as the
features that occur, some dozens of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points at which a pass evaluates the loss.
POINTS = 8
#: Places of the loss and of the share of samples within the margin, beside those of features.
LOSS, INSIDE = -1, -2


class SvmNotSolved(RuntimeError):
    """Raised when the bound is not reached within the allowed passes."""


@dataclass(frozen=True)
class LinearSvm:
    """The weight of each feature number that has a non-zero value in some sample, the
    objective at these weights, and the proven lower bound of any weights'."""

    features: np.ndarray
    weights: np.ndarray
    objective: float
    bound: float


def dense_samples(points: DataFrame) -> DataFrame:
    """``label, indices, values`` of rows with a dense ``features`` array, numbered from 1."""
    numbers = F.when(F.size("features") > 0, F.sequence(F.lit(1), F.size("features"))).otherwise(F.array().cast("array<int>"))
    return points.select("label", numbers.alias("indices"), F.col("features").alias("values"))


def planes(samples: DataFrame, features: np.ndarray, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row of ``points``: the mean hinge loss, and the offset and slopes of a plane below it."""
    shared = samples.sparkSession.sparkContext.broadcast((features, points))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, points = shared.value
        slopes, loss, inside = np.zeros(points.shape), np.zeros(len(points)), np.zeros(len(points))
        for batch in batches:
            y = np.where(batch.column(0).to_numpy(zero_copy_only=False) > 0, 1.0, -1.0)
            row = np.repeat(np.arange(len(y)), batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            value = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            there = value != 0
            row, value = row[there], value[there]
            at = np.searchsorted(features, batch.column(1).flatten().to_numpy(zero_copy_only=False)[there])
            for k, weights in enumerate(points):
                short = 1 - y * np.bincount(row, value * weights[at], len(y))
                loss[k] += short[short > 0].sum()
                inside[k] += (short > 0).sum()
                slopes[k] += np.bincount(at, value * (y * (short > 0))[row], len(features))
        point, place = np.nonzero(slopes)
        every = np.arange(len(points))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([every, every, point]).astype(np.int32)),
            pa.array(np.concatenate([np.full(len(every), LOSS), np.full(len(every), INSIDE), place]).astype(np.int32)),
            pa.array(np.concatenate([loss, inside, slopes[point, place]])),
        ], ["point", "place", "total"])

    totals = samples.select("label", "indices", "values").mapInArrow(run, "point int, place int, total double")
    found = totals.groupBy("point", "place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros((len(points), len(features) + 2))
    sums[found["point"], found["place"]] = found["total"] / n
    return sums[:, LOSS], sums[:, INSIDE], sums[:, : len(features)]


def lowest_l2(offsets: np.ndarray, slopes: np.ndarray, reg: float, shares: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """The weights where the highest plane and ``reg * |w|^2`` together are lowest, a lower bound of
    that value, and each plane's share in it, from earlier ``shares``. Weight moves between the two
    planes that gain most."""
    products = slopes @ slopes.T / (2 * reg)
    shares = np.append(shares, np.zeros(len(offsets) - len(shares)))
    gains = offsets - products @ shares
    for _ in range(5000):
        up, used = gains.argmax(), np.flatnonzero(shares > 0)
        down = used[gains[used].argmin()]
        if gains[up] - gains[down] < 1e-9:
            break
        bend = products[up, up] + products[down, down] - 2 * products[up, down]
        moved = min(shares[down], (gains[up] - gains[down]) / max(bend, 1e-15))
        shares[up] += moved
        shares[down] -= moved
        gains -= moved * (products[:, up] - products[:, down])
    pull = shares @ slopes
    return pull / (2 * reg), float(shares @ offsets - pull @ pull / (4 * reg)), shares


def lowest_l1(offsets: np.ndarray, slopes: np.ndarray, reg: float, shares: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """As ``lowest_l2`` for ``reg * |w|_1``: a linear program of one row per plane, solved by
    following the central path of both its forms. Earlier ``shares`` are not needed."""
    d = slopes.shape[1]
    rows, price = np.hstack([slopes, -slopes, np.ones((len(offsets), 1))]), np.append(np.full(2 * d, reg), 1.0)
    x, left, slack, u = np.ones(len(price)), np.ones(len(price)), np.ones(len(offsets)), np.full(len(offsets), 1 / len(offsets))
    for _ in range(80):
        gap = (x @ left + u @ slack) / (len(x) + len(u))
        short, over = offsets - rows @ x + slack, price - rows.T @ u - left
        if max(gap, np.abs(short).max(), np.abs(over).max()) < 1e-8:
            break
        aim, ratio = 0.1 * gap, x / left
        du = np.linalg.solve((rows * ratio) @ rows.T + np.diag(slack / u), short + aim / u - slack + rows @ (ratio * (over - aim / x + left)))
        dx = ratio * (rows.T @ du - over + aim / x - left)
        dleft, dslack = (aim - x * left - left * dx) / x, (aim - u * slack - slack * du) / u
        first, second = (min(1.0, *(0.99 / max(1e-12, (-step / of).max()) for step, of in pair)) for pair in (((dx, x), (dslack, slack)), ((dleft, left), (du, u))))
        x, slack, left, u = x + first * dx, slack + first * dslack, left + second * dleft, u + second * du
    # Shares that keep every price are a proof; rounding may exceed one by a little.
    u = u / max(1.0, (rows.T @ u / price).max())
    return x[:d] - x[d : 2 * d], float(u @ offsets), u


def fit_svm(samples: DataFrame, reg: float, penalty: str = "l2", tolerance: float = 1e-3, max_passes: int = 200) -> LinearSvm:
    """The weights that minimise the mean of ``max(0, 1 - y w.x)`` plus ``reg * |w|^2`` (``l2``) or
    ``reg * |w|_1`` (``l1``), at most ``tolerance`` of the least value above it; no intercept.

    ``samples`` has ``label`` (above 0: y = 1, else -1), ``indices`` (feature numbers, none
    twice in a row) and ``values``. Samples without values count, and repeated ones each. Without
    samples or non-zero values there are no weights. Raises ``SvmNotSolved`` after ``max_passes``.
    """
    lowest = {"l1": lowest_l1, "l2": lowest_l2}[penalty]
    data = samples.select("label", "indices", "values").cache()
    try:
        n = data.count()
        pairs = data.select(F.explode(F.arrays_zip("indices", "values")).alias("p")).where("p.values != 0")
        features = np.sort(pairs.select(F.col("p.indices").alias("f")).distinct().toPandas()["f"].to_numpy(np.int64))
        if not len(features):
            return LinearSvm(features, np.zeros(0), float(n > 0), float(n > 0))
        best, objective, bound = np.zeros(len(features)), np.inf, 0.0
        # The loss is never below zero, which is a plane, too.
        offsets, slopes, shares = np.zeros(1), np.zeros((1, len(features))), np.ones(1)
        points = best[None]
        for _ in range(max_passes):
            loss, offset, slope = planes(data, features, points, n)
            cost = loss + reg * ((points**2).sum(1) if penalty == "l2" else np.abs(points).sum(1))
            if cost.min() < objective:
                best, objective = points[cost.argmin()], float(cost.min())
            offsets, slopes = np.append(offsets, offset), np.vstack([slopes, slope])
            weights, below, shares = lowest(offsets, slopes, reg, shares)
            bound = max(bound, below)
            if objective - bound <= tolerance * bound:
                return LinearSvm(features, best, objective, bound)
            points = best + (np.arange(1, POINTS + 1)[:, None] / POINTS) ** 1.5 * (weights - best)
    finally:
        data.unpersist()
    raise SvmNotSolved(f"objective {objective}, proven bound {bound} after {max_passes} passes")
