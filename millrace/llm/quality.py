"""A quality classifier over cheap statistics of a text.

Regularised quadratic discriminant analysis: each class is a normal distribution
over transformed statistics, with its covariance shrunk towards a diagonal one.
A text's score comes from the difference of the two log densities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.texts import chunks, text_bytes

LOWER, UPPER, DIGIT, SPACE, LINE, STOP, MARK, OTHER = range(8)
#: The class of each byte: ASCII letters, digits, white space, line ends, prose punctuation, other marks, non-ASCII.
BYTE_CLASS = np.full(256, MARK, np.uint8)
for _class, _bytes in (
    (LOWER, range(97, 123)), (UPPER, range(65, 91)), (DIGIT, range(48, 58)), (SPACE, b" \t\r\f\v"), (LINE, b"\n"),
    (STOP, b".,;:?'\"()-"), (OTHER, range(128, 256)),
):
    BYTE_CLASS[list(_bytes)] = _class
STATISTICS = (
    "log_bytes", "log_words", "word_length", "line_words", "lower", "upper", "digits", "stops", "marks", "other", "packed",
)


#: Text bytes whose statistics are computed at once; the arrays in between take about thirty times as much.
STATISTICS_BYTES = 1 << 20


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: logarithms of sizes, log-odds of the
    shares of each kind of byte, and of how small the text packs (repetition)."""
    raw, bounds = text_bytes(texts)
    kinds = BYTE_CLASS[raw]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)

    counts = [per_text(kinds == k) for k in range(8)]
    blank = (kinds == SPACE) | (kinds == LINE)
    words = per_text(~blank & np.concatenate([[True], blank[:-1]])) if len(raw) else np.zeros(len(texts))
    size = np.diff(bounds).astype(float)
    whole = raw.tobytes()
    packed = np.array([len(zlib.compress(whole[a:b], 1)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], float)

    def log_odds(part: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(of - part, 0) + 0.5))

    ink = size - counts[SPACE] - counts[LINE]
    return np.column_stack([
        np.log1p(size), np.log1p(words), np.log((ink + 1) / (words + 1)), np.log((words + 1) / (counts[LINE] + 1)),
        *(log_odds(counts[k], ink) for k in (LOWER, UPPER, DIGIT, STOP, MARK, OTHER)),
        np.log((packed + 1) / (size + 12)),
    ])


def with_statistics(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """``columns`` of each row and its text's statistics as an array, ``stats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text", STATISTICS_BYTES):
            stats = text_statistics(batch.column("_text"))
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            rows = pa.ListArray.from_arrays(np.arange(len(stats) + 1, dtype=np.int32) * len(STATISTICS), stats.ravel())
            yield pa.RecordBatch.from_arrays([*kept, rows], [*names, "stats"])

    given = docs.select(*columns, docs[text_col].cast("string").alias("_text"))
    names = given.columns[:-1]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    return given.mapInArrow(run, f"{schema}, stats array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions: means, inverse Cholesky factors of the
    covariances, and log weights; class 1 is the one a high score stands for."""

    means: np.ndarray
    whitens: np.ndarray
    constants: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the Mahalanobis distances to both means."""
        far = [((stats - m) @ w.T) for m, w in zip(self.means, self.whitens)]
        density = [c - 0.5 * (x * x).sum(1) for c, x in zip(self.constants, far)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / stats.shape[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.02) -> Discriminant:
    """Fit on all rows of ``stats`` and ``label`` (0 or 1; others are ignored).

    Counts, sums and products are added up by Spark; only these few hundred
    numbers reach the driver. ``shrinkage`` is the weight of the diagonal target
    in each covariance. A class without rows gets the other's distribution, and
    without any row both are standard normal, so that every score is then the
    share of class 1 among the labels (0.5 if there are none).
    """
    d = len(STATISTICS)
    x = F.col("stats")

    def products(i: int) -> Column:
        return F.transform(x, lambda v: v * x[i])

    moments = (
        labelled.where(F.col("label").isin(0, 1))
        .select("label", F.posexplode(F.concat(
            F.array(F.lit(1.0)), x, *map(products, range(d)))))
        .groupBy("label", "pos").agg(F.sum("col").alias("total")).collect()
    )
    sums = np.zeros((2, 1 + d + d * d))
    for label, position, total in moments:
        sums[label, position] = total
    rows = sums[:, 0]
    means, covariances = np.zeros((2, d)), np.tile(np.eye(d), (2, 1, 1))
    for k in np.argsort(-rows):
        source = k if rows[k] else 1 - k
        if rows[source]:
            means[k] = sums[source, 1 : 1 + d] / rows[source]
            scatter = sums[source, 1 + d :].reshape(d, d) / rows[source] - np.outer(means[k], means[k])
            spread = np.diag(np.maximum(np.diag(scatter), 1e-3))
            covariances[k] = (1 - shrinkage) * scatter + shrinkage * spread + 1e-6 * np.eye(d)
    factors = np.linalg.cholesky(covariances)
    logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    # The score divides by the number of statistics, since they are not independent; the classes' shares are not divided.
    weights = d * np.log((rows + 0.5) / (rows.sum() + 1))
    return Discriminant(means, np.linalg.inv(factors), weights - logs)


def accepted(docs: DataFrame, model: Discriminant, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts score ``least`` or more
    (null and empty texts have a score, too)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col, STATISTICS_BYTES):
            scores = shared.value.score(text_statistics(batch.column(at)))
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)


def score_statistics(stats: DataFrame, model: Discriminant, columns: list[str]) -> DataFrame:
    """``columns`` of each row of ``stats`` and its ``score``."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(values.to_numpy())))

    return stats.select(*columns, scored("stats").alias("score"))


def key_remainder(key: Column, parts: int) -> Column:
    """The fold of a row: crc32 of its key as text (null: empty), modulo ``parts``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts
