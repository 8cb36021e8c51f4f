"""Helpers for array<double> feature columns and small weight tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_vector(points: DataFrame, features: str = "features", out: str = "features_vec") -> DataFrame:
    """Add an ML vector column built from an ``array<double>`` column."""
    return points.withColumn(out, array_to_vector(F.col(features)))


def to_array(col: str | Column) -> Column:
    return vector_to_array(F.col(col) if isinstance(col, str) else col)


def dot(features: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with a literal weight vector."""
    terms = [F.get(features, i) * F.lit(float(w)) for i, w in enumerate(weights)]
    if not terms:
        return F.lit(0.0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total



def sql_double(v: float) -> str:
    """A double literal in Spark SQL text, exact to the last bit."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def sql_array_dot(features: str, weights: Sequence[float]) -> str:
    """SQL text of the dot product of an array column with literal weights.

    Iterative jobs build each round's query as text: two calls into the JVM
    instead of hundreds of Column constructions, and the folded array literal
    keeps the generated code identical across rounds.
    """
    if not len(weights):
        return "CAST(0.0 AS DOUBLE)"
    w = ", ".join(sql_double(v) for v in weights)
    return f"aggregate(zip_with({features}, array({w}), (a, b) -> a * b), CAST(0.0 AS DOUBLE), (acc, v) -> acc + v)"



def sum_by_position(df: DataFrame, features: str) -> DataFrame:
    """``pos, total`` element-wise sums of a variable-width array column.

    Every task adds its vectors up in one array, so only one row per task and position
    is shuffled. Null elements are left out; a position that has no others is null.
    """
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            vectors = batch.column(0).drop_null()
            lengths = vectors.value_lengths().to_numpy()
            values, width = vectors.flatten(), int(lengths.max(initial=0))
            if width > len(totals):
                totals, seen = (np.pad(a, (0, width - len(a))) for a in (totals, seen))
            at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            there = values.is_valid().to_numpy(zero_copy_only=False)
            totals[:width] += np.bincount(at[there], values.drop_null().to_numpy(), width)
            seen[:width] += np.bincount(at[there], minlength=width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals, mask=seen == 0)], ["pos", "total"])

    sums = df.select(F.col(features).cast("array<double>")).mapInArrow(add_up, "pos int, total double")
    return sums.groupBy("pos").agg(F.sum("total").alias("total"))


def weights_table(spark: SparkSession, weights: Sequence[float], name: str = "weight") -> DataFrame:
    """``pos int, <name> double`` rows for a model-sized weight vector."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], f"pos int, {name} double")
