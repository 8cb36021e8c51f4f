"""Running totals kept in Spark's checkpointed state store.

The stream is aggregated with a streaming ``groupBy``; Spark keeps each key's
total in the state store under the checkpoint folder, so a stopped job resumes
where it left off. After every micro-batch the emitted totals (all keys in
``complete`` mode, only changed keys in ``update`` mode) are written to that
micro-batch's sink partition. The current totals are each key's row from its
latest micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.streaming.sinks import MicroBatchSink, foreach_micro_batch


def running_totals(spark: SparkSession, keyed: DataFrame, keys: Sequence[tuple[str, str]],
                   measures: Sequence[tuple[str, Column, str]], sink_dir: str, checkpoint_dir: str,
                   output_mode: str = "complete") -> DataFrame:
    """Maintain ``*keys, *measures`` over a stream and return the current totals.

    ``measures`` are (name, aggregate expression, spark type). Use ``update`` mode
    for large key sets: each micro-batch then writes only the keys it changed.
    """
    if output_mode not in ("complete", "update"):
        raise ValueError("output_mode must be 'complete' or 'update'")
    key_names = [k for k, _ in keys]
    totals = keyed.groupBy(*key_names).agg(*[expr.alias(name) for name, expr, _ in measures])
    sink = MicroBatchSink(sink_dir)
    foreach_micro_batch(totals, sink.write, checkpoint_dir, output_mode=output_mode)
    return current_totals(spark, sink, keys, [(m, t) for m, _, t in measures], output_mode)


def current_totals(spark: SparkSession, sink: MicroBatchSink, keys: Sequence[tuple[str, str]],
                   measures: Sequence[tuple[str, str]], output_mode: str) -> DataFrame:
    key_names = [k for k, _ in keys]
    names = [m for m, _ in measures]
    schema = ", ".join([*(f"`{k}` {t}" for k, t in keys), *(f"`{m}` {t}" for m, t in measures)])
    table = sink.read(spark, schema)
    if output_mode == "complete":
        last = sink.latest_batch(spark)
        return table.where(F.col("micro_batch") == F.lit(last if last is not None else -1)).select(*key_names, *names)
    latest = table.groupBy(*key_names).agg(F.max_by(F.struct(*names), "micro_batch").alias("_v"))
    return latest.select(*key_names, *[F.col(f"_v.{m}").alias(m) for m in names])
