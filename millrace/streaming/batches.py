"""Per-interval aggregates of a stream: counts restart in every interval.

An interval is a fixed-length span of an arrival-time column aligned to whole
seconds since 1970-01-01 UTC. Each micro-batch aggregates its own rows per
(interval, key) and writes them to its own sink partition; an interval split
across micro-batches is summed when the sink is read. No state is kept between
micro-batches, so the job never holds more than one micro-batch of data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.intervals import interval_start
from millrace.streaming.sinks import MicroBatchSink, foreach_micro_batch


def interval_counts(spark: SparkSession, stream: DataFrame, time_col: str, seconds: int,
                    keys: Sequence[tuple[str, str]], sink_dir: str, checkpoint_dir: str,
                    explode: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``batch_start, *keys, n`` for every interval with rows.

    ``keys`` are (name, spark type) pairs; ``explode`` optionally turns each
    micro-batch (with ``batch_start`` added) into the rows to count, e.g. words.
    """
    sink = MicroBatchSink(sink_dir)
    key_names = [k for k, _ in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_start", interval_start(time_col, seconds))
        if explode is not None:
            rows = explode(rows)
        counts = rows.groupBy("batch_start", *key_names).agg(F.count("*").alias("n"))
        sink.write(counts, batch_id)

    foreach_micro_batch(stream, write, checkpoint_dir)
    schema = ", ".join(["batch_start timestamp", *(f"`{k}` {t}" for k, t in keys), "n bigint"])
    return sink.read(spark, schema).groupBy("batch_start", *key_names).agg(F.sum("n").alias("n"))


def interval_preview(spark: SparkSession, stream: DataFrame, time_col: str, seconds: int, rows: int,
                     columns: Sequence[tuple[str, str]], order_by: Sequence[str], sink_dir: str,
                     checkpoint_dir: str, project: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Up to ``rows`` rows of every interval, for watching a stream.

    Each micro-batch keeps its first ``rows`` rows per interval (Spark pushes the
    per-group limit below the shuffle, so a busy interval is trimmed in every task
    first); the limit is applied again across micro-batches when read.
    """
    from pyspark.sql.window import Window

    sink = MicroBatchSink(sink_dir)
    names = [c for c, _ in columns]
    w = Window.partitionBy("batch_start").orderBy(*order_by)

    def first_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= rows).drop("_rn")

    def write(batch: DataFrame, batch_id: int) -> None:
        shaped = batch.withColumn("batch_start", interval_start(time_col, seconds))
        if project is not None:
            shaped = project(shaped)
        sink.write(first_rows(shaped.select("batch_start", *names)), batch_id)

    foreach_micro_batch(stream, write, checkpoint_dir)
    schema = ", ".join(["batch_start timestamp", *(f"`{c}` {t}" for c, t in columns)])
    return first_rows(sink.read(spark, schema).drop("micro_batch"))


def micro_batch_counts(spark: SparkSession, stream: DataFrame, keys: Sequence[tuple[str, str]],
                       sink_dir: str, checkpoint_dir: str,
                       explode: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``batch_id, *keys, n`` counted inside each micro-batch of any stream.

    For streams without an event time (text files dropped in a folder, a socket)
    the micro-batch is the batch: counts restart with every trigger. Everything
    available is processed, then the counts are returned; each micro-batch's
    counts replace its own sink partition on retry.
    """
    sink = MicroBatchSink(sink_dir)
    key_names = [k for k, _ in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = explode(batch) if explode is not None else batch
        sink.write(rows.groupBy(*key_names).agg(F.count("*").alias("n")), batch_id)

    foreach_micro_batch(stream, write, checkpoint_dir)
    schema = ", ".join([*(f"`{k}` {t}" for k, t in keys), "n bigint"])
    return sink.read(spark, schema).withColumnRenamed("micro_batch", "batch_id")
