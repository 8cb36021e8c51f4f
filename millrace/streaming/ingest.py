"""Exactly-once ingestion of a redelivering stream into a table.

Copies of a record are dropped with a streaming de-duplication on its identity
key, whose seen-key state lives in the checkpoint; the rows go to Spark's file
sink, which commits each micro-batch's files through its own log, so readers
only ever see committed batches and a restarted job neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.streaming.sinks import run_to_end


def ingest_unique(spark: SparkSession, stream: DataFrame, keys: Sequence[str], table_dir: str,
                  checkpoint_dir: str, event_time: str | None = None, watermark: str | None = None) -> DataFrame:
    """Append each distinct ``keys`` value once to the Parquet table at ``table_dir``.

    Without ``watermark`` every key ever seen stays in state, which is exact for
    copies arriving at any delay (use the RocksDB state store for large key sets).
    With ``event_time`` and ``watermark``, state is bounded and copies more than
    ``watermark`` behind the newest event time are treated as late and dropped.
    """
    if watermark is not None:
        if event_time is None:
            raise ValueError("watermark needs event_time")
        unique = stream.withWatermark(event_time, watermark).dropDuplicatesWithinWatermark(list(keys))
    else:
        unique = stream.dropDuplicates(list(keys))
    writer = unique.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    run_to_end(writer, checkpoint_dir)
    return spark.read.parquet(table_dir)
