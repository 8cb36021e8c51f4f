"""Running streams to completion and the folder sink they write to."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class MicroBatchSink:
    """A Parquet folder with one ``micro_batch=<id>`` partition per micro-batch.

    A retried micro-batch overwrites its own partition, so together with the
    stream checkpoint every micro-batch lands exactly once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, *partition_by: str) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/micro_batch={batch_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, micro_batch bigint").parquet(self.path)

    def latest_batch(self, spark: SparkSession) -> int | None:
        """Highest written micro-batch id, from the sink's file listing (no data is read)."""
        try:
            files = spark.read.parquet(self.path).inputFiles()
        except AnalysisException:  # nothing written yet
            return None
        ids = [int(m.group(1)) for f in files if (m := re.search(r"/micro_batch=(\d+)/", f))]
        return max(ids) if ids else None


def run_on_interval(writer, checkpoint_dir: str, interval: str) -> StreamingQuery:
    """Keep a stream running, with a micro-batch every ``interval`` ("2 seconds"), until
    the returned query is stopped; a restart resumes from the checkpoint."""
    return writer.option("checkpointLocation", checkpoint_dir).trigger(processingTime=interval).start()


def finish(query: StreamingQuery) -> None:
    """Stop a running stream once the input that waits now is consumed."""
    query.processAllAvailable()
    query.stop()


def run_to_end(writer, checkpoint_dir: str, timeout_seconds: float | None = None) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_seconds} s")


def foreach_micro_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str,
                        output_mode: str = "append") -> None:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch until the input is consumed."""
    run_to_end(stream.writeStream.outputMode(output_mode).foreachBatch(fn), checkpoint_dir)
