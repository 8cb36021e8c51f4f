"""Replaying prepared files as a stream, one file per micro-batch, in order.

A table is written as one Parquet file per hour of a time column; the files'
modification times are then set in hour order, because the file source takes
new files oldest first. A stream with ``maxFilesPerTrigger=1`` then sees one hour
per micro-batch, in time order, the way a queue of prepared datasets replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.streaming.sinks import MicroBatchSink, foreach_micro_batch

HOUR_COLUMN = "hour"


def write_hourly_files(df: DataFrame, time_col: str, folder: str) -> int:
    """Write one Parquet file per hour of ``time_col`` under ``folder/hour=<yyyyMMddHH>``.

    Rows are shuffled by hour so each hour's rows are written by one task into one
    file; the files' modification times then follow hour order. Returns the number
    of hour files.
    """
    hour = F.date_format(F.date_trunc("hour", F.col(time_col)), "yyyyMMddHH")
    df.withColumn(HOUR_COLUMN, hour).repartition(HOUR_COLUMN).write.mode("overwrite").partitionBy(HOUR_COLUMN).parquet(folder)
    return order_files_by_name(df.sparkSession, folder)


def order_files_by_name(spark: SparkSession, folder: str) -> int:
    """Give the data files under ``folder`` increasing modification times in path order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            files.append(st.getPath())
    files.sort(key=lambda p: p.toString())
    base = max((fs.getFileStatus(p).getModificationTime() for p in files), default=0)
    for i, p in enumerate(files):
        fs.setTimes(p, base + 1000 * (i + 1), -1)
    return len(files)


def replay(spark: SparkSession, folder: str, schema: T.StructType, per_batch: Callable[[DataFrame], DataFrame],
           sink_dir: str, checkpoint_dir: str, out_schema: str) -> DataFrame:
    """Stream the hour files one per micro-batch and apply ``per_batch`` to each.

    Returns the sink's rows with ``batch``: the 1-based micro-batch number.
    """
    stream = (
        spark.readStream.schema(schema.add(HOUR_COLUMN, T.StringType()))
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )
    sink = MicroBatchSink(sink_dir)
    foreach_micro_batch(stream, lambda df, batch_id: sink.write(per_batch(df), batch_id), checkpoint_dir)
    return sink.read(spark, out_schema).withColumn("batch", F.col("micro_batch") + 1).drop("micro_batch")
