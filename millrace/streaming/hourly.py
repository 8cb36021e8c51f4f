"""Hourly web traffic, kept current from a log stream.

Every micro-batch adds its new lines' totals per hour and client to one sink, then
publishes the hours that it changed to another. Lines count in the hour of their
own time, however late they arrive; the state of the de-duplication in the
checkpoint lets each shipped line count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.intervals import interval_start
from millrace.sources.tables import Loaded
from millrace.sources.weblog import parse_access_log
from millrace.streaming.running import current_totals
from millrace.streaming.sinks import MicroBatchSink

TOTALS = [("n", "bigint"), ("bytes", "bigint"), ("clients", "bigint")]
#: The parsed fields that the totals need.
REQUEST = ("logged_at", "client", "bytes")


def hourly_traffic(lines: DataFrame, folder: str) -> DataStreamWriter:
    """A writer that keeps the hours below ``folder`` current. Start it with
    ``run_to_end``, or with ``run_on_interval`` to keep it running until stopped."""
    clients, hours = MicroBatchSink(f"{folder}/clients"), MicroBatchSink(f"{folder}/hours")

    def publish(batch: DataFrame, batch_id: int) -> None:
        requests = Loaded(batch, REQUEST, ("entry_id",)).rows.where("logged_at is not null").withColumn("hour_start", interval_start("logged_at", 3600))
        own = requests.groupBy("hour_start", "client").agg(F.count("*").alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"))
        clients.write(own.withColumn("day", F.floor(F.unix_seconds("hour_start") / 86400).cast("int")), batch_id, "day")
        # Only the days that this batch changed are read again.
        every = clients.read(batch.sparkSession, "hour_start timestamp, client string, n bigint, bytes bigint, day int")
        days = [r.day for r in every.where(F.col("micro_batch") == batch_id).select("day").distinct().collect()]
        stored = every.where(F.col("day").isin(days))
        changed = stored.where(F.col("micro_batch") == batch_id).select("hour_start").distinct()
        per_client = stored.join(changed, "hour_start", "left_semi").groupBy("hour_start", "client").agg(
            F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
        hours.write(per_client.groupBy("hour_start").agg(
            F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.count("*").alias("clients")), batch_id)

    # Lines are parsed where they are read, so that only these fields are shuffled to find copies. Lines
    # that do not match are left out afterwards: a condition on parsed fields before would parse each line again.
    parsed = parse_access_log(lines).parsed.select("entry_id", "accepted", *REQUEST)
    return parsed.dropDuplicates(["entry_id"]).writeStream.outputMode("append").foreachBatch(publish)


def published_hours(spark: SparkSession, folder: str) -> DataFrame:
    """``hour_start, n, bytes, clients`` as last published."""
    return current_totals(spark, MicroBatchSink(f"{folder}/hours"), [("hour_start", "timestamp")], TOTALS, "update")
