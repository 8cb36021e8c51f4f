"""Stream jobs over ``messages`` (a topic stream) and ``weblog`` (a log feed).

Each job reads its table folder as a file stream, processes everything available
and stops; its checkpoint and sink live in a fresh folder under
``spark.checkpoint.dir``, so running the library functions below again with the
same folders resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import utf8_text
from millrace.session import run_folder
from millrace.sources.messages import MESSAGE_SCHEMA, message_stream, payload_words, table_stream
from millrace.sources.tables import read_table
from millrace.sources.weblog import with_traffic_key
from millrace.streaming.batches import interval_counts, interval_preview
from millrace.streaming.hourly import hourly_traffic, published_hours
from millrace.streaming.ingest import ingest_unique
from millrace.streaming.replay import replay, write_hourly_files
from millrace.streaming.running import running_totals
from millrace.streaming.sinks import run_to_end

WEBLOG_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("server", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _words(df: DataFrame) -> DataFrame:
    return payload_words(df, "batch_start")


def word_counts_per_interval(spark: SparkSession, stream: DataFrame, seconds: int, folder: str) -> DataFrame:
    """``batch_start, word, n`` per arrival interval; counts restart every interval."""
    return interval_counts(
        spark, stream, "arrived_at", seconds, [("word", "string")],
        f"{folder}/sink", f"{folder}/checkpoint", explode=_words,
    )


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second arrival interval over all topics."""
    return word_counts_per_interval(spark, message_stream(spark, tables_dir), 1, run_folder(spark, "batch_word_count"))


def topic_word_count(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = ("chat", "ops")) -> DataFrame:
    """Word counts per two-second interval over the payloads of the listed topics (exact names)."""
    stream = message_stream(spark, tables_dir).where(F.col("topic").isin(list(topics)))
    return word_counts_per_interval(spark, stream, 2, run_folder(spark, "topic_word_count"))


def batch_event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_start, n``: messages per two-second arrival interval, payloads unread."""
    folder = run_folder(spark, "batch_event_count")
    stream = message_stream(spark, tables_dir).select("arrived_at")
    return interval_counts(spark, stream, "arrived_at", 2, [], f"{folder}/sink", f"{folder}/checkpoint")


def batch_histogram(spark: SparkSession, tables_dir: str, modulus: int = 10) -> DataFrame:
    """``batch_start, bucket, n``: per one-second interval, messages by offset modulo 10."""
    folder = run_folder(spark, "batch_histogram")
    stream = message_stream(spark, tables_dir).select(
        "arrived_at", (F.col("msg_offset") % modulus).cast("int").alias("bucket")
    )
    return interval_counts(spark, stream, "arrived_at", 1, [("bucket", "int")], f"{folder}/sink", f"{folder}/checkpoint")


def stream_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Up to ten messages of every one-second interval, payload as text."""
    folder = run_folder(spark, "stream_preview")
    stream = message_stream(spark, tables_dir).select(
        "arrived_at", "msg_id", "topic", utf8_text("payload").alias("payload")
    )
    return interval_preview(
        spark, stream, "arrived_at", 1, rows,
        [("msg_id", "bigint"), ("topic", "string"), ("payload", "string")],
        ["msg_id"], f"{folder}/sink", f"{folder}/checkpoint",
    )


def running_word_count(spark: SparkSession, tables_dir: str, output_mode: str = "complete") -> DataFrame:
    """``word, n`` running totals kept in checkpointed state."""
    folder = run_folder(spark, "running_word_count")
    words = payload_words(message_stream(spark, tables_dir))
    return running_totals(
        spark, words, [("word", "string")], [("n", F.count("*"), "bigint")],
        f"{folder}/sink", f"{folder}/checkpoint", output_mode=output_mode,
    )


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, msg_key, text, sent_at, msg_id``: the current message of every key, kept in a table
    that each micro-batch updates. Newer messages replace older ones, and null payloads delete."""
    return latest_messages(spark, message_stream(spark, tables_dir), run_folder(spark, "latest_by_key"))


def latest_messages(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """The table of ``latest_by_key`` for any message stream, kept below ``folder``.

    The newest message of a key stays in the state, a deletion included, so that older ones that
    arrive later change nothing. Copies of a message are as new as itself. Messages without a key
    are ignored.
    """
    newest = F.max_by(F.struct("payload", "sent_at", "msg_id"), F.struct("sent_at", "part_no", "msg_offset"))
    table = running_totals(
        spark, messages.where("msg_key is not null"), [("topic", "string"), ("msg_key", "binary")],
        [("newest", newest, "struct<payload:binary,sent_at:timestamp,msg_id:bigint>")], f"{folder}/sink", f"{folder}/checkpoint", output_mode="update")
    return table.where("newest.payload is not null").select(
        "topic", utf8_text("msg_key").alias("msg_key"), utf8_text("newest.payload").alias("text"), "newest.sent_at", "newest.msg_id")


def running_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``client, user, request, n, bytes`` kept current over the log feed."""
    folder = run_folder(spark, "running_traffic_summary")
    keyed = with_traffic_key(table_stream(spark, tables_dir, "weblog", WEBLOG_SCHEMA))
    return running_totals(
        spark, keyed, [("client", "string"), ("user", "string"), ("request", "string")],
        [("n", F.count("*"), "bigint"), ("bytes", F.sum("bytes"), "bigint")],
        f"{folder}/sink", f"{folder}/checkpoint", output_mode="update",
    )


def message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, part_no, msg_offset), payload and key decoded as text."""
    folder = run_folder(spark, "message_ingest")
    decoded = message_stream(spark, tables_dir).select(
        "topic", "part_no", "msg_offset", "msg_id",
        utf8_text("msg_key").alias("msg_key"), utf8_text("payload").alias("text"), "sent_at", "arrived_at",
    )
    return ingest_unique(spark, decoded, ["topic", "part_no", "msg_offset"], f"{folder}/table", f"{folder}/checkpoint")


def weblog_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log feed stored with each shipped line (``entry_id``) exactly once."""
    folder = run_folder(spark, "weblog_ingest")
    lines = table_stream(spark, tables_dir, "weblog", WEBLOG_SCHEMA)
    return ingest_unique(spark, lines, ["entry_id"], f"{folder}/table", f"{folder}/checkpoint")


def live_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour_start, n, bytes, clients``: traffic per hour of request time, kept current
    from the log feed although lines arrive late or twice."""
    folder = run_folder(spark, "live_hourly_traffic")
    run_to_end(hourly_traffic(table_stream(spark, tables_dir, "weblog", WEBLOG_SCHEMA), folder), f"{folder}/checkpoint")
    return published_hours(spark, folder)


def replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages written as one file per arrival hour, replayed one file per micro-batch
    in hour order: ``batch, hour_start, n, bytes`` (payload bytes, null as 0)."""
    return replay_hours(spark, read_table(spark, tables_dir, "messages"), run_folder(spark, "replay_batches"))


def replay_hours(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """The replay of ``replay_batches`` for any message table, working under ``folder``."""
    write_hourly_files(messages, "arrived_at", f"{folder}/hours")

    def per_batch(df: DataFrame) -> DataFrame:
        return df.groupBy(F.date_trunc("hour", "arrived_at").alias("hour_start")).agg(
            F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("bytes")
        )

    out = replay(spark, f"{folder}/hours", MESSAGE_SCHEMA, per_batch, f"{folder}/sink", f"{folder}/checkpoint",
                 "hour_start timestamp, n bigint, bytes bigint")
    return out.select("batch", "hour_start", "n", "bytes")


def topic_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, word, n`` over the whole message table, read as a batch."""
    messages = read_table(spark, tables_dir, "messages").select("topic", "payload")
    return payload_words(messages, "topic").groupBy("topic", "word").agg(F.count("*").alias("n"))


def topic_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, deliveries, messages, copies``: rows delivered per topic, distinct
    messages among them (by partition and offset) and redelivered copies.

    Two aggregation levels (per message, then per topic) count distinct messages
    without collecting a topic's offsets into one task.
    """
    per_message = read_table(spark, tables_dir, "messages").groupBy("topic", "part_no", "msg_offset").agg(
        F.count("*").alias("_d")
    )
    return per_message.groupBy("topic").agg(
        F.sum("_d").alias("deliveries"), F.count("*").alias("messages")
    ).withColumn("copies", F.col("deliveries") - F.col("messages"))
