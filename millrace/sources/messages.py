"""Message-queue tables: topic, partition, offset, key and payload bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import newline_lines, space_tokens, utf8_text

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """A streaming DataFrame over ``<tables_dir>/<name>.parquet`` with a fixed schema.

    The table is one file or a folder of part files, and files added to the folder
    stream in. A micro-batch takes ``max_files_per_trigger`` files at most; the next
    ones take the rest.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads one file only by a pattern; this one matches no other name.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "messages", MESSAGE_SCHEMA)


def payload_words(messages: DataFrame, *keep: str) -> DataFrame:
    """One row per token of every payload line: ``*keep, word``.

    A payload is UTF-8 text cut into lines at ``\\n`` and each line into space
    tokens; a null payload gives nothing.
    """
    lines = messages.select(*keep, F.explode(newline_lines(utf8_text("payload"))).alias("_line"))
    return lines.select(*keep, F.explode(space_tokens("_line")).alias("word"))
