"""Word and line jobs over ``doc_lines`` (line_id, file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import text as ops
from millrace.session import run_folder
from millrace.sources.tables import read_table


def _doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: how often each space-separated token occurs over all lines."""
    return ops.word_count(_doc_lines(spark, tables_dir))


def word_count_text_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as a text folder of ``(word,count)`` lines; returns the
    written lines read back as ``line``."""
    out = f"{run_folder(spark, 'word_count_text_output')}/counts"
    ops.format_pairs(ops.word_count(_doc_lines(spark, tables_dir))).write.mode("overwrite").text(out)
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, pos, word``: one row per token position."""
    return ops.tokenize(_doc_lines(spark, tables_dir)).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word"
    )


def lines_containing(spark: SparkSession, tables_dir: str, needles: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """``needle, n``: lines containing each needle (literal, case-sensitive)."""
    return ops.lines_containing(_doc_lines(spark, tables_dir), needles)


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, lines, words`` per file plus a total row with a null file name."""
    return ops.line_count(_doc_lines(spark, tables_dir))


def sample_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """A with-replacement sample of about ``fraction`` of the lines; each line's
    number of copies is drawn from its id and the seed."""
    return ops.sample_rows(_doc_lines(spark, tables_dir).select("line_id", "value"), fraction, True, seed, key="line_id")


def map_lines_suffix(spark: SparkSession, tables_dir: str, suffix: str = "ff") -> DataFrame:
    """``line_id, value + suffix`` through a per-partition user function."""
    return ops.append_suffix(_doc_lines(spark, tables_dir), suffix)


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, place, word, n, files, score``: the ten words that set each file apart."""
    return ops.file_keywords(_doc_lines(spark, tables_dir), run_folder(spark, "file_keywords"))
