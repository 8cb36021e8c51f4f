"""Set and row operators over people tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_people(text_people: DataFrame, json_people: DataFrame) -> DataFrame:
    """Both sources stacked, duplicates kept: ``source, rec_id, name, age bigint``."""
    a = text_people.select(F.lit("text").alias("source"), "rec_id", "name", F.col("age").cast("bigint").alias("age"))
    b = json_people.select(F.lit("json").alias("source"), "rec_id", "name", F.col("age").cast("bigint").alias("age"))
    return a.unionByName(b)


def distinct_pairs(people: DataFrame) -> DataFrame:
    """Distinct ``name, age``; nulls compare equal, as in ``DISTINCT``."""
    return people.select("name", "age").distinct()


def age_total(people: DataFrame) -> DataFrame:
    """``people`` (rows) and ``total`` (64-bit sum of age, null when empty)."""
    return people.agg(F.count("*").alias("people"), F.sum(F.col("age").cast("bigint")).alias("total"))


# Rows of one person's expansion generated together; larger ages are cut into
# chunks that are spread over tasks before being expanded.
EXPAND_CHUNK = 1 << 16


def expand_ages(people: DataFrame, id_col: str = "rec_id", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """``n`` tagged rows ``tag<n>:<i>`` (i = 0..n-1) per person of age n > 0.

    The range 0..n-1 is first cut into chunks of ``chunk`` values, which are
    hash-partitioned by (person, chunk); each chunk is then expanded where it
    lands, so a single very large age is generated by many tasks, not one.
    """
    n = F.col("age")
    last_chunk = F.floor((n - 1) / F.lit(chunk))
    chunks = people.select(
        id_col, n.alias("_n"), F.explode(F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), last_chunk))).alias("_c")
    ).repartition(id_col, "_c")
    start = F.col("_c") * F.lit(chunk)
    stop = F.least(F.col("_n"), start + F.lit(chunk)) - 1
    return chunks.select(id_col, "_n", F.explode(F.sequence(start, stop)).alias("i")).select(
        id_col, F.col("i").cast("int").alias("i"),
        F.concat(F.lit("tag"), F.col("_n").cast("string"), F.lit(":"), F.col("i").cast("string")).alias("tag"),
    )
