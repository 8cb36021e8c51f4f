"""Jobs over delimited text feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import run_folder
from millrace.sources.records import load_delimited
from millrace.sources.tables import Loaded, read_table

#: Name, table, id column, separator and schema of each feed.
FEEDS = (
    ("people", "person_lines", "rec_id", ",", "name string, age int"),
    ("ratings", "rating_lines", "line_id", "\t", "user int, item int, rating double"),
    ("targets", "reg_lines", "point_id", ",", "y double, features string"),
)


def column_profile(loaded: Loaded, feed: str) -> DataFrame:
    """``feed, position, column_name, loaded, rejected, distinct_values, min_value,
    max_value`` of each column but the id; extremes are of numbers only."""
    kinds = dict(loaded.parsed.dtypes)
    names = loaded.row_columns[1:]
    own = {name: F.when(F.col("accepted"), F.col(name)) for name in names}
    totals = loaded.parsed.agg(
        F.count_if("accepted").alias("loaded"), F.count_if(~F.col("accepted")).alias("rejected"),
        *[F.count_distinct(c).alias(f"distinct_{name}") for name, c in own.items()],
        *[of(c if kinds[name] != "string" else F.lit(None)).cast("double").alias(f"{side}_{name}")
          for name, c in own.items() for side, of in (("min", F.min), ("max", F.max))])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(feed).alias("feed"), F.lit(i).alias("position"), F.lit(name).alias("column_name"), "loaded", "rejected",
        F.col(f"distinct_{name}").alias("distinct_values"), F.col(f"min_{name}").alias("min_value"), F.col(f"max_{name}").alias("max_value"),
    ) for i, name in enumerate(names, 1)])))


def load_text_feeds(spark: SparkSession, tables_dir: str, feeds: tuple[tuple[str, str, str, str, str], ...] = FEEDS) -> DataFrame:
    """A profile of every column of the text feeds. Each feed is written as a typed table,
    with its rejected lines and their ids beside it."""
    folder = run_folder(spark, "load_text_feeds")
    return reduce(DataFrame.union, [
        column_profile(load_delimited(read_table(spark, tables_dir, table), separator, schema, id_col).persist(f"{folder}/{feed}"), feed)
        for feed, table, id_col, separator, schema in feeds])
