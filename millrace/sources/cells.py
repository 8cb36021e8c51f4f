"""Wide-column tables stored as one row per cell version.

A cell table has ``row_key, family, qualifier, value binary, written_at``. A row's
current cell is the version with the latest ``written_at`` for its (row_key,
family, qualifier). Filters on family, qualifier and row-key prefix are plain
column predicates, so Spark pushes them into the Parquet scan and reads only the
wanted column's cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import utf8_text


def cell_filter(family: str, qualifier: str, prefix: str | None = None) -> Column:
    cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    if prefix is not None:
        cond = cond & F.col("row_key").startswith(prefix)
    return cond


def scan_column(cells: DataFrame, family: str, qualifier: str, prefix: str | None = None) -> DataFrame:
    """``row_key, value`` (UTF-8 text, untrimmed) of the current version of one column.

    Rows without the column are absent.
    """
    return (
        cells.where(cell_filter(family, qualifier, prefix))
        .groupBy("row_key")
        .agg(F.max_by("value", "written_at").alias("value"))
        .select("row_key", utf8_text("value").alias("value"))
    )


def column_versions(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, value, since, until``: every version of one column with the time it was in force,
    from when it was written to before the row's next version; null for the current one."""
    versions = cells.where(cell_filter(family, qualifier)).dropDuplicates(["row_key", "written_at"])
    following = F.lead("written_at").over(Window.partitionBy("row_key").orderBy("written_at"))
    return versions.select("row_key", utf8_text("value").alias("value"), F.col("written_at").alias("since"), following.alias("until"))


def current_columns(cells: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """``row_key`` and one text column for each named (family, qualifier): the row's
    current version, null where the row lacks the cell. Every row key appears."""
    def current(family: str, qualifier: str) -> Column:
        here = cell_filter(family, qualifier)
        return utf8_text(F.max_by("value", F.when(here, F.col("written_at"))))

    return cells.groupBy("row_key").agg(*[current(*column).alias(name) for name, column in columns.items()])


def scan_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Current cells (bytes unchanged) of every row whose key starts with ``prefix``."""
    return (
        cells.where(F.col("row_key").startswith(prefix))
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max_by("value", "written_at").alias("value"), F.max("written_at").alias("written_at"))
    )


def count_rows_with_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Number of distinct row keys holding at least one version of the column."""
    return cells.where(cell_filter(family, qualifier)).agg(F.count_distinct("row_key").alias("n"))


def row_month(row_key: Column) -> Column:
    """``yyyyMM`` from the first six characters of a row key, when they are digits."""
    head = F.substring(row_key, 1, 6)
    return F.when(head.rlike(r"^[0-9]{6}\z"), head)
