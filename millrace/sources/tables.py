"""Reading and writing tables and text folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def partitions_for(df: DataFrame, rows_per_partition: int = 2_000_000) -> int:
    """A partition count for iterating over ``df``, from its counted rows; at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_partition))


@dataclass(frozen=True)
class Loaded:
    """Result of a loader: typed rows and the rejected input, both lazy.

    ``parsed`` is the single parse both come from; persisting it once (see
    ``persist``) keeps a job from parsing its input twice.
    """

    parsed: DataFrame
    row_columns: tuple[str, ...]
    reject_columns: tuple[str, ...]

    def _side(self, accepted: bool, columns: tuple[str, ...]) -> DataFrame:
        cond = F.col("accepted") if accepted else ~F.col("accepted")
        return self.parsed.where(cond).select(*columns)

    @property
    def rows(self) -> DataFrame:
        return self._side(True, self.row_columns)

    @property
    def rejected(self) -> DataFrame:
        return self._side(False, self.reject_columns)

    def persist(self, path: str) -> "Loaded":
        """Write accepted and rejected rows in one pass, partitioned by ``accepted``.

        Returns a ``Loaded`` that reads from the written table, so later steps
        (and the quarantine) reuse the parse instead of recomputing it.
        """
        # Raw input is kept only where it is needed: on rejected rows.
        raw_only = [c for c in self.reject_columns if c not in self.row_columns]
        cols = [
            *self.row_columns,
            *[F.when(~F.col("accepted"), F.col(c)).alias(c) for c in raw_only],
            "accepted",
        ]
        table = self.parsed.select(*cols)
        table.write.mode("overwrite").partitionBy("accepted").parquet(path)
        # The stored schema keeps ``accepted`` boolean (partition values are text).
        stored = self.parsed.sparkSession.read.schema(table.schema).parquet(path)
        return Loaded(stored, self.row_columns, self.reject_columns)
