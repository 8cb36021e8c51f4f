"""Id overlaps between two wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.cells import row_month, scan_column


def cohort_overlap(left_cells: DataFrame, right_cells: DataFrame,
                   left_column: tuple[str, str], right_column: tuple[str, str],
                   left_prefix: str, right_prefix: str) -> DataFrame:
    """Distinct ``id`` values found in both scans.

    Each side reads only its column (family/qualifier pushed into the scan) and
    only rows under its key prefix (a pushed ``StartsWith`` filter). ``intersect``
    deduplicates both sides before joining, so ids recurring on many rows are
    reduced to one row each before any shuffle join.
    """
    left = scan_column(left_cells, *left_column, prefix=left_prefix).select(F.col("value").alias("id"))
    right = scan_column(right_cells, *right_column, prefix=right_prefix).select(F.col("value").alias("id"))
    return left.intersect(right)


def _previous_month(month: F.Column) -> F.Column:
    first = F.try_to_timestamp(F.concat(month, F.lit("01")), F.lit("yyyyMMdd"))
    return F.date_format(F.add_months(F.to_date(first), -1), "yyyyMM")


def cohort_overlap_by_month(left_cells: DataFrame, right_cells: DataFrame,
                            left_column: tuple[str, str], right_column: tuple[str, str]) -> DataFrame:
    """Per month M of the left table: distinct left ids of M and how many of them
    appear among the right table's ids of the month before M.

    Months with left rows but no ids report 0 and 0.
    """
    left = (
        scan_column(left_cells, *left_column)
        .select(row_month(F.col("row_key")).alias("month"), F.col("value").alias("id"))
        .where(F.col("month").isNotNull())
        .distinct()
    )
    right = (
        scan_column(right_cells, *right_column)
        .select(row_month(F.col("row_key")).alias("r_month"), F.col("value").alias("r_id"))
        .where(F.col("r_month").isNotNull())
        .distinct()
    )
    matched = (
        left.withColumn("prev", _previous_month(F.col("month")))
        .join(right, (F.col("prev") == F.col("r_month")) & (F.col("id") == F.col("r_id")), "left")
        .groupBy("month")
        .agg(F.count("*").alias("ids"), F.count("r_id").alias("common"))
    )
    months = left_cells.select(row_month(F.col("row_key")).alias("month")).where(F.col("month").isNotNull()).distinct()
    return months.join(matched, "month", "left").select(
        "month",
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        F.coalesce("common", F.lit(0)).cast("bigint").alias("common"),
    )


def common_ids(left_cells: DataFrame, right_cells: DataFrame,
               left_column: tuple[str, str], right_column: tuple[str, str]) -> DataFrame:
    """Ids on both sides with the number of row keys holding each on each side."""
    left = scan_column(left_cells, *left_column).groupBy(F.col("value").alias("id")).agg(F.count("*").alias("vas_rows"))
    right = scan_column(right_cells, *right_column).groupBy(F.col("value").alias("id")).agg(
        F.count("*").alias("subscriber_rows")
    )
    return left.join(right, "id")


def subscriber_profiles(subscribers: DataFrame, services: DataFrame) -> DataFrame:
    """Every subscriber with ``services``, the service rows of the same ``serv_id``, and
    ``products``, their distinct products; both are 0 where none matches.

    Services are counted per id and product, then per id, so an id with very many rows
    is summed in every task, and one row per id is joined.
    """
    booked = services.groupBy("serv_id", "product").agg(F.count("*").alias("n"))
    per_id = booked.groupBy("serv_id").agg(F.sum("n").alias("services"), F.count("product").alias("products"))
    return subscribers.join(per_id, "serv_id", "left").select(
        *subscribers.columns, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("services", "products")])
