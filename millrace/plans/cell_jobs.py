"""Wide-column jobs over ``vas_cells`` and ``subscriber_cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import wide
from millrace.operators.spans import holders_at
from millrace.sources import cells
from millrace.sources.tables import read_table

# Service ids: cf:SERV_I in the value-added-service table, cf:SERV_ID in the
# subscriber table.
VAS_SERVICE = ("cf", "SERV_I")
SUBSCRIBER_SERVICE = ("cf", "SERV_ID")


def cohort_overlap(spark: SparkSession, tables_dir: str, vas_prefix: str = "201404",
                   subscriber_prefix: str = "201403") -> DataFrame:
    """Service ids in April-2014 service rows that are also in March-2014 subscriber rows."""
    return wide.cohort_overlap(
        read_table(spark, tables_dir, "vas_cells"), read_table(spark, tables_dir, "subscriber_cells"),
        VAS_SERVICE, SUBSCRIBER_SERVICE, vas_prefix, subscriber_prefix,
    )


def cohort_overlap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``month, ids, common``: each month's service ids and those seen among the
    previous month's subscribers."""
    return wide.cohort_overlap_by_month(
        read_table(spark, tables_dir, "vas_cells"), read_table(spark, tables_dir, "subscriber_cells"),
        VAS_SERVICE, SUBSCRIBER_SERVICE,
    )


def common_service_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, vas_rows, subscriber_rows`` for ids present in both tables."""
    return wide.common_ids(
        read_table(spark, tables_dir, "vas_cells"), read_table(spark, tables_dir, "subscriber_cells"),
        VAS_SERVICE, SUBSCRIBER_SERVICE,
    )


def scan_column(spark: SparkSession, tables_dir: str, family: str = "cf", qualifier: str = "SERV_ID") -> DataFrame:
    """``row_key, value``: the current text value of one subscriber column."""
    return cells.scan_column(read_table(spark, tables_dir, "subscriber_cells"), family, qualifier)


def scan_prefix(spark: SparkSession, tables_dir: str, prefix: str = "201404") -> DataFrame:
    """Current cells of service rows whose key starts with ``prefix``."""
    return cells.scan_prefix(read_table(spark, tables_dir, "vas_cells"), prefix)


def scan_row_count(spark: SparkSession, tables_dir: str, family: str = "cf", qualifier: str = "SERV_ID") -> DataFrame:
    """``n``: subscriber rows holding the column."""
    return cells.count_rows_with_column(read_table(spark, tables_dir, "subscriber_cells"), family, qualifier)


def subscriber_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_key, serv_id, city, plan, open_date, services, products``: one typed row per
    subscriber with the value-added services booked under the same service id."""
    subscribers = cells.current_columns(
        read_table(spark, tables_dir, "subscriber_cells"), serv_id=SUBSCRIBER_SERVICE,
        city=("cf", "CITY"), plan=("cf", "PLAN"), open_date=("cf", "OPEN_DATE"))
    services = cells.current_columns(read_table(spark, tables_dir, "vas_cells"), serv_id=VAS_SERVICE, product=("cf", "PROD_CODE"))
    return wide.subscriber_profiles(subscribers, services)


def booking_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``booking, serv_id, booked_at, holders, subscriber, held_since``: for every booked service,
    how many subscribers held its service id at that moment, and the one who got it last."""
    current = cells.column_versions(read_table(spark, tables_dir, "vas_cells"), *VAS_SERVICE).where("until is null")
    held = cells.column_versions(read_table(spark, tables_dir, "subscriber_cells"), *SUBSCRIBER_SERVICE)
    bookings = current.select(F.col("row_key").alias("id"), F.col("value").alias("key"), F.col("since").alias("at"))
    spans = held.select(F.col("value").alias("key"), F.col("row_key").alias("name"), F.col("since").alias("start"), F.col("until").alias("end"))
    return holders_at(bookings, spans).select(
        F.col("id").alias("booking"), F.col("key").alias("serv_id"), F.col("at").alias("booked_at"), "holders", F.col("holder").alias("subscriber"), "held_since")
