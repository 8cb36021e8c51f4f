"""People jobs over ``person_lines`` (rec_id, line) and ``person_json`` (rec_id, doc)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import people as ops
from millrace.session import run_folder
from millrace.sources.records import load_person_json as _load_json
from millrace.sources.records import load_person_records as _load_text
from millrace.sources.tables import read_table

# People aged 13 to 19, both ends included.
TEENAGERS_SQL = "SELECT name FROM {people} WHERE age >= 13 AND age <= 19"
# People aged 25 or more, from the re-read Parquet table.
ADULTS_SQL = "SELECT rec_id, name, age FROM {people} WHERE age >= 25"


def text_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_text(read_table(spark, tables_dir, "person_lines")).rows


def json_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_json(read_table(spark, tables_dir, "person_json")).rows


def load_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rec_id, name, age int``; the people table and the rejected lines are written."""
    folder = run_folder(spark, "load_person_records")
    loaded = _load_text(read_table(spark, tables_dir, "person_lines")).persist(f"{folder}/people")
    return loaded.rows


def load_person_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rec_id, name, age bigint``; rejected docs are written to a quarantine."""
    folder = run_folder(spark, "load_person_json")
    loaded = _load_json(read_table(spark, tables_dir, "person_json")).persist(f"{folder}/people")
    return loaded.rows


def _sql_round_trip(spark: SparkSession, people: DataFrame, folder: str) -> DataFrame:
    # View names are unique per run, so concurrent runs in one session do not collide.
    tag = folder.rstrip("/").rsplit("/", 1)[-1]
    people.createOrReplaceTempView(f"people_{tag}")
    teen_lines = spark.sql(TEENAGERS_SQL.format(people=f"people_{tag}")).select(
        F.concat(F.lit("Name: "), F.coalesce(F.col("name"), F.lit("null"))).alias("value")
    )
    teen_lines.write.mode("overwrite").text(f"{folder}/teenagers")
    people.write.mode("overwrite").parquet(f"{folder}/people.parquet")
    spark.read.parquet(f"{folder}/people.parquet").createOrReplaceTempView(f"parquet_people_{tag}")
    return spark.sql(ADULTS_SQL.format(people=f"parquet_people_{tag}"))


def teenagers_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over text people: teenager names are written as ``Name: ...`` lines,
    the table goes through Parquet, and people aged 25+ are returned."""
    return _sql_round_trip(spark, text_people(spark, tables_dir), run_folder(spark, "teenagers_sql"))


def json_people_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same SQL round trip over JSON people (age bigint)."""
    return _sql_round_trip(spark, json_people(spark, tables_dir), run_folder(spark, "json_people_sql"))


def union_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, rec_id, name, age bigint`` of both sources, duplicates kept."""
    return ops.union_people(text_people(spark, tables_dir), json_people(spark, tables_dir))


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``name, age`` over both sources."""
    return ops.distinct_pairs(union_people(spark, tables_dir))


def age_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``people, total`` over text people."""
    return ops.age_total(text_people(spark, tables_dir))


def expand_person_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rec_id, i, tag``: one row per year of age."""
    return ops.expand_ages(text_people(spark, tables_dir))


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text people written to Parquet (replacing the folder) and read back."""
    path = f"{run_folder(spark, 'parquet_roundtrip')}/people.parquet"
    text_people(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
