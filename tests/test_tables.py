"""Sampling, union and distinct over the project's own tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from millrace.plans import people_jobs, text_jobs
from tests.conftest import tables


def test_sample_size_share_and_determinism(spark):
    folder = tables("sf0.1")
    n = spark.read.parquet(f"{folder}/doc_lines.parquet").count()
    a = text_jobs.sample_lines(spark, folder)
    rows = a.collect()
    expected = 0.2 * n
    assert abs(len(rows) - expected) <= 5 * math.sqrt(expected)
    # A fixed subset of at least 10,000 input rows keeps its share within 10%.
    subset = [r for r in rows if r["line_id"] % 2 == 0]
    n_subset = spark.read.parquet(f"{folder}/doc_lines.parquet").where(F.col("line_id") % 2 == 0).count()
    assert n_subset >= 10_000
    assert abs(len(subset) / len(rows) - n_subset / n) <= 0.1 * n_subset / n
    again = sorted(tuple(r) for r in text_jobs.sample_lines(spark, folder).collect())
    assert again == sorted(tuple(r) for r in rows)
    # The draw depends on the line, not on how the input is partitioned.
    from millrace.operators.text import sample_rows
    src = spark.read.parquet(f"{folder}/doc_lines.parquet").select("line_id", "value")
    other = sorted(tuple(r) for r in sample_rows(src.repartition(5), 0.2, True, 11, key="line_id").collect())
    assert other == sorted(tuple(r) for r in rows)


def test_poisson_copies_distribution(spark):
    from millrace.functions.splits import poisson_copies
    n = 200_000
    counts = dict(spark.range(n).select(poisson_copies("id", 0.2, 7).alias("k")).groupBy("k").count().collect())
    expected = {k: n * math.exp(-0.2) * 0.2 ** k / math.factorial(k) for k in range(4)}
    for k, e in expected.items():
        assert abs(counts.get(k, 0) - e) <= 5 * math.sqrt(e) + 1


def test_union_keeps_every_loaded_row(spark):
    folder = tables("odd")
    union = people_jobs.union_people(spark, folder)
    n_text = people_jobs.text_people(spark, folder).count()
    n_json = people_jobs.json_people(spark, folder).count()
    assert union.count() == n_text + n_json
    assert dict(union.groupBy("source").count().collect()) == {"text": n_text, "json": n_json}


def test_distinct_people_collapses_repeats_and_nulls(spark):
    folder = tables("odd")
    d = people_jobs.distinct_people(spark, folder)
    assert d.count() == d.distinct().count()
    assert d.count() == people_jobs.union_people(spark, folder).select("name", "age").distinct().count()


def test_teenagers_sql_writes_name_lines(spark):
    import glob
    import os

    from millrace.session import checkpoint_root

    people_jobs.teenagers_sql(spark, tables("odd")).count()
    runs = sorted(glob.glob(os.path.join(checkpoint_root(spark), "millrace", "teenagers_sql", "*")), key=os.path.getmtime)
    lines = sorted(r["value"] for r in spark.read.text(os.path.join(runs[-1], "teenagers")).collect())
    teens = people_jobs.text_people(spark, tables("odd")).where("age BETWEEN 13 AND 19")
    assert lines == sorted(f"Name: {r['name']}" for r in teens.collect())


def test_parquet_roundtrip_keeps_schema_and_rows(spark):
    folder = tables("odd")
    loaded = people_jobs.text_people(spark, folder)
    first = people_jobs.parquet_roundtrip(spark, folder)
    second = people_jobs.parquet_roundtrip(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in first.schema] == [
        ("rec_id", "bigint"), ("name", "string"), ("age", "int")]
    rows = sorted(tuple(r) for r in loaded.collect())
    assert sorted(tuple(r) for r in first.collect()) == rows == sorted(tuple(r) for r in second.collect())
