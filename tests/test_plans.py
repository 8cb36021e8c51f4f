"""Physical-plan properties: filters and column selections reach the Parquet
scan, and no Python evaluation appears outside the per-partition user function."""

from __future__ import annotations

from millrace.plans import cell_jobs, text_jobs
from tests.conftest import tables


def plan_text(df) -> str:
    """The full formatted plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_row_key_prefix_and_column_are_pushed_into_the_scan(spark):
    plan = plan_text(cell_jobs.cohort_overlap(spark, tables("sf0.01")))
    assert "StringStartsWith(row_key,201404)" in plan
    assert "StringStartsWith(row_key,201403)" in plan
    assert "EqualTo(qualifier,SERV_I)" in plan and "EqualTo(qualifier,SERV_ID)" in plan


def test_user_function_runs_arrow_batched(spark):
    assert "MapInPandas" in plan_text(text_jobs.map_lines_suffix(spark, tables("sf0.01")))


def test_word_count_aggregates_before_the_shuffle(spark):
    plan = plan_text(text_jobs.word_count(spark, tables("sf0.01")))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_pagerank_plan_stays_flat(spark):
    from millrace.operators import graph
    from millrace.sources.links import load_edges
    from millrace.sources.tables import read_table
    edges = load_edges(read_table(spark, tables("sf0.001"), "link_lines"))
    short = graph.pagerank(edges, iterations=2)
    long = graph.pagerank(edges, iterations=8)
    # Same operators whatever the number of rounds: one scan of the last checkpoint.
    assert plan_text(short).count("\n(") == plan_text(long).count("\n(") == 1
