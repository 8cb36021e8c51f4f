"""Properties that must hold whatever the input or its partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.text import space_tokens
from millrace.operators import graph, text
from millrace.plans import graph_jobs, stream_jobs, text_jobs
from tests.conftest import tables


def tokens_by_rule(line: str) -> list[str]:
    """The token rule in plain Python: empty line -> one empty token, all spaces ->
    none, else drop trailing spaces and cut at every single space."""
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ")


# Made-up lines mixing spaces, tabs, accents, CJK and emoji.
pieces = st.sampled_from([" ", " ", "a", "B", "\t", "\u00e9", "e\u0301", "\u8a9e", "\U0001F600", ",", "."])
lines = st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=20)


@settings(max_examples=25, deadline=None)
@given(lines)
def test_space_tokens_follow_the_rule(spark, sample):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sample)], "i int, value string")
    got = {r["i"]: r["t"] for r in df.select("i", space_tokens("value").alias("t")).collect()}
    assert got == {i: tokens_by_rule(s) for i, s in enumerate(sample)}


def test_word_count_ignores_partitioning(spark):
    df = spark.read.parquet(f"{tables('sf0.01')}/doc_lines.parquet")
    one = sorted(tuple(r) for r in text.word_count(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in text.word_count(df.repartition(13)).collect())
    assert one == many
    tokens = df.select(F.size(space_tokens("value")).alias("k")).agg(F.sum("k")).first()[0]
    assert sum(n for _, n in one) == tokens


def test_interval_counts_sum_to_running_totals(spark):
    per_interval = stream_jobs.batch_word_count(spark, tables("sf0.01")).groupBy("word").agg(F.sum("n").alias("n"))
    running = stream_jobs.running_word_count(spark, tables("sf0.01"))
    assert sorted(tuple(r) for r in per_interval.collect()) == sorted(tuple(r) for r in running.collect())


def test_closure_is_idempotent(spark):
    closure = graph_jobs.transitive_closure(spark, tables("sf0.01"))
    again = graph.transitive_closure(closure)
    assert closure.count() == again.count() == again.join(closure, ["src", "dst"], "left_semi").count()


def test_line_count_totals_match_tokens(spark):
    rows = text_jobs.line_count(spark, tables("odd")).collect()
    total = [r for r in rows if r["file_name"] is None][0]
    assert total["lines"] == sum(r["lines"] for r in rows if r["file_name"] is not None)
    assert total["words"] == sum(r["words"] for r in rows if r["file_name"] is not None)
