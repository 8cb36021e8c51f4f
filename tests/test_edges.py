"""Inputs at the edge of what each job accepts."""

from __future__ import annotations

import os
import random
import shutil

import numpy as np
import pytest

from millrace.functions.splits import poisson_copies
from millrace.operators import classify, metrics, people
from millrace.operators.components import connected_components
from millrace.plans import stream_jobs, text_jobs
from millrace.sources import records
from millrace.streaming.sinks import run_on_interval
from tests.conftest import tables


@pytest.mark.parametrize("mean", [0.01, 0.1, 0.5, 2.0])
def test_sample_copies_follow_the_mean(spark, mean):
    got = spark.range(40_000).select(poisson_copies("id", mean, 3).alias("n")).agg({"n": "avg"}).first()[0]
    assert abs(got - mean) < 5 * (mean / 40_000) ** 0.5


def test_libsvm_quarantines_bad_values(spark):
    # Corrupted on purpose: a value that is no number and an index beyond 32 bits.
    lines = spark.createDataFrame([(1, "1 3:abc"), (2, "1 99999999999:1"), (3, "0 2:1.5")], "sample_id int, line string")
    loaded = records.load_libsvm(lines)
    assert {r.sample_id for r in loaded.rejected.collect()} == {1, 2}
    assert [(r.sample_id, r.features) for r in loaded.rows.collect()] == [(3, [0.0, 1.5])]


def test_json_trailing_text_and_repeated_names(spark):
    # Made up for the test.
    docs = ['{"name":"a"}] [{"b":2}', '{"a":1}} {"b":2}', '{"a":1},"b":{"c":2}', '{"name":"a","age":17,"age":18}', ' {"name":"b"} ']
    loaded = records.load_person_json(spark.createDataFrame(list(enumerate(docs)), "rec_id int, doc string"))
    assert sorted((r.rec_id, r.name, r.age) for r in loaded.rows.collect()) == [(3, "a", 18), (4, "b", None)]


def test_largest_ages_expand(spark):
    top = spark.createDataFrame([(1, 2**31 - 1)], "rec_id int, age int")
    assert people.expand_ages(top).limit(1).count() == 1


def test_written_words_keep_carriage_returns(spark, scratch_dir):
    spark.createDataFrame([(1, "f", 1, "a\rb a\rb c")], "line_id long, file_name string, line_no int, value string").write.parquet(
        f"{scratch_dir}/doc_lines.parquet")
    got = text_jobs.word_count_text_output(spark, scratch_dir)
    assert sorted(r.line for r in got.collect()) == ["(a\rb,2)", "(c,1)"]


def test_naive_bayes_with_many_labels(spark):
    points = spark.range(12_000).selectExpr("double(id) as label", "array(double(id % 7), double(id % 11), 1D) as features")
    assert classify.NaiveBayesFit(points).parameters(spark).count() == 36_000


def test_curve_areas_do_not_depend_on_shuffle_reuse(spark):
    rows = spark.range(60_000).selectExpr("1 as g", "hash(id) / 7e9 as score", "int(hash(id, 1) % 3 = 0) as label")
    scores, labels = rows.select("score", "label").toPandas().to_numpy().T
    order = np.argsort(-scores)
    hits = labels[order] == 1
    exact = np.cumsum(hits)[~hits].sum() / (hits.sum() * (~hits).sum())
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = metrics.binary_curve_areas(rows, ["g"]).first().auc_roc
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert abs(got - exact) < 1e-9


@pytest.mark.parametrize("job,table", [
    (stream_jobs.batch_word_count, "messages"), (stream_jobs.topic_word_count, "messages"), (stream_jobs.batch_event_count, "messages"),
    (stream_jobs.batch_histogram, "messages"), (stream_jobs.running_word_count, "messages"), (stream_jobs.message_ingest, "messages"),
    (stream_jobs.running_traffic_summary, "weblog"), (stream_jobs.weblog_ingest, "weblog"), (stream_jobs.stream_preview, "messages"),
])
def test_streams_read_folders_of_part_files(spark, scratch_dir, job, table):
    source = tables("sf0.001")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    one, many = job(spark, source), job(spark, scratch_dir)
    if job is stream_jobs.stream_preview:
        assert one.count() == many.count()
    else:
        assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_stream_runs_on_an_interval_and_resumes(spark, scratch_dir):
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)
    for n in (1, 2):
        spark.range(10 * n).coalesce(1).write.parquet(f"{scratch_dir}/made{n}")
        part = next(f for f in os.listdir(f"{scratch_dir}/made{n}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch_dir}/made{n}/{part}", f"{folder}/{n}.parquet")
        stream = spark.readStream.schema("id long").parquet(folder)
        query = run_on_interval(stream.writeStream.format("parquet").option("path", out), f"{scratch_dir}/ck", "1 second")
        query.processAllAvailable()
        query.stop()
        assert spark.read.parquet(out).count() == (10, 30)[n - 1]


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7), (200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100, 200: 200}


def test_connected_components_of_random_graphs(spark):
    # On the first graph, a node has two targets at a time when no target has one of its own.
    rng, graphs = random.Random(4), [[(7, 5), (9, 7), (3, 5), (2, 9)]]
    graphs += [[(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randrange(1, n + 2))] for n in (5, 7, 9, 12) for _ in range(150)]
    for part in (graphs[:1], graphs):
        edges = [(100 * i + a, 100 * i + b) for i, graph in enumerate(part) for a, b in graph]
        expected = {node: node for edge in edges for node in edge}
        for _ in range(12):
            for a, b in edges:
                expected[a] = expected[b] = min(expected[a], expected[b])
        rows = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
        assert sorted((r.node, r.component) for r in rows) == sorted(expected.items())
