"""Support vector machines: sparse loading, proven minima, far-apart feature numbers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import svm
from millrace.plans import model_jobs
from millrace.sources import records
from tests.conftest import tables

SCHEMA = "label double, indices array<int>, values array<double>"


def objective(rows, weights, reg, penalty):
    loss = np.mean([max(0.0, 1 - (1 if y > 0 else -1) * sum(v * weights.get(i, 0.0) for i, v in zip(at, values))) for y, at, values in rows])
    sizes = np.array(list(weights.values()))
    return loss + reg * ((sizes**2).sum() if penalty == "l2" else np.abs(sizes).sum())


def test_sparse_lines(spark):
    lines = ["1 3:0.5 2147483647:2", "0", "-1 1:1 1:2", "# note", "", None, "1 0:1", "1 2147483648:1", "2 5:0 4:1e2 "]
    loaded = records.load_sparse_libsvm(spark.createDataFrame(list(enumerate(lines)), "sample_id int, line string"))
    assert {r.sample_id: (r.label, r.indices, r["values"]) for r in loaded.rows.collect()} == {
        0: (1.0, [3, 2147483647], [0.5, 2.0]), 1: (0.0, [], []), 8: (2.0, [5, 4], [0.0, 100.0])}
    assert sorted(r.sample_id for r in loaded.rejected.collect()) == [2, 6, 7]


@pytest.mark.parametrize("penalty, reg", [("l2", 0.005), ("l1", 0.05)])
def test_minimum_is_proven(spark, penalty, reg):
    # Made-up samples over a million feature numbers, of which the odd ones among the first say the label.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        at = sorted(rng.sample(range(1, 12), 4)) + [rng.randrange(1000, 1_000_000)]
        values = [rng.gauss(0, 1) for _ in at]
        rows.append((float(sum(v * (-1) ** a for a, v in zip(at[:4], values)) + rng.gauss(0, 0.5) > 0), at, values))
    rows += [(1.0, [], []), (0.0, [3], [0.0]), rows[0], rows[0]]
    model = svm.fit_svm(spark.createDataFrame(rows, SCHEMA).repartition(5), reg, penalty)
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    assert set(weights) == {i for _, at, values in rows for i, v in zip(at, values) if v}
    assert np.isclose(objective(rows, weights, reg, penalty), model.objective) and model.bound <= model.objective <= 1.001 * model.bound
    # No change of one weight, and no other scale, gets below the bound.
    for i in random.Random(1).sample(sorted(weights), 25):
        for step in (-0.1, 0.1):
            assert objective(rows, weights | {i: weights[i] + step}, reg, penalty) >= model.bound
    far = {i: 2 * i + 1 for i in weights}
    moved = [(y, [far.get(i, 2 * i + 1) for i in at], values) for y, at, values in rows]
    again = svm.fit_svm(spark.createDataFrame(moved, SCHEMA).repartition(5), reg, penalty)
    assert again.features.tolist() == [far[i] for i in model.features.tolist()] and np.isclose(again.objective, model.objective, rtol=1e-3)


def test_without_values(spark):
    empty = spark.createDataFrame([(1.0, [], [])], SCHEMA)
    assert svm.fit_svm(empty, 0.1).objective == 1.0 and svm.fit_svm(empty.limit(0), 0.1, "l1").objective == 0.0
    samples = spark.createDataFrame([(1.0, [1], [1.0]), (0.0, [1], [0.5])], SCHEMA)
    with pytest.raises(svm.SvmNotSolved):
        svm.fit_svm(samples, 0.005, max_passes=1)


def test_sparse_training_matches_the_samples(spark):
    got = {r["index"]: r.weight for r in model_jobs.sparse_svm_train(spark, tables("sf0.01")).collect()}
    loaded = model_jobs.load_libsvm(spark, tables("sf0.01"))
    used = loaded.select(F.posexplode("features")).where("col != 0").select("pos").distinct().collect()
    assert set(got) == {r.pos + 1 for r in used}
    right = sum((sum(v * got.get(i + 1, 0.0) for i, v in enumerate(r.features)) > 0) == (r.label > 0) for r in loaded.collect())
    assert right >= 0.9 * loaded.count()
