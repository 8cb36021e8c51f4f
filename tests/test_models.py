"""Model jobs checked against the laws their results must satisfy, and against
brute-force numpy solutions where the answer is exact."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators import cluster
from millrace.plans import model_jobs
from millrace.sources import records
from millrace.sources.tables import read_table
from tests.conftest import tables

SF = "sf0.01"


@pytest.fixture(scope="module")
def svm(spark):
    rows = records.load_libsvm(read_table(spark, tables(SF), "svm_lines")).rows.collect()
    return np.array([r["label"] for r in rows]), np.array([r["features"] for r in rows]), [r["sample_id"] for r in rows]


@pytest.fixture(scope="module")
def reg(spark):
    rows = records.load_reg_points(read_table(spark, tables(SF), "reg_lines")).rows.collect()
    return np.array([r["label"] for r in rows]), np.array([r["features"] for r in rows])


def weights(df, n):
    got = dict((r["pos"], r["weight"]) for r in df.collect())
    assert sorted(got) == list(range(n))
    return np.array([got[i] for i in range(n)])


def accuracy(w, y, x):
    return float(np.mean((x @ w > 0).astype(float) == y))


def test_logistic_train_separates(spark, svm):
    y, x, _ = svm
    assert accuracy(weights(model_jobs.logistic_train(spark, tables(SF)), x.shape[1]), y, x) >= 0.9


def test_svm_train_separates(spark, svm):
    y, x, _ = svm
    assert accuracy(weights(model_jobs.svm_train(spark, tables(SF)), x.shape[1]), y, x) >= 0.9


def test_svm_l1_reaches_the_minimum(spark, svm):
    y, x, _ = svm
    ys = 2 * y - 1

    def objective(w):
        return np.mean(np.maximum(0, 1 - ys * (x @ w))) + 0.1 * np.abs(w).sum()

    # Brute force: many proximal subgradient steps in numpy.
    best, w = float("inf"), np.zeros(x.shape[1])
    for t in range(1, 5001):
        g = -(ys[:, None] * x * ((ys * (x @ w)) < 1)[:, None]).mean(0)
        eta = 0.5 / math.sqrt(t)
        v = w - eta * g
        w = np.sign(v) * np.maximum(np.abs(v) - eta * 0.1, 0)
        best = min(best, objective(w))
    got = weights(model_jobs.svm_l1_train(spark, tables(SF)), x.shape[1])
    assert objective(got) <= 1.0
    assert objective(got) <= 1.001 * best
    # Sign agreement of the minimiser itself is about 0.84 on these samples.
    assert abs(accuracy(got, y, x) - 0.845) < 0.01


def test_logistic_gd_matches_numpy(spark, svm):
    y, x, _ = svm
    ys, xs = 2 * y - 1, x[:, :10]
    w = np.zeros(10)
    for _ in range(5):
        margin = ys * (xs @ w)
        w = w - ((1 / (1 + np.exp(-margin)) - 1) * ys) @ xs
    got = weights(model_jobs.logistic_gd(spark, tables(SF)), 10)
    assert np.allclose(got, w, rtol=1e-9, atol=1e-9)


def _least_squares(y, x, reg=0.0, penalty="none"):
    n = len(y)
    g, b = x.T @ x / n, x.T @ y / n
    if penalty == "l2":
        return np.linalg.solve(g + reg * np.eye(len(b)), b)
    w = np.linalg.solve(g, b)
    if penalty == "l1":
        for _ in range(20000):
            for j in range(len(w)):
                r = b[j] - g[j] @ w + g[j, j] * w[j]
                w[j] = math.copysign(max(abs(r) - reg, 0.0), r) / g[j, j]
    return w


@pytest.mark.parametrize("job,penalty", [("linear_train", "none"), ("ridge_train", "l2"), ("lasso_train", "l1")])
def test_least_squares_match_brute_force(spark, reg, job, penalty):
    y, x = reg
    expected = _least_squares(y, x, 0.01, penalty)
    got = weights(getattr(model_jobs, job)(spark, tables(SF)), x.shape[1])
    assert np.allclose(got, expected, rtol=1e-3, atol=1e-4)


def test_regression_compare_orders_models(spark):
    got = {r["model"]: (r["train_mse"], r["n"]) for r in model_jobs.regression_compare(spark, tables(SF)).collect()}
    assert got["linear"][0] <= got["ridge"][0] and got["linear"][0] <= got["lasso"][0]
    assert len({n for _, n in got.values()}) == 1


def test_split_is_disjoint_complete_and_stable(spark, svm):
    parts = {r["sample_id"]: r["part"] for r in model_jobs.split_samples(spark, tables(SF)).collect()}
    assert set(parts) == set(svm[2])
    share = sum(1 for p in parts.values() if p == 0) / len(parts)
    assert abs(share - 0.6) <= 4 * math.sqrt(0.24 / len(parts))
    again = {r["sample_id"]: r["part"] for r in model_jobs.split_samples(spark, tables(SF)).repartition(3).collect()}
    assert again == parts


def test_score_classifier_law(spark):
    rows = model_jobs.score_classifier(spark, tables(SF)).collect()
    assert all(r["prediction"] == (1.0 if r["probability"] >= 0.5 else 0.0) for r in rows)
    assert np.mean([r["prediction"] == r["label"] for r in rows]) >= 0.9


def test_svm_vs_logistic_law(spark):
    got = {r["model"]: r for r in model_jobs.svm_vs_logistic(spark, tables(SF)).collect()}
    assert set(got) == {"svm", "logistic"}
    assert got["svm"]["n_test"] == got["logistic"]["n_test"]
    for r in got.values():
        assert 0 <= r["auc_roc"] <= 1 and 0 <= r["auc_pr"] <= 1
    assert got["logistic"]["auc_roc"] >= 0.9 and got["svm"]["auc_roc"] >= 0.85


def test_binary_areas_small_case(spark):
    # Made-up scores: score 1 with labels 1, 1, 0; score 0 with labels 1, 0, 0.
    from millrace.operators.metrics import binary_curve_areas
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)], "score double, label double")
    r = binary_curve_areas(df.withColumn("g", F.lit(1)), ["g"]).first()
    assert r["auc_roc"] == pytest.approx(2 / 3) and r["auc_pr"] == pytest.approx(23 / 36)


def test_naive_bayes_train_laws(spark):
    rows = model_jobs.naive_bayes_train(spark, tables(SF)).collect()
    priors = {r["label"]: r["prior"] for r in rows}
    assert sum(priors.values()) == pytest.approx(1.0)
    for lab in priors:
        assert sum(r["likelihood"] for r in rows if r["label"] == lab) == pytest.approx(1.0)


def test_naive_bayes_maps_labels_back(spark):
    # Made-up points with labels 0 and 5.
    from millrace.operators.classify import NaiveBayesFit
    pts = spark.createDataFrame([(0.0, [2.0, 0.0]), (0.0, [1.0, 1.0]), (5.0, [0.0, 3.0])], "label double, features array<double>")
    fit = NaiveBayesFit(pts)
    pri = {r["label"]: r["prior"] for r in fit.parameters(spark).collect()}
    assert pri == pytest.approx({0.0: 0.6, 5.0: 0.4})
    probe = spark.createDataFrame([(1, [0.0, 9.0])], "id int, features array<double>")
    assert fit.predict(probe, ("id",)).first()["predicted"] == 5.0


def test_naive_bayes_eval_law(spark):
    r = model_jobs.naive_bayes_eval(spark, tables(SF)).first()
    assert r["accuracy"] >= 0.9 and r["n_test"] > 0


def test_decision_tree_law(spark):
    r = model_jobs.decision_tree_train(spark, tables(SF)).first()
    assert r["depth"] <= 5 and r["leaves"] <= 32 and r["accuracy"] >= 0.95


def test_kmeans_laws(spark):
    rows = model_jobs.kmeans_train(spark, tables(SF)).collect()
    cost = model_jobs.clustering_cost(spark, tables(SF)).first()
    assert sum(r["size"] for r in rows) == cost["n"]
    assert rows[0]["cost"] <= 1.01 * cost["wssse"]
    centres = [r["center"] for r in sorted(rows, key=lambda r: r["cluster"])]
    assert centres == sorted(centres)
    from millrace.operators.cluster import label_centroids, listed
    means = [c for _, c in listed(label_centroids(records.load_class_points(read_table(spark, tables(SF), "class_lines")).rows, 3))]
    nearest = [min(range(len(means)), key=lambda j: np.linalg.norm(np.array(c) - np.array(means[j]))) for c in centres]
    assert len(set(nearest)) == len(centres)
    assert all(np.linalg.norm(np.array(c) - np.array(means[j])) <= 0.5 for c, j in zip(centres, nearest))


def test_als_fit_law(spark):
    r = model_jobs.als_fit_predict(spark, tables(SF)).first()
    loaded = records.load_ratings(read_table(spark, tables(SF), "rating_lines")).rows.count()
    assert r["n"] == loaded and r["mse"] <= 0.6


def test_recommender_split_laws(spark):
    loaded = records.load_ratings(read_table(spark, tables(SF), "rating_lines")).rows.count()
    rows = model_jobs.recommender_split_eval(spark, tables(SF), fractions=(0.6, 0.9)).collect()
    for r in rows:
        assert r["n_train"] + r["n_test"] + r["n_dropped"] == loaded
        assert r["train_mse"] <= 0.6


def test_als_export_covers_all_ids(spark):
    rows = model_jobs.als_train_export(spark, tables(SF)).collect()
    ratings = records.load_ratings(read_table(spark, tables(SF), "rating_lines")).rows
    users = {r[0] for r in ratings.select("user").distinct().collect()}
    items = {r[0] for r in ratings.select("item").distinct().collect()}
    assert {r["id"] for r in rows if r["kind"] == "user"} == users
    assert {r["id"] for r in rows if r["kind"] == "item"} == items
    assert all(len(r["factors"]) == 10 for r in rows)


def test_als_export_writes_factor_folders(spark):
    import glob
    import os
    import re

    from millrace.session import checkpoint_root

    rows = {(r["kind"], r["id"]): r["factors"] for r in model_jobs.als_train_export(spark, tables("sf0.001")).collect()}
    runs = sorted(glob.glob(os.path.join(checkpoint_root(spark), "millrace", "als_train_export", "*")), key=os.path.getmtime)
    for kind, folder in (("user", "userFeatures"), ("item", "productFeatures")):
        lines = [r["value"] for r in spark.read.text(os.path.join(runs[-1], folder)).collect()]
        assert len(lines) == sum(1 for k, _ in rows if k == kind)
        for line in lines:
            m = re.fullmatch(r"(-?\d+),\[(.*)\]", line)
            assert m is not None
            values = [float(v) for v in m.group(2).split(", ")]
            assert values == pytest.approx(rows[(kind, int(m.group(1)))])


def test_kmeans_finds_every_group_of_repeated_points(spark):
    spots = [[0.0, 0.0], [10.0, 0.0], [0.0, 10.0], [10.0, 10.0]]
    rows = [(spot,) for spot in spots for _ in range(12_000)] + [([500.0, 500.0],)] * 2
    centres, cost = cluster.kmeans_best_of(spark.createDataFrame(rows, "features array<double>"), 5)
    assert np.allclose(centres, sorted([*spots, [500.0, 500.0]])) and cost < 1e-6


def test_many_centres_in_cells(spark, monkeypatch):
    monkeypatch.setattr(cluster, "LEADERS", 12)
    monkeypatch.setattr(cluster, "POINT_BLOCK", 50)
    monkeypatch.setattr(cluster, "CENTRE_BLOCK", 9)
    rng = np.random.default_rng(3)
    centres = np.concatenate([rng.normal(0, 5, (150, 3)), np.ones((30, 3))]).round(1)
    points = np.concatenate([rng.normal(0, 5, (300, 3)), np.ones((200, 3)), centres[:20]]).round(1)
    table = spark.createDataFrame([(float(i), c.tolist()) for i, c in enumerate(centres)], "label double, features array<double>")
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id int, features array<double>")
    far = ((points[:, None] - centres[None]) ** 2).sum(2)
    got = {r.id: (r.cluster, r.sq_distance) for r in cluster.nearest_in_table(rows, table, ("id",)).collect()}
    assert got == {i: (float(d.argmin()), d.min()) for i, d in enumerate(far)}
    cost = cluster.clustering_cost(rows, table).first()
    assert (cost.n, cost.k) == (520, 180) and cost.wssse == pytest.approx(far.min(1).sum())


def test_a_hundred_thousand_centres(spark):
    position = lambda i, away: F.array((i % 316).cast("double") + away, F.floor(i / 316).cast("double"))
    centres = spark.range(316 * 317).select(F.col("id").alias("label"), position(F.col("id"), 0.0).alias("features"))
    points = spark.range(20_000).select((F.col("id") * 5).alias("id")).select("id", position(F.col("id"), 0.25).alias("features"))
    got = cluster.nearest_in_table(points, centres, ("id",))
    assert got.where("cluster = id and sq_distance = 0.0625").count() == 20_000
