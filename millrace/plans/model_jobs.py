"""Loading, training, scoring and evaluation jobs over the sample tables:
``svm_lines`` (LIBSVM), ``class_lines`` (3 features), ``reg_lines`` (8 features)
and ``rating_lines`` (user, item, rating)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.splits import part_index
from millrace.operators import classify, cluster, linear, metrics, recommend, svm
from millrace.operators.vectors import dot, sum_by_position, weights_table
from millrace.session import run_folder
from millrace.sources import records
from millrace.sources.tables import read_table

SEED = 11
CLASS_WIDTH = 3
REG_WIDTH = 8


# ---- loaders -------------------------------------------------------------------

def _svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.load_libsvm(read_table(spark, tables_dir, "svm_lines")).rows


def _class_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.load_class_points(read_table(spark, tables_dir, "class_lines")).rows


def _reg_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.load_reg_points(read_table(spark, tables_dir, "reg_lines")).rows


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.load_ratings(read_table(spark, tables_dir, "rating_lines")).rows


def _persisted(loaded: records.Loaded, spark: SparkSession, job: str) -> DataFrame:
    return loaded.persist(f"{run_folder(spark, job)}/loaded").rows


def load_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_id, label, features`` (dense); unparsable lines are quarantined."""
    return _persisted(records.load_libsvm(read_table(spark, tables_dir, "svm_lines")), spark, "load_libsvm")


def load_class_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``point_id, label, features`` (3 values); malformed lines are quarantined."""
    return _persisted(records.load_class_points(read_table(spark, tables_dir, "class_lines")), spark, "load_class_points")


def load_cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``point_id, features`` of the class points, labels dropped."""
    return _persisted(records.load_cluster_points(read_table(spark, tables_dir, "class_lines")), spark, "load_cluster_points")


def load_reg_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``point_id, label, features`` (8 values); malformed lines are quarantined."""
    return _persisted(records.load_reg_points(read_table(spark, tables_dir, "reg_lines")), spark, "load_reg_points")


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, user, item, rating``; unparsable lines are quarantined."""
    return _persisted(records.load_ratings(read_table(spark, tables_dir, "rating_lines")), spark, "load_ratings")


# ---- splits --------------------------------------------------------------------

def _with_part(df: DataFrame, key: str, weights=(0.6, 0.4)) -> DataFrame:
    return df.withColumn("part", part_index(key, weights, SEED))


def split_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_id, part`` (0 training, 1 test) for a 60/40 split with seed 11."""
    return _with_part(_svm(spark, tables_dir), "sample_id").select("sample_id", "part")


# ---- classifiers ---------------------------------------------------------------

def logistic_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, weight`` of a logistic regression on all samples (no intercept)."""
    return classify.coefficient_table(spark, classify.fit_logistic(_svm(spark, tables_dir), max_iter=100))


def svm_train(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """``pos, weight`` of an L2-penalised linear SVM on all samples (no intercept)."""
    return classify.coefficient_table(spark, classify.fit_linear_svm(_svm(spark, tables_dir), reg=reg, max_iter=100))


def svm_l1_train(spark: SparkSession, tables_dir: str, reg: float = 0.1, iterations: int = 200) -> DataFrame:
    """``pos, weight`` of a linear SVM with an L1 penalty."""
    points = _svm(spark, tables_dir)
    width = points.select(F.max(F.size("features"))).first()[0] or 0
    model = svm.fit_svm(svm.dense_samples(points), reg, penalty="l1", max_passes=iterations)
    weights = dict(zip((model.features - 1).tolist(), model.weights.tolist()))
    return weights_table(spark, [weights.get(i, 0.0) for i in range(width)])


def sparse_svm_train(spark: SparkSession, tables_dir: str, reg: float = 0.005) -> DataFrame:
    """``index, weight`` of a linear SVM with an L2 penalty, trained on sparse samples whose
    feature numbers may run into the millions; unparsable lines are quarantined."""
    samples = _persisted(records.load_sparse_libsvm(read_table(spark, tables_dir, "svm_lines")), spark, "sparse_svm_train")
    model = svm.fit_svm(samples, reg)
    return spark.createDataFrame(pd.DataFrame({"index": model.features.astype("int32"), "weight": model.weights}), "index int, weight double")


def logistic_gd(spark: SparkSession, tables_dir: str, iterations: int = 5, step: float = 1.0,
                width: int = 10) -> DataFrame:
    """``pos, weight`` after full-batch logistic steps on labels -1/+1 and the first ten features."""
    pts = _svm(spark, tables_dir).select(
        (F.col("label") * 2.0 - 1.0).alias("y"),
        F.concat(
            F.slice("features", 1, width),
            F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size("features"), F.lit(0))),
        ).alias("x"),
    )
    return weights_table(spark, linear.logistic_gradient_descent(pts, iterations, step, width=width))


def score_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_id, label, probability, prediction`` of every sample under the
    logistic model trained on the 60% part."""
    samples = _with_part(_svm(spark, tables_dir), "sample_id").cache()
    model = classify.fit_logistic(samples.where("part = 0"), max_iter=100)
    return classify.score_probability(model, samples, ("sample_id", "label"))


def svm_vs_logistic(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """``model, auc_roc, auc_pr, n_test`` of an SVM (hard 0/1 scores) and a logistic
    model (probabilities) trained on the 60% part and scored on the 40% part."""
    samples = _with_part(_svm(spark, tables_dir), "sample_id").cache()
    train, test = samples.where("part = 0"), samples.where("part = 1")
    svm = classify.fit_linear_svm(train, reg=reg, max_iter=100)
    lr = classify.fit_logistic(train, max_iter=100)
    scored = classify.svm_hard_scores(svm, test, ("label",)).withColumn("model", F.lit("svm")).unionByName(
        classify.score_probability(lr, test, ("label",)).select("label", F.col("probability").alias("score"))
        .withColumn("model", F.lit("logistic"))
    )
    areas = metrics.binary_curve_areas(scored, ["model"])
    counts = scored.groupBy("model").agg(F.count("*").alias("n_test"))
    return areas.join(counts, "model").select("model", "auc_roc", "auc_pr", "n_test")


def auc_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, auc_roc, auc_pr`` with each single feature used as the score."""
    samples = _svm(spark, tables_dir)
    long = samples.select("label", F.posexplode("features").alias("_pos", "score")).select(
        (F.col("_pos") + 1).cast("int").alias("feature"), "score", "label"
    )
    return metrics.binary_curve_areas(long, ["feature"])


def naive_bayes_train(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """``label, prior, feature, likelihood`` of a multinomial naive Bayes fit."""
    return classify.NaiveBayesFit(_class_points(spark, tables_dir), smoothing).parameters(spark)


def naive_bayes_eval(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """``accuracy, n_test`` of naive Bayes fitted on a 60% split (seed 11)."""
    points = _with_part(_class_points(spark, tables_dir), "point_id").cache()
    fit = classify.NaiveBayesFit(points.where("part = 0"), smoothing)
    predicted = fit.predict(points.where("part = 1"), ("label",))
    return metrics.accuracy(predicted, prediction="predicted").select(
        "accuracy", F.col("n").alias("n_test")
    )


def decision_tree_train(spark: SparkSession, tables_dir: str, max_depth: int = 5) -> DataFrame:
    """``depth, leaves, accuracy`` of a Gini tree trained on all class points."""
    points = _class_points(spark, tables_dir).cache()
    model = classify.fit_decision_tree(points, max_depth)
    acc = metrics.accuracy(model.transform(classify.as_vector(points))).first()["accuracy"]
    return spark.createDataFrame([(int(model.depth), classify.tree_leaves(model), float(acc or 0.0))],
                                 "depth int, leaves int, accuracy double")


def vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, total``: element-wise sum of the regression feature vectors (positions
    0..7), plus ``pos = -1`` holding the sum of the labels."""
    points = _reg_points(spark, tables_dir)
    with_label = points.select(F.concat(F.array("label"), F.col("features")).alias("_v"))
    return sum_by_position(with_label, "_v").select((F.col("pos") - 1).cast("int").alias("pos"), "total")


# ---- regression ----------------------------------------------------------------

def linear_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, weight`` of ordinary least squares without intercept."""
    return weights_table(spark, linear.fit_least_squares(_reg_points(spark, tables_dir)))


def ridge_train(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """``pos, weight`` of ridge regression without intercept."""
    return weights_table(spark, linear.fit_least_squares(_reg_points(spark, tables_dir), reg, "l2"))


def lasso_train(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """``pos, weight`` of lasso regression without intercept."""
    return weights_table(spark, linear.fit_least_squares(_reg_points(spark, tables_dir), reg, "l1"))


def regression_compare(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """``model, train_mse, n`` of linear, ridge and lasso fits on the same points."""
    points = _reg_points(spark, tables_dir).cache()
    fits = {
        "linear": linear.fit_least_squares(points),
        "ridge": linear.fit_least_squares(points, reg, "l2"),
        "lasso": linear.fit_least_squares(points, reg, "l1"),
    }
    errs = {name: F.pow(F.col("label") - dot(F.col("features"), w), 2) for name, w in fits.items()}
    row = points.agg(F.count("*").alias("n"), *[F.avg(e).alias(name) for name, e in errs.items()]).first()
    points.unpersist()
    return spark.createDataFrame([(name, row[name], row["n"]) for name in fits], "model string, train_mse double, n bigint")


# ---- clustering ----------------------------------------------------------------

def kmeans_train(spark: SparkSession, tables_dir: str, k: int = 3, iterations: int = 20, runs: int = 10) -> DataFrame:
    """``cluster, center, size, cost`` of the best of ``runs`` k-means fits."""
    points = _class_points(spark, tables_dir).select("features").checkpoint()
    centres, _ = cluster.kmeans_best_of(points, k, iterations, runs)
    return cluster.kmeans_report(spark, points, centres)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``point_id, cluster, distance`` to the nearest per-label mean centre."""
    points = _class_points(spark, tables_dir)
    centres = cluster.label_centroids(points, CLASS_WIDTH).checkpoint()
    return cluster.nearest_in_table(points, centres, ("point_id",)).select(
        "point_id", F.col("cluster").cast("int").alias("cluster"), F.sqrt("sq_distance").alias("distance")
    )


def clustering_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``wssse, n, k`` with the per-label mean centres."""
    points = _class_points(spark, tables_dir)
    return cluster.clustering_cost(points, cluster.label_centroids(points, CLASS_WIDTH).checkpoint())


# ---- recommendation ------------------------------------------------------------

def als_fit_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mse, n`` of ALS (rank 10, 20 iterations, reg 0.01) on its own training ratings."""
    ratings = _ratings(spark, tables_dir).cache()
    model = recommend.fit_als(ratings, seed=SEED)
    return metrics.mse(recommend.predict_in_place(model, ratings), "rating")


def als_train_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``kind, id, factors``; user and item factors are also written as text folders."""
    ratings = _ratings(spark, tables_dir)
    model = recommend.fit_als(ratings, seed=SEED)
    folder = run_folder(spark, "als_train_export")
    recommend.export_factors(model, f"{folder}/userFeatures", f"{folder}/productFeatures")
    return recommend.factor_rows(model)


def recommender_split_eval(spark: SparkSession, tables_dir: str,
                           fractions: tuple[float, ...] = (0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Per train fraction: ALS train and test MSE, row counts and unseen test rows."""
    return recommend.split_evaluation(spark, _ratings(spark, tables_dir), fractions, seed=SEED)


def user_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user, items, n``: every user's rated items, ascending, repeats kept."""
    return recommend.user_item_lists(_ratings(spark, tables_dir))


def _current_ratings(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    feeds = records.load_rating_feeds(read_table(spark, tables_dir, "rating_lines"))
    return recommend.current_ratings(_persisted(feeds, spark, job))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user, item, rating, rated_at, versions``: the rating matrix as it stands, from the
    tab- and comma-separated feeds; unparsable lines are quarantined."""
    return _current_ratings(spark, tables_dir, "current_ratings")


def recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user, place, item, score`` and both factors: every user's ten best unrated items."""
    ratings = _current_ratings(spark, tables_dir, "recommend_items").checkpoint()
    path = f"{run_folder(spark, 'recommend_items')}/factors"
    recommend.factor_rows(recommend.fit_als(ratings, seed=SEED)).write.parquet(path)
    users, items = (spark.read.parquet(path).where(F.col("kind") == kind) for kind in ("user", "item"))
    return recommend.recommend_unrated(ratings, users, items)


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item, place, similar_item, similarity, common_users``: the ten items most alike."""
    return recommend.similar_items(_current_ratings(spark, tables_dir, "similar_items").checkpoint())
