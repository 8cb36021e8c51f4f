"""Classifiers trained with Spark ML: logistic regression, linear SVM and
decision trees, and naive Bayes by one aggregation, plus the tables reported from them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.vectors import as_vector, to_array, weights_table


def fit_logistic(points: DataFrame, max_iter: int = 100, reg: float = 0.0):
    """Binary logistic regression on 0/1 labels, no intercept."""
    return LogisticRegression(
        featuresCol="features_vec", labelCol="label", fitIntercept=False, maxIter=max_iter,
        regParam=reg, standardization=False, family="binomial",
    ).fit(as_vector(points))


def fit_linear_svm(points: DataFrame, reg: float = 0.01, max_iter: int = 100):
    """Hinge-loss linear SVM with an L2 penalty on the raw weights, no intercept."""
    return LinearSVC(
        featuresCol="features_vec", labelCol="label", fitIntercept=False, maxIter=max_iter,
        regParam=reg, standardization=False,
    ).fit(as_vector(points))


def coefficient_table(spark: SparkSession, model) -> DataFrame:
    """``pos, weight`` of a linear model's coefficients."""
    return weights_table(spark, model.coefficients.toArray().tolist())


def score_probability(model, points: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, probability`` of class 1 and ``prediction`` (1.0 when probability >= 0.5)."""
    scored = model.transform(as_vector(points)).select(*keep, F.get(to_array("probability"), 1).alias("probability"))
    return scored.withColumn("prediction", F.when(F.col("probability") >= 0.5, 1.0).otherwise(0.0))


def svm_hard_scores(model, points: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, score``: the SVM's 0/1 prediction used as the score."""
    return model.transform(as_vector(points)).select(*keep, F.col("prediction").alias("score"))


class NaiveBayesFit:
    """A multinomial naive Bayes model over any number of original label values.

    ``table`` has one row per label with its logarithmic prior and likelihoods,
    all from one aggregation by label.
    """

    def __init__(self, points: DataFrame, smoothing: float = 1.0):
        self.smoothing = smoothing
        sums = points.select("label", F.posexplode("features").alias("feature", "x")).groupBy("label", "feature").agg(
            F.sum("x").alias("x"), F.count("*").alias("n"))
        by_label = sums.groupBy("label").agg(
            F.max("n").alias("n"), F.sum("x").alias("total"),
            F.transform(F.array_sort(F.collect_list(F.struct("feature", "x"))), lambda s: s["x"]).alias("sums"))
        whole = by_label.agg(F.sum("n").alias("rows"), F.count("*").alias("labels"))
        likelihood = F.transform("sums", lambda x: F.log((x + smoothing) / (F.col("total") + smoothing * F.size("sums"))))
        self.table = by_label.join(F.broadcast(whole)).select(
            "label", F.log((F.col("n") + smoothing) / (F.col("rows") + smoothing * F.col("labels"))).alias("prior"),
            likelihood.alias("likelihoods"))

    def parameters(self, spark: SparkSession) -> DataFrame:
        """``label, prior, feature, likelihood`` as probabilities."""
        flat = self.table.select("label", F.exp("prior").alias("prior"), F.posexplode("likelihoods").alias("feature", "_log"))
        return flat.select("label", "prior", "feature", F.exp("_log").alias("likelihood"))

    def predict(self, points: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``*keep, predicted`` (an original label value; ties go to the smallest).
        The model goes to every task as one matrix."""
        model = self.table.orderBy("label").toPandas()
        labels, priors = model["label"].to_numpy(), model["prior"].to_numpy()
        likelihoods = np.stack(model["likelihoods"].to_numpy())

        @F.pandas_udf("double")
        def predicted(features: pd.Series) -> pd.Series:
            return pd.Series(labels[(np.stack(features.to_numpy()) @ likelihoods.T + priors).argmax(1)])

        return points.select(*keep, predicted("features").alias("predicted"))


def fit_decision_tree(points: DataFrame, max_depth: int = 5):
    """Gini classification tree of depth at most ``max_depth``."""
    return DecisionTreeClassifier(
        featuresCol="features_vec", labelCol="label", impurity="gini", maxDepth=max_depth
    ).fit(as_vector(points))


def tree_leaves(model) -> int:
    """Leaves of a binary tree: every inner node has two children."""
    return (model.numNodes + 1) // 2
