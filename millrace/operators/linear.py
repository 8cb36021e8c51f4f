"""Linear models: least squares with optional L2/L1 penalties, and logistic
regression by explicit full-batch gradient steps.

Least squares uses Spark ML's normal-equation solver: one distributed pass builds
the feature Gram matrix, which is then solved exactly on the driver (model-sized).
The gradient loop runs one aggregation job per iteration over cached points; only
the weight vector travels between driver and executors. The loop input is
checkpointed (cutting the parse lineage) and cached, and each round's query is
SQL text with the weights as one array literal, which generated code holds by
reference, so rounds reuse the compiled stage instead of compiling new code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.vectors import as_vector, sql_array_dot


def fit_least_squares(points: DataFrame, reg: float = 0.0, penalty: str = "none") -> list[float]:
    """Weights (no intercept, features as given) minimising
    ``(1/2n) * sum (label - w.x)^2 + reg * P(w)`` with P = 0, ``|w|^2 / 2`` (``l2``)
    or ``|w|_1`` (``l1``).

    Spark applies the penalty to a label scaled by its population standard
    deviation; the L2 parameter is scaled back here so the objective is the one
    above (the L1 term is invariant to that scaling).
    """
    data = as_vector(points)
    if penalty == "none" or reg == 0.0:
        reg_param, alpha = 0.0, 0.0
    elif penalty == "l2":
        label_std = data.agg(F.stddev_pop("label")).first()[0] or 0.0
        reg_param, alpha = reg * label_std, 0.0
    elif penalty == "l1":
        reg_param, alpha = reg, 1.0
    else:
        raise ValueError(f"unknown penalty {penalty!r}")
    model = LinearRegression(
        featuresCol="features_vec", labelCol="label", fitIntercept=False, standardization=False,
        solver="normal", regParam=reg_param, elasticNetParam=alpha, maxIter=1000, tol=1e-12,
    ).fit(data)
    return [float(w) for w in model.coefficients.toArray()]



def logistic_gradient_descent(points: DataFrame, iterations: int, step: float = 1.0,
                              init: Sequence[float] | None = None, width: int | None = None) -> list[float]:
    """Full-batch logistic descent on ``y`` in {-1, +1}: ``w <- w - step * G`` with
    ``G = sum (1 / (1 + exp(-y w.x)) - 1) * y * x``; summed, no intercept or penalty.

    ``points`` has ``y double`` and ``x array<double>`` of ``width`` values.
    """
    d = width if width is not None else len(init or [])
    w = [0.0] * d if init is None else [float(v) for v in init]
    data = points.select("y", "x").checkpoint().cache()
    try:
        for _ in range(iterations):
            coef = f"(1.0 / (1.0 + exp(-(y * {sql_array_dot('x', w)}))) - 1.0) * y AS _c"
            row = data.selectExpr(coef, "x").selectExpr(*[f"sum(_c * x[{i}])" for i in range(d)]).first()
            w = [wi - step * float(row[i] or 0.0) for i, wi in enumerate(w)]
    finally:
        data.unpersist()
    return w
