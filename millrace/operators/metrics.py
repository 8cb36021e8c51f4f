"""Model evaluation measures computed as distributed aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.session import checkpoint_root


def mse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``mse, n`` over scored rows."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.avg(err * err).alias("mse"), F.count("*").alias("n"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``accuracy, n``: share of rows whose prediction equals the label."""
    return scored.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"), F.count("*").alias("n")
    )


def descending_running_sums(counts: DataFrame, groups: Sequence[str], order: str, values: Sequence[str],
                            partitions: int | None = None) -> DataFrame:
    """For each row, the sums of ``values`` over rows of its group whose ``order``
    is greater or equal (running totals from the top), without one task per group.

    Rows are range-partitioned on (group, order descending), so a large group is
    spread over consecutive partitions. Running sums are taken inside each
    partition, and each partition adds the totals of the earlier partitions of
    its group: a table of at most partitions x groups rows. The partitioned rows
    are checkpointed, since its bounds come from a sample and would differ if both
    uses drew their own. Adds ``_cum_<value>`` and ``_total_<value>`` columns.
    """
    checkpoint_root(counts.sparkSession)
    g = list(groups)
    n = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n, *g, F.desc(order)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid", *g).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.select("*", *[F.sum(v).over(local).alias(f"_loc_{v}") for v in values])
    per_part = ranged.groupBy("_pid", *g).agg(*[F.sum(v).alias(f"_part_{v}") for v in values])
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = per_part.select(
        "_pid", *g,
        *[F.coalesce(F.sum(f"_part_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_part_{v}").over(whole).alias(f"_total_{v}") for v in values],
    )
    joined = with_local.join(offsets, ["_pid", *g])
    return joined.select(
        *[c for c in counts.columns],
        *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"_cum_{v}") for v in values],
        *[F.col(f"_total_{v}") for v in values],
    )


def binary_curve_areas(scored: DataFrame, groups: Sequence[str], score: str = "score",
                       label: str = "label") -> DataFrame:
    """``*groups, auc_roc, auc_pr`` for every group of scored rows.

    Positives are rows with label 1. Rows are first reduced to one row per
    (group, distinct score) with positive and negative counts (a partial
    aggregation); cumulative counts in descending score order then come from
    ``descending_running_sums``, which never puts a whole group in one task.
    Each distinct score contributes one curve segment whose start is its own
    cumulative count minus its own counts, so no row needs its neighbour:

    * ROC: trapezoid from (fp_prev/N, tp_prev/P) to (fp/N, tp/P); tied scores
      give a diagonal step, i.e. count half.
    * PR: trapezoid from (recall_prev, precision_prev) to (recall, precision),
      starting at (0, precision at the highest score).
    """
    g = list(groups)
    counts = scored.groupBy(*g, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    cum = descending_running_sums(counts, g, "_s", ["_pos", "_neg"])
    tp, fp = F.col("_cum__pos").cast("double"), F.col("_cum__neg").cast("double")
    P, N = F.col("_total__pos").cast("double"), F.col("_total__neg").cast("double")
    tp0 = tp - F.col("_pos")
    fp0 = fp - F.col("_neg")
    roc = F.try_divide(F.col("_neg") * (tp + tp0) / 2.0, P * N)
    precision = F.try_divide(tp, tp + fp)
    precision0 = F.when(tp0 + fp0 == 0, precision).otherwise(F.try_divide(tp0, tp0 + fp0))
    pr = F.try_divide(F.col("_pos").cast("double"), P) * (precision + precision0) / 2.0
    return cum.groupBy(*g).agg(F.sum(roc).alias("auc_roc"), F.sum(pr).alias("auc_pr"))
