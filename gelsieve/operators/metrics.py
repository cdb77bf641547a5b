"""Evaluation metrics for any number of models and folds in a single job.

MLlib's evaluators handle one model per job, bin the ROC curve and weight F1 across classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.functions.statistics import class_counts, f1_score, sums, variance
from gelsieve.operators.frames import explode_records, lookup_join
from gelsieve.operators.ordering import with_range_partition_id
from gelsieve.schema import GEL_THRESHOLD, predicted
from gelsieve.sources.scratch import staged


def score_counts(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Count the rows in each class per group and distinct ``score``, excluding null scores."""
    non_null = scored.filter(F.col(score_col).isNotNull())
    return non_null.groupBy(*group_cols, F.col(score_col).alias("score")).agg(
        *class_counts()
    )


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` per group from `score_counts`; null for single-class groups.

    AUC is the fraction of positive-negative pairs that are concordant (the positive scores higher),
    with ties counting half. Pairs are counted within range partitions and then across them, so no
    task has to process a whole group. Any additional columns are summed.
    """
    positives = F.col("n_positive").cast("double")
    negatives = F.col("n_negative")
    totals = with_range_partition_id(counts, [*group_cols, "score"]).withColumn(
        "wins", positives * negatives / 2
    )
    sum_cols = [
        name for name in totals.columns if name not in (*group_cols, "slice", "score")
    ]
    for keys, order_by in (([*group_cols, "slice"], "score"), (group_cols, "slice")):
        negatives_below = (
            F.sum(negatives).over(Window.partitionBy(*keys).orderBy(order_by))
            - negatives
        )
        merged = totals.withColumn("wins", F.col("wins") + positives * negatives_below)
        totals = merged.groupBy(*keys).agg(*sums(*sum_cols))
    return totals.withColumn("auc", F.try_divide("wins", positives * negatives)).drop(
        "wins"
    )


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` of a score against ``label``."""
    return auc_from_counts(score_counts(scored, group_cols, score_col), group_cols)


def approx_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], bin_width: float, tolerance: float
) -> DataFrame:
    """Approximate `roc_auc` within ``tolerance``, shuffling one row per bin instead of per score.

    Only pairs in the same bin can be miscounted, each by a half, which bounds a group's error.
    Groups whose error bound exceeds the tolerance are recomputed exactly.
    """
    score = F.col("score")
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    bins = (
        scored.filter(score.isNotNull())
        .groupBy(*group_cols, F.floor(score / bin_width).alias("bin"))
        .agg(*class_counts(), (F.min(score) < F.max(score)).alias("is_mixed"))
        .withColumn(
            "doubtful_wins", F.when(F.col("is_mixed"), n_pairs / 2).otherwise(0.0)
        )
        .drop("is_mixed")
    )
    estimates = staged(
        auc_from_counts(bins.withColumnRenamed("bin", "score"), group_cols), "auc-bins"
    )
    is_within_tolerance = F.col("doubtful_wins") <= tolerance * n_pairs
    accepted_estimates = estimates.filter(is_within_tolerance).drop("doubtful_wins")
    fallback_groups = estimates.filter(~is_within_tolerance).select(*group_cols)
    if fallback_groups.isEmpty():
        return accepted_estimates
    return accepted_estimates.unionByName(
        roc_auc(
            lookup_join(scored, fallback_groups, group_cols, "left_semi"), group_cols
        )
    )


def confusion_metrics() -> dict[str, Column]:
    """Build ``f1`` and ``accuracy`` expressions from the columns ``tp``, ``fp``, ``fn`` and ``tn``."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    return {
        "f1": f1_score(tp, fp, fn),
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
    }


def classification_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``auc``, ``f1`` and ``accuracy`` per group from the `score_counts` of probabilities."""
    predicted_positive = (F.col("score") > GEL_THRESHOLD).cast("long")
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    confusion_counts = {
        "tp": positives * predicted_positive,
        "fp": negatives * predicted_positive,
        "fn": positives * (1 - predicted_positive),
        "tn": negatives * (1 - predicted_positive),
    }
    totals = auc_from_counts(counts.withColumns(confusion_counts), group_cols)
    return totals.withColumns(confusion_metrics()).drop(*confusion_counts)


def error_metrics(mean_squared_error: Column, actual_variance: Column) -> list[Column]:
    """Return ``r2`` and ``rmse``. For a constant target, R2 is 1 for a perfect fit and 0 otherwise."""
    is_perfect = (mean_squared_error == 0).cast("double")
    r2 = F.coalesce(1 - F.try_divide(mean_squared_error, actual_variance), is_perfect)
    return [r2.alias("r2"), F.sqrt(mean_squared_error).alias("rmse")]


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute ``n_test``, ``r2`` and ``rmse`` per group and ``property`` from its ``pred_`` column."""
    unpivot = explode_records(
        {
            "property": F.lit(name),
            "actual": F.col(name),
            "estimate": F.col(predicted(name)),
        }
        for name in targets
    )
    error = F.col("actual") - F.col("estimate")
    return (
        predictions.select(*group_cols, unpivot)
        .groupBy(*group_cols, "property")
        .agg(
            F.count("*").alias("n_test"),
            *error_metrics(F.avg(error * error), variance("actual")),
        )
    )


def mean_over_properties(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Macro-average the per-property ``r2`` and ``rmse``; errors are never pooled."""
    return metrics.groupBy(*group_cols).agg(
        F.avg("r2").alias("r2"), F.avg("rmse").alias("rmse")
    )
