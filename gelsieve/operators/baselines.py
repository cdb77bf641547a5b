"""Baseline predictors that a trained model should outperform.

The per-material baselines are cross-validated from aggregates per material and fold. Predictions are
never joined back to the samples, so frequently used materials do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.statistics import class_counts, sums, variance
from gelsieve.operators.frames import (
    explode_records,
    alias_columns,
    create_local_dataframe,
)
from gelsieve.operators.metrics import (
    classification_metrics,
    confusion_metrics,
    error_metrics,
    roc_auc,
)
from gelsieve.schema import DISTANCES, MATERIALS
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.scratch import checkpointed

# Baseline name to the material ID column that it groups by.
RATE_MODELS = {f"{material.kind}_rate": material.key for material in MATERIALS}
MEAN_MODELS = {f"{material.kind}_mean": material.key for material in MATERIALS}

_OVERALL = "overall"


def _aggregate_by_fold(
    samples: DataFrame, models: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate by model, material and fold, including an overall row for each fold."""
    keys = {name: F.col(key) for name, key in models.items()} | {
        _OVERALL: F.lit(0).cast("long")
    }
    by_model = explode_records(
        {"model": F.lit(name), "material_id": key} for name, key in keys.items()
    )
    totals = (
        samples.select("*", by_model)
        .groupBy("model", "material_id", "fold")
        .agg(*aggregates)
    )
    # Co-locate each material's folds now to avoid a shuffle after they are exploded.
    return totals.repartition("model", "material_id")


def _with_out_of_fold_estimate(
    totals: DataFrame, passthrough_cols: Sequence[str], n_folds: int, *group_cols: str
) -> DataFrame:
    """Add an out-of-fold ``estimate`` to each row of ``totals``.

    The estimate is the material's mean over the other folds, falling back to their overall mean if the
    material is absent from them. ``totals`` must have ``n``, ``total``, ``lowest`` and ``highest``.
    The ``passthrough_cols`` are preserved.
    """
    is_held_out = F.col("source_fold") == F.col("fold")

    def out_of_fold(name: str) -> Column:
        return F.when(~is_held_out, F.col(name))

    # If all values are equal, use that value directly, since sum / count can introduce rounding error.
    min_value = F.min(out_of_fold("lowest"))
    max_value = F.max(out_of_fold("highest"))
    mean = F.when(min_value == max_value, min_value).otherwise(
        F.sum(out_of_fold("total")) / F.sum(out_of_fold("n"))
    )
    estimates = checkpointed(
        totals.withColumnRenamed("fold", "source_fold")
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
        .groupBy("model", "material_id", "fold", *group_cols)
        .agg(
            mean.alias("estimate"),
            *(F.max(F.when(is_held_out, F.col(c))).alias(c) for c in passthrough_cols),
        )
        .filter(F.col(passthrough_cols[0]).isNotNull())
    )
    is_overall = F.col("model") == _OVERALL
    # Small enough to broadcast: one row per fold and property.
    overall = estimates.filter(is_overall).select(
        "fold", *group_cols, F.struct("estimate", *passthrough_cols).alias("whole_fold")
    )
    return (
        estimates.filter(~is_overall)
        .join(F.broadcast(overall), ["fold", *group_cols])
        .withColumn("estimate", F.coalesce("estimate", "whole_fold.estimate"))
        .filter(F.col("estimate").isNotNull())
    )


def rate_baseline_metrics(
    samples: DataFrame,
    models: Mapping[str, str] = RATE_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the per-material gelation rate baselines on labelled samples, by ``model`` and ``fold``."""
    label = F.col("label")
    totals = _aggregate_by_fold(
        samples,
        models,
        *class_counts(),
        *alias_columns(_value_aggregates(label.cast("double"))),
    )
    counts = (
        _with_out_of_fold_estimate(totals, ["n_positive", "n_negative"], settings.folds)
        .groupBy("model", "fold", F.col("estimate").alias("score"))
        .agg(*sums("n_positive", "n_negative"))
    )
    return classification_metrics(counts, ["model", "fold"])


def mean_baseline_metrics(
    samples: DataFrame,
    models: Mapping[str, str] = MEAN_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the per-material mean baselines by ``model``, ``fold`` and ``property``."""
    property_stats = (
        F.struct(
            F.lit(name).alias("property"),
            variance(name).alias("variance"),
            *alias_columns(_value_aggregates(F.col(name))),
        )
        for name in settings.targets
    )
    n, min_value = F.col("n"), F.col("lowest")
    totals = (
        _aggregate_by_fold(
            samples, models, F.array(*property_stats).alias("properties")
        )
        .select("model", "material_id", "fold", F.inline("properties"))
        .withColumn(
            "mean",
            F.when(min_value == F.col("highest"), min_value).otherwise(
                F.col("total") / n
            ),
        )
    )
    bias = F.col("mean") - F.col("estimate")
    mean_squared_error = F.sum(n * (F.col("variance") + bias * bias)) / F.sum(n)
    return (
        _with_out_of_fold_estimate(
            totals, ["n", "mean", "variance"], settings.folds, "property"
        )
        .groupBy("model", "fold", "property")
        .agg(
            F.sum(n).alias("n_test"),
            *error_metrics(mean_squared_error, F.max("whole_fold.variance")),
        )
    )


def _value_aggregates(value: Column) -> dict[str, Column]:
    return {
        "n": F.count("*"),
        "total": F.sum(value),
        "lowest": F.min(value),
        "highest": F.max(value),
    }


def single_feature_auc(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used alone as a score, ignoring nulls."""
    values = F.array(*(F.col(name).cast("double") for name in features))
    scored = samples.select("label", F.posexplode(values).alias("feature_no", "score"))
    names_df = create_local_dataframe(
        samples.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    report = names_df.join(roc_auc(scored, ["feature_no"]), "feature_no", "left")
    return report.drop("feature_no").fillna(0, ["n_positive", "n_negative"])


def evaluate_distance_rules(
    samples: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion metrics per distance and threshold, predicting gelation when distance <= threshold."""
    distances = explode_records(
        {"distance_name": F.lit(n), "distance": F.col(n)} for n in DISTANCES
    )
    min_threshold = F.coalesce(
        *(F.when(F.col("distance") <= t, t) for t in sorted(thresholds))
    )
    bucket_counts = (
        samples.select("label", distances)
        .filter(F.col("distance").isNotNull())
        .groupBy("distance_name", min_threshold.alias("tightest"))
        .agg(*class_counts())
    )
    distance_names_df = create_local_dataframe(
        samples.sparkSession, zip(DISTANCES), "distance_name string"
    )
    predicted_positive = F.coalesce(
        F.col("tightest") <= F.col("threshold"), F.lit(False)
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    return (
        bucket_counts.unionByName(distance_names_df, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("distance_name", "threshold")
        .agg(
            sum_if("n_positive", predicted_positive).alias("tp"),
            sum_if("n_negative", predicted_positive).alias("fp"),
            sum_if("n_positive", ~predicted_positive).alias("fn"),
            sum_if("n_negative", ~predicted_positive).alias("tn"),
        )
        .withColumns(confusion_metrics())
    )
