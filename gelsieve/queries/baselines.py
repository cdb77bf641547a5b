"""Metrics for simple baselines, used to benchmark the trained models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators import baselines
from gelsieve.operators.folds import fixed_fold
from gelsieve.operators.leaderboard import (
    CLASSIFIER_REPORT,
    REGRESSOR_REPORT,
    leaderboard,
)
from gelsieve.operators.metrics import mean_over_properties
from gelsieve.operators.samples import complete, labelled
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import (
    WITH_FEATURES,
    WITH_SAMPLES,
    unpivot_sql,
    string_literals,
)
from gelsieve.schema import DISTANCES, NUMERIC_FEATURES, PROPERTY_NAMES
from gelsieve.settings import DEFAULTS
from gelsieve.sources.outputs import publish_leaderboard, read_csv_export
from gelsieve.sources.scratch import create_scratch_dir

RULE_THRESHOLDS = range(2, 21, 2)


def _load_experiments_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).experiments.withColumn("fold", fixed_fold())


def _export_leaderboard(
    metrics_df: DataFrame, models: Mapping[str, str], report_columns: Mapping[str, str]
) -> DataFrame:
    spark = metrics_df.sparkSession
    leaderboard_df = leaderboard(
        metrics_df, list(models), report_columns, DEFAULTS.folds
    )
    path = publish_leaderboard(
        leaderboard_df, create_scratch_dir(spark, "baseline-report")
    )
    return read_csv_export(spark, path, leaderboard_df.schema)


def _auc_sql(relation: str, group_by: str) -> str:
    """Build SQL that computes rank-sum AUC over a relation with ``label`` and ``value`` columns."""
    return f"""
        SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(midrank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT {group_by}, label,
                     rank() OVER (PARTITION BY {group_by} ORDER BY value)
                         + (count(*) OVER (PARTITION BY {group_by}, value) - 1) / 2 AS midrank
              FROM {relation} WHERE value IS NOT NULL)
        GROUP BY {group_by}"""


def _estimates_sql(measurements_sql: str, model_suffix: str) -> str:
    """Build CTEs that add each per-material model's out-of-fold ``estimate`` to every measurement."""
    return f"""
    models AS (SELECT unnest(['monomer', 'polymer', 'solvent']) || '{model_suffix}' AS model),
    cases AS (
        SELECT unnest(['monomer', 'polymer', 'solvent']) || '{model_suffix}' AS model,
               unnest([a_id, b_id, c_id]) AS id, ((row_id % 5 + 5) % 5)::INT AS fold, name, value
        FROM ({measurements_sql})),
    training AS (SELECT cases.* REPLACE (range::INT AS fold) FROM cases JOIN range(5) ON range <> fold),
    estimates AS (
        SELECT cases.*, coalesce(own, overall) AS estimate FROM cases
        JOIN (SELECT model, fold, name, avg(value) AS overall FROM training GROUP BY ALL)
            USING (model, fold, name)
        LEFT JOIN (SELECT model, fold, name, id, avg(value) AS own FROM training GROUP BY ALL)
            USING (model, fold, name, id))"""


def _leaderboard_sql(report_columns: Mapping[str, str]) -> str:
    mean_exprs = (
        f"CASE WHEN count({metric}) = 5 THEN avg({metric}) END AS {alias}"
        for metric, alias in report_columns.items()
    )
    return f"""
    SELECT *, row_number() OVER (ORDER BY {next(iter(report_columns.values()))} DESC NULLS LAST, model)::INT
                  AS rank_no, rank_no = 1 AS is_best
    FROM (SELECT model, {", ".join(mean_exprs)} FROM models LEFT JOIN folds USING (model) GROUP BY model)"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC for predicting gelation."""
    train_df = labelled(DataFolder(spark, data_dir).experiment_table)
    return baselines.single_feature_auc(train_df, NUMERIC_FEATURES)


FEATURE_AUC_SQL = f"""{WITH_FEATURES}
    SELECT name AS feature, coalesce(n_positive, 0) AS n_positive,
           coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT unnest([{string_literals(NUMERIC_FEATURES)}]) AS name)
    LEFT JOIN ({_auc_sql("training_numbers", "name")}) USING (name)"""


def distance_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds on each solubility distance as gelation classifiers."""
    train_df = labelled(DataFolder(spark, data_dir).experiment_table)
    return baselines.evaluate_distance_rules(train_df, RULE_THRESHOLDS)


DISTANCE_RULE_METRICS_SQL = f"""{WITH_FEATURES}
    SELECT name AS distance_name, threshold,
           count(*) FILTER (value <= threshold AND label = 1) AS tp,
           count(*) FILTER (value <= threshold AND label = 0) AS fp,
           count(*) FILTER (value > threshold AND label = 1) AS fn,
           count(*) FILTER (value > threshold AND label = 0) AS tn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (tp + tn) / nullif(count(value), 0) AS accuracy
    FROM (SELECT name, unnest(range(2, 21, 2))::INT AS threshold
          FROM (SELECT unnest([{string_literals(DISTANCES)}]) AS name))
    LEFT JOIN training_numbers USING (name) GROUP BY name, threshold"""


def baseline_classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank baseline classifiers that predict each material's historical gelation rate."""
    metrics_df = baselines.rate_baseline_metrics(
        labelled(_load_experiments_with_folds(spark, data_dir))
    )
    return _export_leaderboard(metrics_df, baselines.RATE_MODELS, CLASSIFIER_REPORT)


BASELINE_CLASSIFIER_LEADERBOARD_SQL = f"""{WITH_SAMPLES},
    {_estimates_sql(unpivot_sql("made WHERE label IS NOT NULL", ["label"]), "_rate")},
    scored AS (SELECT model, fold, estimates.value AS label, estimate AS value FROM estimates),
    folds AS (
        SELECT model, fold, max(auc) AS auc,
               coalesce(2 * sum(label * (value > 0.5)::INT)
                        / nullif(sum(label + (value > 0.5)::INT), 0), 0) AS f1,
               avg(((value > 0.5)::INT = label)::INT) AS accuracy
        FROM scored JOIN ({_auc_sql("scored", "model, fold")}) USING (model, fold) GROUP BY ALL)
    {_leaderboard_sql(CLASSIFIER_REPORT)}"""


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per fold and property for the polymer batch mean baseline."""
    samples_df = complete(_load_experiments_with_folds(spark, data_dir))
    return baselines.mean_baseline_metrics(samples_df, {"polymer_mean": "b_id"}).drop(
        "model"
    )


_WITH_ERRORS = f"""{WITH_SAMPLES},
    {_estimates_sql(unpivot_sql("complete", PROPERTY_NAMES), "_mean")},
    errors AS (
        SELECT model, fold, name AS property, count(*) AS n_test,
               if(min(value) = max(value), (max(abs(value - estimate)) = 0)::DOUBLE,
                  1 - avg((value - estimate) ** 2) / var_pop(value)) AS r2,
               sqrt(avg((value - estimate) ** 2)) AS rmse
        FROM estimates GROUP BY ALL)"""

BASELINE_REGRESSION_METRICS_SQL = f"""{_WITH_ERRORS}
    SELECT * EXCLUDE (model) FROM errors WHERE model = 'polymer_mean'"""


def baseline_regressor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank baseline regressors that predict each material's mean property values."""
    property_metrics_df = baselines.mean_baseline_metrics(
        complete(_load_experiments_with_folds(spark, data_dir))
    )
    metrics_df = mean_over_properties(property_metrics_df, ["model", "fold"])
    return _export_leaderboard(metrics_df, baselines.MEAN_MODELS, REGRESSOR_REPORT)


BASELINE_REGRESSOR_LEADERBOARD_SQL = f"""{_WITH_ERRORS},
    folds AS (SELECT model, fold, avg(r2) AS r2, avg(rmse) AS rmse FROM errors GROUP BY ALL)
    {_leaderboard_sql(REGRESSOR_REPORT)}"""
