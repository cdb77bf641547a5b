"""Model training, selection and evaluation queries. Most default to the QUICK settings."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.models import diagnostics, learners
from gelsieve.models.fitted import FittedModel
from gelsieve.models.learners import CLASSIFICATION, Learner
from gelsieve.models.selection import CrossValidation, results_frame
from gelsieve.models.training import (
    SHEET_ROW,
    Examples,
    fit_model,
    classification_examples,
    holdout_predictions,
    regression_examples,
)
from gelsieve.operators.edits import apply_edits, latest_edits
from gelsieve.operators.folds import fixed_fold
from gelsieve.operators.frames import create_local_dataframe, with_missing_columns
from gelsieve.operators.leaderboard import CLASSIFIER_REPORT, REGRESSOR_REPORT
from gelsieve.operators.samples import ml_table
from gelsieve.plans.holdout import challenge_models, install_models, train_at_size
from gelsieve.plans.open_table import screen_open_sheets
from gelsieve.plans.training import TrainingPaused, train_on_tables, train_on_workbooks
from gelsieve.queries.folder import DataFolder
from gelsieve.schema import PREDICTED_LABEL, PROBABILITY, predicted
from gelsieve.settings import QUICK, WORKING, Settings
from gelsieve.sources import files
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import read_table

CURVE_ROUNDS = 30
FITS_BEFORE_PAUSE = 20
INCUMBENT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

WORKBOOK_SUMMARY = {
    "best_classifier": "string",
    "best_regressor": "string",
    "cv_auc_mean": "double",
    "cv_r2_mean": "double",
    "feature_cols": "array<string>",
    "target_cols": "array<string>",
    "n_files": "bigint",
    "n_rows_ml": "bigint",
    "n_rows_clf": "bigint",
    "n_rows_reg": "bigint",
}


def _load_gelling_examples(data: DataFolder) -> Examples:
    return classification_examples(data.experiment_table)


def _load_property_examples(data: DataFolder) -> Examples:
    return regression_examples(data.experiment_table, data.settings.targets)


def _classifier_predictions(data: DataFolder, learner: Learner) -> DataFrame:
    predictions = holdout_predictions(
        _load_gelling_examples(data),
        learner,
        fixed_fold(data.settings) == 0,
        data.settings,
    )
    return predictions.select("row_id", "label", "held_out", PROBABILITY)


def _regressor_predictions(data: DataFolder, learner: Learner) -> DataFrame:
    settings = data.settings
    predictions = holdout_predictions(
        _load_property_examples(data), learner, fixed_fold(settings) == 0, settings
    )
    return predictions.select("row_id", "held_out", *map(predicted, settings.targets))


def rf_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict gelling probabilities with a class-balanced random forest, holding out fixed fold 0."""
    return _classifier_predictions(
        DataFolder(spark, data_dir, settings), learners.FOREST_CLASSIFIER
    )


def gbt_deep_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict gelling probabilities with deep gradient-boosted trees, holding out fixed fold 0."""
    return _classifier_predictions(
        DataFolder(spark, data_dir, settings), learners.DEEP_BOOSTED_CLASSIFIER
    )


def gbt_shallow_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict gelling probabilities with shallow gradient-boosted trees, holding out fixed fold 0."""
    return _classifier_predictions(
        DataFolder(spark, data_dir, settings), learners.SHALLOW_BOOSTED_CLASSIFIER
    )


def logreg_poly2(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict gelling probabilities with a converged degree-2 logistic regression, holding out fixed fold 0."""
    return _classifier_predictions(
        DataFolder(spark, data_dir, settings), learners.QUADRATIC_LOGISTIC
    )


def rf_regressor(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict properties with one random forest per target, holding out fixed fold 0."""
    return _regressor_predictions(
        DataFolder(spark, data_dir, settings), learners.FOREST_REGRESSOR
    )


def gbt_deep_regressor(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict properties with one deep GBT model per target, holding out fixed fold 0."""
    return _regressor_predictions(
        DataFolder(spark, data_dir, settings), learners.DEEP_BOOSTED_REGRESSOR
    )


def gbt_shallow_regressor(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict properties with one shallow GBT model per target, holding out fixed fold 0."""
    return _regressor_predictions(
        DataFolder(spark, data_dir, settings), learners.SHALLOW_BOOSTED_REGRESSOR
    )


def predict_formable_label(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Predict gelling labels for all samples with a saved classifier that does not output probabilities."""
    table = DataFolder(spark, data_dir, settings).experiment_table
    held_out = (fixed_fold(settings) == 0) | F.col("label").isNull()
    model_dir = files.join(create_scratch_dir(spark, "margin-classifier"), "model")
    examples = classification_examples(table.filter(~held_out))
    fit_model(examples, learners.MARGIN_CLASSIFIER, settings).save(spark, model_dir)
    predictions = FittedModel.load(spark, model_dir, CLASSIFICATION).predict(table)
    return predictions.select(
        "row_id", "label", held_out.alias("held_out"), PREDICTED_LABEL
    )


def cv_classifiers(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Cross-validate each classifier and return AUC, F1 and accuracy per stratified fold."""
    examples = _load_gelling_examples(DataFolder(spark, data_dir, settings))
    results = CrossValidation(examples, learners.CLASSIFIERS, settings).run()
    return results_frame(spark, results).select(
        "model", "fold", "n_rows", "n_train", "n_test", "n_positive", *CLASSIFIER_REPORT
    )


def cv_regressors(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Cross-validate each regressor and return R2 and RMSE per shuffled fold, averaged over the targets."""
    examples = _load_property_examples(DataFolder(spark, data_dir, settings))
    results = CrossValidation(examples, learners.REGRESSORS, settings).run()
    metric_columns = (
        F.col(metric).alias(f"{metric}_mean") for metric in REGRESSOR_REPORT
    )
    return results_frame(spark, results).select(
        "model", "fold", "n_rows", "n_train", "n_test", *metric_columns
    )


def train_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run the training job on the log table and return its leaderboard."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "training")
    run = train_on_tables(data.table("experiments"), data.libraries, output, settings)
    metric_columns = [*CLASSIFIER_REPORT.values(), *REGRESSOR_REPORT.values()]
    leaderboard = with_missing_columns(run.leaderboard, metric_columns, "double")
    return leaderboard.select("model", "task", "n_rows", *metric_columns, "is_best")


def train_resume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Pause and resume the training job, then report which attempt ran each fit."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "resumed-training")
    train_args = (data.table("experiments"), data.libraries, output, settings)
    with suppress(TrainingPaused):
        train_on_tables(*train_args, max_fits=FITS_BEFORE_PAUSE)
    run = train_on_tables(*train_args)
    metric = F.coalesce("auc", "r2").alias("metric")
    return run.folds.join(run.leaderboard.select("model", "is_best"), "model").select(
        "model", "fold", "task", "n_rows", "n_test", metric, "attempt", "is_best"
    )


def train_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Run the training job on the uploaded workbooks and return its summary."""
    workbooks = read_table(spark, data_dir, "workbooks")
    run = train_on_workbooks(
        workbooks, output or create_scratch_dir(spark, "workbook-training"), settings
    )
    summary = {**asdict(run.summary), "n_files": run.n_files}
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in WORKBOOK_SUMMARY.items()
    )
    return create_local_dataframe(
        spark, [[summary[name] for name in WORKBOOK_SUMMARY]], schema
    )


def retrain_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Backtest a random forest retrained every six months, evaluating each fit on later samples."""
    table = DataFolder(spark, data_dir, settings).experiment_table
    return diagnostics.backtest(table, learners.FOREST_CLASSIFIER, settings)


def boosting_round_curve(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Return training and holdout metrics for each of the first 30 boosting rounds of a deep GBT classifier."""
    table = DataFolder(spark, data_dir, settings).experiment_table
    learner = learners.UNSAMPLED_BOOSTED_CLASSIFIER
    held_out = fixed_fold(settings) == 0
    return diagnostics.boosting_curve(table, learner, CURVE_ROUNDS, held_out, settings)


def train_sized_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = WORKING,
    output: str | None = None,
) -> DataFrame:
    """Train, save and reload all six tree models, then report their actual sizes and holdout metrics."""
    table = DataFolder(spark, data_dir, settings).experiment_table
    return train_at_size(
        table, output or create_scratch_dir(spark, "sized-models"), settings
    )


def train_open_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Score candidate sheets with a logistic regression that includes lab-specific log columns as features."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "open-table")
    learner = learners.QUADRATIC_LOGISTIC
    scored = screen_open_sheets(
        data.table("sheet_rows"), data.libraries, learner, output, settings
    )
    return scored.select(
        *SHEET_ROW, "numeric_extras", "categorical_extras", PROBABILITY
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Train challenger forests on the edited log and promote those that beat the pre-2024 incumbents."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "model-registry")
    forests = (learners.FOREST_CLASSIFIER, learners.FOREST_REGRESSOR)
    install_models(
        data.experiment_table.filter(F.col("made_at") < INCUMBENT_CUTOFF),
        forests,
        output,
        settings,
    )
    edited_log = apply_edits(
        data.experiments,
        latest_edits(data.table("log_edits")),
        data.libraries,
        settings,
    )
    return challenge_models(
        ml_table(edited_log, data.libraries, settings), forests, output, settings
    )
