"""Screening queries for untested formulations. Each query first fits the random forests it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.models.fitted import ScreeningModel
from gelsieve.models.learners import FOREST_CLASSIFIER, FOREST_REGRESSOR
from gelsieve.models.training import SHEET_ROW, fit_screen
from gelsieve.operators.folds import fixed_fold
from gelsieve.operators.samples import accepted_samples, ml_table
from gelsieve.operators.sheet_roles import logged_targets
from gelsieve.plans.campaign import replay_campaign
from gelsieve.plans.enrichment import load_workbooks
from gelsieve.plans.intervals import publish_intervals
from gelsieve.plans.ranking import (
    rank_table,
    rank_workbooks,
    screen_grid,
    shortlist_untested,
)
from gelsieve.queries.folder import DataFolder
from gelsieve.schema import PROBABILITY, predicted
from gelsieve.settings import QUICK, Settings
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import read_table

GRID_PROCESS = {"ratio": 0.5, "solids": 12, "crosslink_min": 30}
SHORTLIST_LENGTH = 100


def prediction_columns(settings: Settings) -> tuple[str, ...]:
    return (*map(predicted, settings.targets), PROBABILITY, "score")


def _ranking_columns(settings: Settings) -> tuple[str, ...]:
    return ("sample_id", "formulation_id", *prediction_columns(settings), "rank_no")


def fit_forests(data: DataFolder) -> ScreeningModel:
    """Fit a random forest classifier and regressor on the full log, sized according to ``data.settings``."""
    return fit_screen(
        data.experiment_table, FOREST_CLASSIFIER, FOREST_REGRESSOR, data.settings
    )


def predict_and_rank(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Score all candidates with saved models and rank them by predicted score."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "ranking")
    model_paths = fit_forests(data).save(spark, create_scratch_dir(spark, "models"))
    ranking = rank_table(
        data.table("candidates"), data.libraries, *model_paths, output, settings
    )
    return ranking.rows.select("row_id", *_ranking_columns(settings))


def rank_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Rank candidate workbook rows using saved models trained on the log workbooks."""
    workbooks = read_table(spark, data_dir, "workbooks")
    model_dir = create_scratch_dir(spark, "models")
    sheets, libraries = load_workbooks(workbooks, "log", model_dir, settings)
    table = ml_table(
        accepted_samples(sheets.samples(["log"]), settings), libraries, settings
    )
    forests = (FOREST_CLASSIFIER, FOREST_REGRESSOR)
    model = fit_screen(
        table, *forests, settings, logged_targets(sheets), row_key=SHEET_ROW
    )
    output = output or create_scratch_dir(spark, "ranking")
    ranking = rank_workbooks(workbooks, *model.save(spark, model_dir), output, settings)
    return ranking.rows.select(*SHEET_ROW, *_ranking_columns(settings))


def model_save_load(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Score each candidate before and after a model save/load round trip."""
    data = DataFolder(spark, data_dir, settings)
    fitted_model = fit_forests(data)
    loaded_model = ScreeningModel.load(
        spark, *fitted_model.save(spark, create_scratch_dir(spark, "models"))
    )
    scored_before = fitted_model.score(data.candidate_table, settings).select(
        *reversed(data.candidate_table.columns),
        F.col(PROBABILITY).alias("prob_before"),
        F.col("score").alias("score_before"),
    )
    return loaded_model.score(scored_before, settings).select(
        "row_id",
        "prob_before",
        F.col(PROBABILITY).alias("prob_after"),
        "score_before",
        F.col("score").alias("score_after"),
    )


def formable_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Return the top 100 untested formulations among the candidates predicted to gel."""
    data = DataFolder(spark, data_dir, settings)
    model = fit_forests(data)
    return shortlist_untested(
        data.candidates,
        data.experiments,
        data.libraries,
        model,
        SHORTLIST_LENGTH,
        settings,
    )


def grid_screen(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Score all monomer and solvent combinations and return the best for each polymer batch."""
    data = DataFolder(spark, data_dir, settings)
    return screen_grid(data.libraries, fit_forests(data), GRID_PROCESS, settings)


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = QUICK,
    output: str | None = None,
) -> DataFrame:
    """Compute 90% prediction intervals for the properties and scores of candidates and held-out samples."""
    data = DataFolder(spark, data_dir, settings)
    output = output or create_scratch_dir(spark, "intervals")
    tables = data.experiment_table, data.candidate_table
    return publish_intervals(
        *tables, FOREST_REGRESSOR, output, level=0.9, settings=settings
    )


def screening_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Simulate three rounds of 100 model-guided selections, with a fifth of the log as initial training data."""
    table = DataFolder(spark, data_dir, settings).experiment_table
    is_initial_sample = fixed_fold(settings) == 0
    return replay_campaign(
        table,
        is_initial_sample,
        FOREST_REGRESSOR,
        rounds=3,
        picks_per_round=100,
        settings=settings,
    )
