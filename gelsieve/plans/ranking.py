"""Jobs that score formulations and rank them by descending score."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.models.fitted import ScreeningModel
from gelsieve.models.grid_scoring import top_candidates_per_tile
from gelsieve.models.training import ROW_ID, SHEET_ROW
from gelsieve.operators.design_space import CandidateGrid
from gelsieve.operators.extras import flatten_extra_cells
from gelsieve.operators.formulations import filter_untested
from gelsieve.operators.frames import (
    require_columns,
    repartition_small_scan,
    with_columns_evaluated_once,
)
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.ordering import rank_and_count
from gelsieve.operators.ranking import ranking_order, build_shortlist
from gelsieve.operators.samples import accepted_samples, ml_table, with_measured_score
from gelsieve.plans.enrichment import load_workbooks, prepare_ml_table
from gelsieve.schema import GEL_THRESHOLD, PROBABILITY, predicted
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files
from gelsieve.sources.outputs import publish_csv
from gelsieve.sources.workbooks import read_workbook_folders

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
MEASURED_RANKING = "measured_ranking"


@dataclass(frozen=True)
class Ranking:
    """Ranked rows and their CSV export directory. Reading the files in name order gives rank order."""

    rows: DataFrame
    path: str
    n_rows: int


def _publish_ranking(
    scored_df: DataFrame, row_key: Sequence[str], output: str, settings: Settings
) -> Ranking:
    ranked_df, n_rows = rank_and_count(scored_df, ranking_order(row_key))
    ranking = Ranking(
        ranked_df, publish_csv(flatten_extra_cells(ranked_df, settings), output), n_rows
    )
    log.info("Ranked %d rows in %s", ranking.n_rows, ranking.path)
    return ranking


def _predict_and_rank(
    raw_df: DataFrame,
    libraries: Libraries,
    model: ScreeningModel,
    row_key: Sequence[str],
    output: str,
    settings: Settings,
) -> Ranking:
    """Score, rank and export candidates.

    Rows are materialized twice: after scoring, so inference runs only once, and after sorting.
    """

    def score_candidates(df: DataFrame) -> DataFrame:
        return model.score(df, settings)

    scored_df = prepare_ml_table(
        raw_df, libraries, output, settings, extend=score_candidates
    )
    return _publish_ranking(
        scored_df, row_key, files.join(output, PREDICTIONS), settings
    )


def rank_table(
    raw_candidates: DataFrame,
    libraries: Libraries,
    classifier_path: str,
    regressor_path: str | None,
    output: str,
    settings: Settings = DEFAULTS,
) -> Ranking:
    """Enrich candidates, score them with saved models and export them ranked by predicted score.

    Score weights come from ``settings`` and can be changed without retraining.
    """
    require_columns(raw_candidates, ROW_ID, "candidate")
    model = ScreeningModel.load(
        raw_candidates.sparkSession, classifier_path, regressor_path
    )
    return _predict_and_rank(
        repartition_small_scan(raw_candidates, *ROW_ID),
        libraries,
        model,
        ROW_ID,
        output,
        settings,
    )


def rank_workbooks(
    workbooks: DataFrame,
    classifier_path: str,
    regressor_path: str | None,
    output: str,
    settings: Settings = DEFAULTS,
) -> Ranking:
    """Rank candidates like `rank_table`, reading from the valid candidate workbooks and the library workbooks."""
    model = ScreeningModel.load(workbooks.sparkSession, classifier_path, regressor_path)
    sheets, libraries = load_workbooks(workbooks, "candidate", output, settings)
    return _predict_and_rank(
        sheets.samples(["candidate"]), libraries, model, SHEET_ROW, output, settings
    )


def rank_folders(
    spark: SparkSession,
    library_folders: Mapping[str, str],
    candidate_folder: str,
    classifier_path: str,
    regressor_path: str | None,
    output: str,
    settings: Settings = DEFAULTS,
) -> Ranking:
    """Run `rank_workbooks` on a candidate folder and one library folder per material kind."""
    workbooks = read_workbook_folders(
        spark, {**library_folders, "candidate": candidate_folder}
    )
    return rank_workbooks(workbooks, classifier_path, regressor_path, output, settings)


def rank_log(raw_log: DataFrame, output: str, settings: Settings = DEFAULTS) -> Ranking:
    """Score experiments on their measured properties and export the ranking."""
    scored_df = with_measured_score(accepted_samples(raw_log, settings), settings)
    export_df = scored_df.select("row_id", "sample_id", "formulation_id", "score")
    return _publish_ranking(
        export_df, ROW_ID, files.join(output, MEASURED_RANKING), settings
    )


def _score_formable_rows(
    df: DataFrame, model: ScreeningModel, settings: Settings
) -> DataFrame:
    """Score the rows predicted to gel. Other rows are filtered out before the regressors run."""
    classified_df = model.classifier.predict(df)
    require_columns(classified_df, [PROBABILITY], "prediction")
    probability_df = with_columns_evaluated_once(
        classified_df, {"_chance": F.col(PROBABILITY)}
    ).drop(PROBABILITY)
    formable_df = probability_df.filter(F.col("_chance") > GEL_THRESHOLD)
    return model.score_properties(
        formable_df.withColumnRenamed("_chance", PROBABILITY), settings
    )


def shortlist_untested(
    candidates: DataFrame,
    experiments: DataFrame,
    libraries: Libraries,
    model: ScreeningModel,
    top_n: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring untested formulations among valid candidates predicted to gel."""
    untested_df = ml_table(
        filter_untested(candidates, experiments), libraries, settings
    )
    scored_df = _score_formable_rows(untested_df, model, settings)
    columns = [
        "row_id",
        "formulation_key",
        *map(predicted, settings.targets),
        PROBABILITY,
        "score",
    ]
    return build_shortlist(scored_df.select(columns), top_n).select("rank_no", *columns)


def screen_grid(
    libraries: Libraries,
    model: ScreeningModel,
    process_params: Mapping[str, float],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each polymer's highest-scoring monomer-solvent pair among those predicted to gel.

    ``process_params`` holds the ``ratio``, ``solids`` and ``crosslink_min`` applied to every combination.
    """
    grid = CandidateGrid(libraries, process_params, settings)
    formable_df = top_candidates_per_tile(grid, model)
    if formable_df is None:
        formable_df = _score_formable_rows(
            grid.candidates(), model, settings
        ).withColumn("n_formable", F.lit(1))
    return grid.winners(formable_df)
