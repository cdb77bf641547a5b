"""Backtest a screening campaign on a historical log to measure the gain from model-guided selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.score import weighted_score
from gelsieve.models.features import STANDARD_FEATURES
from gelsieve.models.learners import Learner
from gelsieve.models.training import fit_model, regression_examples
from gelsieve.operators.frames import lookup_join, create_local_dataframe
from gelsieve.operators.samples import complete, with_measured_score
from gelsieve.schema import predicted
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.scratch import staged

_KEY = "formulation_key"
_PICK_COLUMNS = (
    f"round_no int, rank_no int, {_KEY} string, pred_score double, measured_score double, "
    "n_samples bigint, n_train bigint, pool_score double"
)


def replay_campaign(
    ml_df: DataFrame,
    is_seed_sample: Column,
    learner: Learner,
    rounds: int = 3,
    picks_per_round: int = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the formulations picked in each round, with their measured scores and the pool's mean score.

    The training set starts as the rows matching ``is_seed_sample``. Each round fits the regressor,
    picks the untested formulations with the highest predicted score and adds their samples to the
    training set. Only the picks are collected to the driver. The campaign stops early if the training
    set or the candidate pool is empty.
    """
    measured_df = with_measured_score(complete(ml_df, settings), settings)
    columns = ("row_id", _KEY, "score", *STANDARD_FEATURES.names, *settings.targets)
    samples_df = staged(
        measured_df.select(*columns, is_seed_sample.alias("starts_known")), "campaign"
    )
    untested_df = lookup_join(
        samples_df,
        samples_df.filter("starts_known").select(_KEY).distinct(),
        _KEY,
        "left_anti",
    )
    untested_df = staged(untested_df, "untried")
    pred_score = weighted_score(
        {predicted(name): weight for name, weight in settings.weights.items()}
    )

    picks = []
    for round_no in range(1, rounds + 1):
        is_picked = F.col(_KEY).isin([key for _, _, key, *_ in picks])
        train_df = samples_df.filter(F.col("starts_known") | is_picked)
        pool_df = untested_df.filter(~is_picked)
        n_train, (pool_score,) = train_df.count(), pool_df.agg(F.avg("score")).first()
        if not n_train or pool_score is None:
            break
        model = fit_model(
            regression_examples(train_df, settings.targets), learner, settings
        )
        formulations_df = (
            model.predict(pool_df)
            .groupBy(_KEY)
            .agg(F.max(pred_score).alias("best"), F.avg("score"), F.count("*"))
        )
        top_formulations = formulations_df.orderBy(F.desc("best"), _KEY).take(
            picks_per_round
        )
        picks += [
            (round_no, rank_no, *pick, n_train, pool_score)
            for rank_no, pick in enumerate(top_formulations, 1)
        ]
    return create_local_dataframe(ml_df.sparkSession, picks, _PICK_COLUMNS)
