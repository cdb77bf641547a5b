"""Split conformal prediction intervals: fit on a training set and calibrate margins on a holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.score import weighted_score
from gelsieve.models.learners import Learner
from gelsieve.models.training import fit_model, regression_examples
from gelsieve.operators.folds import fixed_fold
from gelsieve.operators.frames import explode_records, union_by_name
from gelsieve.operators.ordering import rank_and_count
from gelsieve.operators.samples import complete, with_measured_score
from gelsieve.plans.enrichment import publish_all
from gelsieve.schema import predicted
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.scratch import staged

INTERVALS = "candidate_intervals"
COVERAGE = "interval_coverage"

TEST_FOLD, CALIBRATION_FOLD = 0, 1


def publish_intervals(
    log_df: DataFrame,
    candidates_df: DataFrame,
    learner: Learner,
    output_dir: str,
    level: float = 0.9,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute prediction intervals with nominal coverage ``level`` for each property and the score.

    Fixed folds 1 (calibration) and 0 (test) are held out from training. Publishes the candidate
    intervals and each target's margin and test coverage. Returns one row per ``row_set``
    ("calibration", "test" or "candidate"), ``row_id`` and ``target``. The bounds are null if there
    are too few calibration rows for ``level``.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    measured_df = with_measured_score(complete(log_df, settings), settings)
    fold = fixed_fold(settings)
    is_holdout = fold.isin(TEST_FOLD, CALIBRATION_FOLD)
    model = fit_model(
        regression_examples(measured_df.filter(~is_holdout), settings.targets),
        learner,
        settings,
    )

    row_set = F.when(fold == TEST_FOLD, "test").otherwise("calibration")
    holdout_df = measured_df.filter(is_holdout).withColumn("row_set", row_set)
    predictions_df = model.predict(
        union_by_name(
            [holdout_df, candidates_df.withColumn("row_set", F.lit("candidate"))]
        )
    )
    pred_score = weighted_score(
        {predicted(name): weight for name, weight in settings.weights.items()}
    )
    targets = (*settings.targets, "score")
    target_records = explode_records(
        {
            "target": F.lit(name),
            "measured": F.col(name),
            "predicted": F.col(predicted(name)),
        }
        for name in targets
    )
    unpivoted_df = staged(
        predictions_df.withColumn(predicted("score"), pred_score).select(
            "row_set", "row_id", target_records
        ),
        "values",
    )

    margins = conformal_margins(
        unpivoted_df.filter("row_set = 'calibration'"), targets, level
    )
    margin = F.coalesce(
        *(
            F.when(F.col("target") == name, margins.get(name)).cast("double")
            for name in targets
        )
    )
    intervals_df = unpivoted_df.withColumns(
        {
            "lower_bound": F.col("predicted") - margin,
            "upper_bound": F.col("predicted") + margin,
        }
    )
    is_covered = F.when(
        F.col("row_set") == "test",
        F.expr("measured BETWEEN lower_bound AND upper_bound"),
    )
    coverage_df = intervals_df.groupBy("target").agg(
        F.avg(is_covered.cast("double")).alias("coverage")
    )
    candidate_intervals_df = intervals_df.filter("row_set = 'candidate'").drop(
        "row_set", "measured"
    )
    publish_all(
        output_dir,
        {
            INTERVALS: candidate_intervals_df,
            COVERAGE: coverage_df.withColumn("margin", margin),
        },
    )
    return intervals_df


def conformal_margins(
    calibration_df: DataFrame, targets: Sequence[str], level: float
) -> dict[str, float]:
    """Return the ``ceil(level * (n + 1))``-th smallest absolute error for each target.

    Every target must have the same number of rows, ``n``. Returns an empty dict if the rank exceeds ``n``.
    """
    errors_df = calibration_df.select(
        "target", F.abs(F.col("measured") - F.col("predicted")).alias("error"), "row_id"
    )
    ranked_df, total_rows = rank_and_count(errors_df, errors_df.columns)
    rows_per_target = total_rows // len(targets)
    quantile_rank = math.ceil(Fraction(str(level)) * (rows_per_target + 1))
    if quantile_rank > rows_per_target:
        return {}
    return dict(
        ranked_df.filter((F.col("rank_no") - quantile_rank) % rows_per_target == 0)
        .select("target", "error")
        .collect()
    )
