"""End-to-end tests for queries that train from scratch, using two folds and two properties to speed up model selection."""

from __future__ import annotations

import numpy as np
import pytest

from gelsieve.queries import models, screening, streams
from gelsieve.schema import PROPERTIES
from gelsieve.settings import Settings
from tests.comparing import read_sql_table

pytestmark = pytest.mark.parametrize("data", ["small_data"])

QUICK_RUN_SETTINGS = Settings(model_size="quick", folds=2, properties=PROPERTIES[:2])


@pytest.fixture(scope="module")
def query_options():
    return {"settings": QUICK_RUN_SETTINGS}


@pytest.fixture(scope="module", autouse=True)
def short_search():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(models, "FITS_BEFORE_PAUSE", 9)
        monkeypatch.setattr(models, "CURVE_ROUNDS", 4)
        yield


def assert_scored(predictions):
    np.testing.assert_allclose(
        predictions.score,
        0.2 * predictions.pred_mobility + 0.2 * predictions.pred_transconductance,
    )
    assert (
        predictions.pred_formable_prob.between(0, 1).all()
        and predictions.score.nunique() > 1
    )


@pytest.mark.parametrize("query", [models.train_resume])
def test_resumed_training_records_each_fit_once(result):
    folds = result.to_pandas()
    mean_metrics = folds.groupby(["task", "model"]).metric.mean()
    assert len(folds.drop_duplicates(["model", "fold"])) == 14
    assert folds.attempt.value_counts().to_dict() == {1: 9, 2: 5}
    assert set(folds.model[folds.is_best]) == {
        model for _, model in mean_metrics.groupby("task").idxmax()
    }


@pytest.mark.parametrize("query", [models.train_models])
def test_selects_best_model_per_task(result, data_dir):
    leaderboard = result.to_pandas()
    classifier, regressor = (
        leaderboard[leaderboard.is_best].sort_values("task").itertuples()
    )
    assert leaderboard.count()[["model", "cv_auc_mean", "cv_r2_mean"]].tolist() == [
        7,
        4,
        3,
    ]
    assert classifier.cv_auc_mean == leaderboard.cv_auc_mean.max() > 0.75
    assert regressor.cv_r2_mean == leaderboard.cv_r2_mean.max() > 0.5
    assert classifier.n_rows == len(read_sql_table("labelled", data_dir))


@pytest.mark.parametrize("query", [models.train_from_workbooks])
def test_workbook_training_reports_columns_and_row_counts(result):
    (summary,) = result.to_pylist()
    assert summary["target_cols"] == list(QUICK_RUN_SETTINGS.targets)
    assert summary["feature_cols"] == sorted(set(summary["feature_cols"]))
    assert len(summary["feature_cols"]) > 29
    assert (
        summary["n_rows_ml"]
        > summary["n_rows_clf"]
        > summary["n_rows_reg"]
        > summary["n_files"]
        > 0
    )


@pytest.mark.parametrize("query", [models.cv_regressors])
def test_regressors_share_evenly_sized_folds(result, data_dir):
    folds = result.to_pandas()
    fold_sizes = folds[["fold", "n_test"]].drop_duplicates().n_test
    measured_samples = read_sql_table("made", data_dir).dropna(
        subset=list(QUICK_RUN_SETTINGS.targets)
    )
    assert (len(folds), len(fold_sizes), fold_sizes.sum()) == (
        6,
        2,
        len(measured_samples),
    )
    assert np.ptp(fold_sizes) <= 1 and folds.r2_mean.between(0.4, 0.98).all()


@pytest.mark.parametrize("query", [models.boosting_round_curve])
def test_training_loss_decreases_each_boosting_round(result):
    curve = result.sort_by("round_no").to_pandas()
    assert (
        curve.round_no.tolist() == [1, 2, 3, 4]
        and (np.diff(curve.train_loss) < 0).all()
    )


@pytest.mark.parametrize("query", [screening.rank_from_workbooks])
def test_workbook_candidates_are_ranked_by_score_then_file_and_row(result):
    rows = result.sort_by(
        [("score", "descending"), ("file_path", "ascending"), ("row_no", "ascending")]
    )
    assert rows["rank_no"].to_pylist() == list(range(1, len(rows) + 1))
    assert_scored(rows.to_pandas())


@pytest.mark.parametrize("query", [screening.model_save_load])
def test_model_save_and_load_preserves_predictions(result):
    rows = result.to_pandas()
    assert rows.prob_before.equals(rows.prob_after) and rows.score_before.equals(
        rows.score_after
    )
    assert rows.nunique().min() > 1


@pytest.mark.parametrize("query", [streams.stream_score_candidates])
def test_stream_scores_every_accepted_candidate(result, data_dir):
    assert sorted(result["row_id"].to_pylist()) == sorted(
        read_sql_table("proposed", data_dir).row_id
    )
    assert_scored(result.to_pandas())


@pytest.mark.parametrize("query", [screening.formable_shortlist])
def test_shortlist_contains_only_new_formulations(result, data_dir):
    rows = result.sort_by("rank_no").to_pandas()
    assert len(rows) == rows.formulation_key.nunique() == 100
    assert not rows.formulation_key.isin(
        read_sql_table("made", data_dir).formulation_key
    ).any()
    assert rows.score.is_monotonic_decreasing and rows.pred_formable_prob.min() > 0.5


@pytest.mark.parametrize("query", [screening.grid_screen])
def test_grid_covers_full_design_space(result, data_dir):
    complete_hsp_counts = [
        len(read_sql_table(f"{prefix}_library", data_dir).filter(like="hsp").dropna())
        for prefix in "abc"
    ]
    assert len(result) == len(read_sql_table("b_library", data_dir))
    assert sum(result["n_screened"].to_pylist()) == np.prod(complete_hsp_counts)
