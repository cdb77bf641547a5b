"""Check every learner's holdout performance independently of the library's own metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gelsieve.queries import models
from gelsieve.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PROPERTY_NAMES
from tests.comparing import pairwise_auc, ridge_logistic, read_sql_table

pytestmark = pytest.mark.parametrize("data", ["medium_data"])


def with_ground_truth(result, table_name, data_dir):
    ground_truth = read_sql_table(table_name, data_dir)
    joined_df = ground_truth.merge(
        result.to_pandas(), on="row_id", suffixes=("", "_found"), validate="1:1"
    )
    assert len(joined_df) == len(ground_truth) == len(result)
    return joined_df


@pytest.mark.parametrize(
    "query",
    [
        models.rf_classifier,
        models.gbt_deep_classifier,
        models.gbt_shallow_classifier,
        models.logreg_poly2,
    ],
)
def test_classifier_holdout_auc_is_in_expected_range(result, data_dir):
    df = with_ground_truth(result, "labelled", data_dir)
    holdout_df = df[df.held_out]
    assert (df.held_out == (df.row_id % 5 == 0)).all()
    assert df.pred_formable_prob.between(0, 1).all()
    assert 0.78 < pairwise_auc(holdout_df.label, holdout_df.pred_formable_prob) < 0.95
    grouped_by_features = df.groupby(
        [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], dropna=False
    )
    assert grouped_by_features.pred_formable_prob.nunique().max() == 1


@pytest.mark.parametrize("query", [models.logreg_poly2])
def test_logistic_regression_converges_to_reference_solution(result, data_dir):
    df = with_ground_truth(result, "labelled", data_dir)
    is_train = ~df.held_out
    numeric_df = df[list(NUMERIC_FEATURES)].astype(float)
    imputed = numeric_df.fillna(numeric_df[is_train].median()).to_numpy()
    left_idx, right_idx = np.triu_indices(imputed.shape[1])
    terms = np.column_stack([imputed, imputed[:, left_idx] * imputed[:, right_idx]])
    indicators = [
        df[name].fillna(df[name][is_train].mode()[0]) == category
        for name in CATEGORICAL_FEATURES
        for category in df[name][is_train].dropna().unique()
    ]
    inputs = np.column_stack([terms / terms[is_train].std(axis=0), *indicators])
    weights = ridge_logistic(inputs[is_train], df.label[is_train].to_numpy())
    expected = 1 / (1 + np.exp(-weights[0] - inputs @ weights[1:]))
    assert np.abs(df.pred_formable_prob - expected).mean() < 1e-4


@pytest.mark.parametrize(
    "query",
    [models.rf_regressor, models.gbt_deep_regressor, models.gbt_shallow_regressor],
)
def test_regressor_holdout_r2_is_in_expected_range(result, data_dir):
    holdout_df = with_ground_truth(result, "complete", data_dir).query("held_out")
    normalized_mse = [
        np.mean((holdout_df[name] - holdout_df[f"pred_{name}"]) ** 2)
        / np.var(holdout_df[name])
        for name in PROPERTY_NAMES
    ]
    assert (holdout_df.row_id % 5 == 0).all()
    assert 0.6 < 1 - np.mean(normalized_mse) < 0.98


@pytest.mark.parametrize("query", [models.predict_formable_label])
def test_margin_classifier_predicts_label_for_every_sample(result, data_dir):
    df = with_ground_truth(result, "made", data_dir)
    holdout_df = df[df.held_out & df.label.notna()]
    assert set(df.pred_formable) == {0, 1}
    assert df.held_out[df.label.isna()].all()
    assert (holdout_df.pred_formable == holdout_df.label).mean() > 0.75


@pytest.mark.parametrize("query", [models.retrain_backtest])
def test_backtest_trains_only_on_rows_before_test_period(result, data_dir):
    df = read_sql_table("labelled", data_dir).dropna(subset="made_at")
    assert list(map(str, result["period_start"])) == [
        "2023-07-01",
        "2024-01-01",
        "2024-07-01",
    ]
    for period in result.to_pylist():
        start = pd.Timestamp(period["period_start"], tz="UTC")
        test_df = df[
            df.made_at.between(start, start + pd.DateOffset(months=6), inclusive="left")
        ]
        assert period["n_train"] == (df.made_at < start).sum()
        assert (period["n_test"], period["n_positive"]) == (
            len(test_df),
            test_df.label.sum(),
        )
        assert 0.75 < period["auc"] < 0.95


@pytest.mark.parametrize("query", [models.cv_classifiers])
def test_all_classifiers_share_stratified_folds(result, data_dir):
    folds = result.to_pandas()
    labels = read_sql_table("labelled", data_dir).label
    sizes = folds[["fold", "n_test", "n_positive"]].drop_duplicates()
    assert (len(folds), len(sizes)) == (20, 5)
    assert (sizes.n_test.sum(), sizes.n_positive.sum()) == (len(labels), labels.sum())
    assert (
        np.ptp(sizes.n_positive) <= 1
        and (folds.n_train + folds.n_test == len(labels)).all()
    )
    assert folds.auc.between(0.78, 0.95).all()
