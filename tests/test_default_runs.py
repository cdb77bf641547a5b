"""Tests for model jobs with default parameters, on enough data to enforce minimum quality thresholds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from gelsieve.queries import models, screening, sheets
from gelsieve.queries.sql import WITH_SHEETS, join_libraries_sql
from gelsieve.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PROPERTY_NAMES
from tests.comparing import ridge_logistic, run_sql, read_sql_table

pytestmark = pytest.mark.parametrize("data", ["medium_data"])


@pytest.mark.parametrize("query", [models.train_sized_models])
def test_all_tree_models_are_saved_and_loaded_with_default_sizes(result):
    rows = result.to_pandas()
    sizes = rows.groupby("model")[["n_trees", "max_depth"]].min()
    assert {name: tuple(size) for name, size in sizes.iterrows()} == {
        **dict.fromkeys(["RF", "RF_MO"], (50, 10)),
        **dict.fromkeys(["GBT_shallow", "GBT_shallow_MO"], (30, 5)),
        "GBT_deep": (30, 6),
        "GBT_deep_MO": (30, 8),
    }
    assert len(rows) == 39 and rows.learning_rate.value_counts().to_dict() == {0.05: 26}
    assert rows.metric[rows.target == "label"].between(0.8, 0.95).all()
    assert (
        rows[rows.target != "label"]
        .groupby("model")
        .metric.mean()
        .between(0.65, 0.98)
        .all()
    )


@pytest.mark.parametrize("query", [models.train_resume])
def test_resumed_search_runs_each_fit_exactly_once(result):
    folds = result.to_pandas()
    assert len(folds) == len(folds.drop_duplicates(["model", "fold"])) == 35
    assert (
        folds.attempt.value_counts().to_dict() == {1: 20, 2: 15}
        and folds.is_best.sum() == 10
    )
    assert folds.metric[folds.task == "classification"].between(0.75, 0.95).all()
    assert folds.metric[folds.task == "regression"].between(0.5, 0.98).all()


@pytest.mark.parametrize("query", [models.cv_regressors])
def test_regressors_meet_r2_threshold_on_every_fold(result, data_dir):
    folds = result.to_pandas()
    assert len(folds) == 15 and folds.r2_mean.between(0.5, 0.98).all()
    assert (
        folds.n_train + folds.n_test == len(read_sql_table("complete", data_dir))
    ).all()


@pytest.mark.parametrize("query", [models.train_from_workbooks])
def test_workbook_training_uses_every_accepted_row(spark, result, data_dir):
    (summary,), log = (
        result.to_pylist(),
        sheets.enrich_workbooks(spark, data_dir).toArrow().to_pandas(),
    )
    expected = len(log), log.label.count(), len(log.dropna(subset=list(PROPERTY_NAMES)))
    assert (
        summary["n_rows_ml"],
        summary["n_rows_clf"],
        summary["n_rows_reg"],
    ) == expected
    assert summary["target_cols"] == list(PROPERTY_NAMES)
    assert summary["cv_auc_mean"] >= 0.75 and summary["cv_r2_mean"] >= 0.5


@pytest.mark.parametrize("query", [models.boosting_round_curve])
def test_boosting_reduces_train_and_test_loss(result):
    curve = result.sort_by("round_no").to_pandas()
    first, last = curve.iloc[0], curve.iloc[-1]
    assert curve.round_no.tolist() == list(range(1, 31)) and 0.75 < last.test_auc < 0.95
    assert (
        0 < last.train_loss < first.train_loss and 0 < last.test_loss < first.test_loss
    )


@pytest.mark.parametrize("query", [models.retrain_and_promote])
def test_best_model_version_is_current_for_each_task(result, data_dir):
    rows = result.to_pandas().set_index(["task", "version"])
    for task, table, min_metric in (
        ("classification", "labelled", 0.75),
        ("regression", "complete", 0.5),
    ):
        old = rows.loc[task, "incumbent"]
        new = rows.loc[task, "challenger"]
        samples = read_sql_table(table, data_dir)
        assert (
            old.n_train
            == (
                (samples.made_at < pd.Timestamp("2024", tz="UTC"))
                & (samples.row_id % 5 > 0)
            ).sum()
        )
        assert (
            new.n_train > old.n_train
            and new.n_test == old.n_test
            and min(old.metric, new.metric) > min_metric
        )
        assert new.is_current == (new.metric > old.metric) != old.is_current


@pytest.mark.parametrize("query", [screening.prediction_intervals])
def test_margins_match_calibration_quantile_and_achieve_target_coverage(
    result, data_dir
):
    rows = result.to_pandas()
    assert len(rows[rows.row_set == "candidate"]) == 13 * len(
        read_sql_table("proposed", data_dir)
    )
    for _, group in rows.groupby("target"):
        errors = np.sort(
            (group.measured - group.predicted)[group.row_set == "calibration"].abs()
        )
        np.testing.assert_allclose(
            group.upper_bound - group.predicted,
            errors[math.ceil(9 * (len(errors) + 1) / 10) - 1],
        )
        assert (
            0.84
            <= group.measured.between(group.lower_bound, group.upper_bound)[
                group.row_set == "test"
            ].mean()
            <= 0.96
        )


@pytest.mark.parametrize("query", [screening.screening_campaign])
def test_each_round_selects_untested_formulations_that_outperform_pool_mean(
    result, data_dir
):
    selected = result.to_pandas()
    samples = read_sql_table("complete", data_dir)
    is_train = samples.row_id % 5 == 0
    assert len(selected) == selected.formulation_key.nunique() == 300
    for _, batch in selected.sort_values("rank_no").groupby("round_no"):
        pool = samples[~samples.formulation_key.isin(samples.formulation_key[is_train])]
        mean_scores = pool.groupby("formulation_key").score.mean()
        np.testing.assert_allclose(
            batch.measured_score, mean_scores[batch.formulation_key]
        )
        np.testing.assert_allclose(batch.pool_score, pool.score.mean())
        assert (
            batch.n_train == is_train.sum()
        ).all() and batch.pred_score.is_monotonic_decreasing
        assert batch.measured_score.mean() >= 1.3 * pool.score.mean()
        is_train |= samples.formulation_key.isin(batch.formulation_key)


@pytest.mark.parametrize("query", [models.train_open_table])
def test_open_table_model_matches_reference_fit_with_all_extra_columns(
    result, data_dir
):
    accepted_sql = "SELECT * FROM parsed_sheet_samples SEMI JOIN (FROM sheet_verdicts WHERE verdict = 'ok') USING (file_path)"
    rows = run_sql(
        f"{WITH_SHEETS} {join_libraries_sql(f'({accepted_sql} WHERE fault IS NULL)')}",
        data_dir,
    ).to_pandas()
    extras = pd.DataFrame(
        [
            {pair["column_name"]: pair["cell"] for pair in row}
            for row in rows.extra_cells
        ]
    )
    is_train = (rows.kind == "log") & rows.label.notna()
    numeric, categorical = (
        result[f"{kind}_extras"][0].as_py() for kind in ("numeric", "categorical")
    )
    assert {*numeric, *categorical} == {
        n
        for n in extras
        if extras[n][is_train].notna().any() and not n.endswith("_smiles")
    }

    numeric_df = pd.concat(
        [rows[list(NUMERIC_FEATURES)], extras[numeric]], axis=1
    ).apply(pd.to_numeric, errors="coerce")
    imputed = numeric_df.fillna(numeric_df[is_train].median()).to_numpy(float)
    left_idx, right_idx = np.triu_indices(imputed.shape[1])
    terms = np.column_stack([imputed, imputed[:, left_idx] * imputed[:, right_idx]])
    category_cols = [
        *(rows[name] for name in CATEGORICAL_FEATURES),
        *(extras[name] for name in categorical),
    ]
    one_hot = [
        col.fillna(col[is_train].mode()[0]) == level
        for col in category_cols
        for level in col[is_train].dropna().unique()
    ]
    inputs = np.column_stack([terms / terms[is_train].std(axis=0), *one_hot])
    weights = ridge_logistic(inputs[is_train], rows.label[is_train].to_numpy())
    rows["expected"] = 1 / (1 + np.exp(-weights[0] - inputs @ weights[1:]))
    scored = rows[rows.kind == "candidate"].merge(
        result.to_pandas(), "outer", ["file_path", "row_no"]
    )
    assert (scored.pred_formable_prob - scored.expected).abs().mean(skipna=False) < 0.01
