"""Tests for queries whose results may vary within a tolerance: sketches, fold assignments and per-family fits."""

from __future__ import annotations

import numpy as np
import pytest

from gelsieve.models.axis_weights import COEFFICIENTS
from gelsieve.queries import features, formulations, ranking, solubility
from gelsieve.schema import AXES, DISTANCES, NUMERIC_FEATURES
from tests.comparing import pairwise_auc, ridge_logistic, read_sql_table

pytestmark = pytest.mark.parametrize(
    "data", ["medium_data", "awkward_data", "empty_data"]
)


def assert_near_quantile(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + rank_error) * len(values) + 1


@pytest.mark.parametrize("query", [features.approx_feature_medians])
def test_approximate_medians(result, data_dir):
    samples = read_sql_table("labelled", data_dir)
    assert result["feature"].to_pylist() == list(NUMERIC_FEATURES)
    for actual in result.to_pylist():
        values = samples[actual["feature"]].dropna()
        assert (actual["n_values"], actual["n_missing"]) == (
            len(values),
            len(samples) - len(values),
        )
        if values.empty:
            assert actual["approx_median"] is None
        else:
            assert_near_quantile(values, actual["approx_median"], 0.5, 0.001)


@pytest.mark.parametrize("query", [ranking.approx_score_cutoffs])
def test_approximate_cutoffs(result, data_dir):
    scores = dict(iter(read_sql_table("complete", data_dir).groupby("c_id").score))
    assert len(result) == 3 * len(scores)
    for actual in result.to_pylist():
        assert actual["n_scores"] == len(scores[actual["c_id"]])
        assert_near_quantile(
            scores[actual["c_id"]], actual["cutoff"], actual["percent"] / 100, 0.005
        )


@pytest.mark.parametrize("query", [formulations.approx_formulation_counts])
def test_approximate_formulation_counts(result, data_dir):
    samples = read_sql_table("made", data_dir)
    groups = {
        (kind, material_id): keys
        for kind, column in (("monomer", "a_id"), ("solvent", "c_id"))
        for material_id, keys in samples.groupby(column).formulation_key
    }
    groups["all", 0] = samples.formulation_key
    assert len(result) == len(groups)
    for actual in result.to_pylist():
        keys = groups[actual["kind"], actual["material_id"]]
        assert actual["n_samples"] == len(keys)
        assert actual["approx_formulations"] == pytest.approx(
            keys.nunique(), rel=0.05, abs=2
        )


@pytest.mark.parametrize("query", [solubility.approx_distance_auc])
def test_approximate_auc_per_family(result, data_dir):
    samples = read_sql_table("labelled", data_dir)
    groups = {
        (family, name): group
        for name in DISTANCES
        for family, group in samples.dropna(subset=name).groupby("b_name")
    }
    assert len(result) == len(groups)
    for actual in result.to_pylist():
        group = groups[actual["b_name"], actual["distance_name"]]
        expected = pairwise_auc(group.label, -group[actual["distance_name"]])
        assert (actual["n_positive"], actual["n_negative"]) == (
            group.label.sum(),
            (1 - group.label).sum(),
        )
        assert actual["approx_auc"] == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("query", [solubility.hsp_weight_fit])
def test_per_family_coefficients_match_reference_fit(result, data_dir):
    grouped = (
        read_sql_table("labelled", data_dir)
        .dropna(subset="hsp_dist_b_c")
        .groupby("b_name")
    )
    families = {name: group for name, group in grouped if group.label.nunique() == 2}
    assert sorted(result["b_name"].to_pylist()) == sorted(families)
    for actual in result.to_pylist():
        group = families[actual["b_name"]]
        inputs = np.column_stack(
            [(group[f"b_{axis}"] - group[f"c_{axis}"]) ** 2 / 100 for axis in AXES]
        )
        assert (actual["n_rows"], actual["n_positive"]) == (
            len(group),
            group.label.sum(),
        )
        expected = ridge_logistic(inputs, group.label.to_numpy())
        assert [actual[name] for name in COEFFICIENTS] == pytest.approx(
            expected, abs=1e-4
        )


@pytest.mark.parametrize("query", [features.stratified_folds, features.shuffled_folds])
def test_folds_are_balanced_and_cover_all_rows(query, result, data_dir):
    is_stratified = query is features.stratified_folds
    folds = result.to_pandas()
    expected = read_sql_table("labelled" if is_stratified else "complete", data_dir)
    assert sorted(folds.row_id) == sorted(expected.row_id)
    subsets = (
        [folds, *(group for _, group in folds.groupby("label"))]
        if is_stratified
        else [folds]
    )
    for subset in subsets:
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1
    assert (folds.fold == folds.row_id % 5).sum() <= 0.35 * len(folds)
