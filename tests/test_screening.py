"""Check scoring, ranking and search against brute-force results computed from model predictions."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from gelsieve.errors import InputError
from gelsieve.models.fitted import ScreeningModel
from gelsieve.operators.design_space import materials_with_coordinates
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.samples import accepted_samples, ml_table
from gelsieve.plans.ranking import rank_table, screen_grid, shortlist_untested
from gelsieve.queries import screening
from gelsieve.schema import MATERIALS, PROBABILITY
from gelsieve.settings import Settings
from gelsieve.sources.outputs import read_published
from tests.comparing import pairwise_auc, read_sql_table, collect_sorted_tuples


@pytest.fixture(scope="module")
def scored(small, screen):
    return screen.score(small.candidate_table).orderBy("row_id").toArrow().to_pandas()


def test_score_uses_only_trained_properties(scored):
    assert scored.pred_mobility.isna().all()
    np.testing.assert_allclose(
        scored.score, -0.05 * scored.pred_vth + 0.05 * scored.pred_toughness
    )
    assert scored.hsp_dist_a_c.isna().any() and np.isfinite(
        scored[[PROBABILITY, "score"]]
    ).all(None)


def test_saved_models_support_reordered_columns_and_new_weights(
    spark, small, libraries, saved_models, scored, tmp_path
):
    raw_df = small.table("candidates")
    settings = Settings(write_enriched=False).with_weights({"vth": 1})
    ranking = rank_table(
        raw_df.select(raw_df.columns[::-1]),
        libraries,
        *saved_models,
        str(tmp_path),
        settings,
    )
    expected = scored.sort_values(["pred_vth", "row_id"], ascending=[False, True])
    columns = (
        range(1, len(scored) + 1),
        expected.row_id,
        expected.pred_vth,
        expected[PROBABILITY],
    )
    assert collect_sorted_tuples(
        ranking.rows, "rank_no", "row_id", "score", PROBABILITY
    ) == list(zip(*columns))
    assert (
        ranking.n_rows + read_published(spark, f"{tmp_path}/quarantine").count()
        == raw_df.count()
    )
    assert {"a_smiles", "notes", "score"} <= set(
        spark.read.csv(ranking.path, header=True).columns
    )
    assert not (tmp_path / "enriched").exists()


def test_swapped_or_missing_models_are_rejected(spark, saved_models, tmp_path):
    with pytest.raises(InputError, match="holds a regression model"):
        ScreeningModel.load(spark, *saved_models[::-1])
    with pytest.raises(InputError, match="no saved model"):
        ScreeningModel.load(spark, str(tmp_path), None)


def test_shortlist_returns_top_untested_formable_formulations(
    small, libraries, screen, scored
):
    tested_keys = [
        key for (key,) in collect_sorted_tuples(small.experiments, "formulation_key")
    ]
    eligible_df = scored[
        ~scored.formulation_key.isin(tested_keys) & (scored[PROBABILITY] > 0.5)
    ]
    sorted_df = eligible_df.sort_values(["score", "row_id"], ascending=[False, True])
    expected = sorted_df.drop_duplicates("formulation_key").row_id[:40]
    actual = shortlist_untested(
        small.candidates, small.experiments, libraries, screen, 40
    )
    assert collect_sorted_tuples(actual, "rank_no", "row_id") == list(
        enumerate(expected, 1)
    )


def test_grid_screening_matches_brute_force_scoring(spark, libraries, screen):
    library_subsets = {
        m: library.where(f"{m.key} % 4 = 1") for m, library in libraries.items()
    }
    ids = [
        [
            key
            for (key,) in collect_sorted_tuples(
                materials_with_coordinates(library_subsets, m), m.key
            )
        ]
        for m in MATERIALS
    ]
    triples_df = create_local_dataframe(
        spark, product(*ids), "monomer long, polymer long, solvent long"
    )
    raw_df = triples_df.selectExpr(
        "*", "0.5D AS ratio", "12D AS solids", "30D AS crosslink_min"
    )
    scored_df = (
        screen.score(ml_table(accepted_samples(raw_df), library_subsets))
        .toArrow()
        .to_pandas()
    )
    formable_df = scored_df[scored_df[PROBABILITY] > 0.5]
    sorted_df = formable_df.sort_values(
        ["b_id", "score", "a_id", "c_id"], ascending=[True, False, True, True]
    )
    expected = sorted_df.drop_duplicates("b_id").set_index("b_id")

    grid_df = screen_grid(library_subsets, screen, screening.GRID_PROCESS).orderBy(
        "b_id"
    )
    actual = grid_df.toArrow().to_pandas().set_index("b_id")
    best_per_polymer = actual[actual.n_formable > 0].iloc[:, 2:]
    assert (
        len(best_per_polymer)
        and best_per_polymer.to_dict() == expected[best_per_polymer.columns].to_dict()
    )
    assert (actual.n_screened.sum(), actual.n_formable.sum()) == (
        len(scored_df),
        len(formable_df),
    )
    assert actual[actual.n_formable == 0].iloc[:, 2:].isna().all(None)


def test_predictions_correlate_with_measurements_of_same_formulation(
    spark, medium_data
):
    ranked_df = screening.predict_and_rank(spark, medium_data).toArrow().to_pandas()
    keys_df = read_sql_table("proposed", medium_data)[["row_id", "formulation_key"]]
    measured_df = read_sql_table("made", medium_data)[
        ["formulation_key", "label", "score"]
    ]
    joined_df = ranked_df.merge(keys_df).merge(
        measured_df, on="formulation_key", suffixes=("", "_measured")
    )
    assert sorted(ranked_df.row_id) == sorted(keys_df.row_id)
    assert joined_df.score.corr(joined_df.score_measured) > 0.7
    assert pairwise_auc(joined_df.label, joined_df[PROBABILITY]) > 0.7
