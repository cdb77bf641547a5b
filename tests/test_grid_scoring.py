"""Tests comparing tiled design-space screening with scoring one row per triple."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gelsieve.models import learners, scorers
from gelsieve.models.training import fit_screen
from gelsieve.operators import design_space
from gelsieve.plans.ranking import screen_grid
from gelsieve.schema import MATERIALS, PROBABILITY
from gelsieve.settings import QUICK
from tests import made_up_lab
from tests.comparing import collect_sorted_tuples

PROCESS_PARAMS = {"ratio": 0.5, "solids": 12, "crosslink_min": 30}


@pytest.mark.parametrize(
    ("classifier", "byte_leaves"),
    [(learners.FOREST_CLASSIFIER, 256), (learners.QUADRATIC_LOGISTIC, 0)],
    ids=["small trees", "logistic and large trees"],
)
def test_tiled_scoring_matches_row_wise_scoring_without_materializing_triples(
    spark, classifier, byte_leaves, monkeypatch
):
    settings = replace(QUICK, axis_weights=(4, 1, 0.5))
    libraries = made_up_lab.libraries(spark)
    train_df = made_up_lab.make_ml_table(spark)
    screen = fit_screen(
        train_df, classifier, learners.FOREST_REGRESSOR, QUICK, ["toughness", "vth"]
    )
    grid = design_space.CandidateGrid(libraries, PROCESS_PARAMS, settings)
    formable_df = screen.score(grid.candidates(), settings).filter(
        F.col(PROBABILITY) > 0.5
    )
    expected = collect_sorted_tuples(
        grid.winners(formable_df.withColumn("n_formable", F.lit(1))).drop(
            "formulation_id"
        )
    )

    monkeypatch.delattr(design_space.CandidateGrid, "candidates")
    monkeypatch.setattr(design_space, "TILE_EDGES", dict.fromkeys(MATERIALS, 4))
    monkeypatch.setattr(scorers, "_BYTE_LEAVES", byte_leaves)
    actual = collect_sorted_tuples(
        screen_grid(libraries, screen, PROCESS_PARAMS, settings).drop("formulation_id")
    )
    assert 0 < sum(row[2] for row in actual) < sum(row[1] for row in actual) == 8**3
    np.testing.assert_array_equal(np.array(actual, float), np.array(expected, float))
