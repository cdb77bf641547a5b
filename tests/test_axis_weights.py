"""Test convergence of the per-family fit on datasets that are difficult for Newton's method."""

from __future__ import annotations

import numpy as np
import pytest

from gelsieve.models import axis_weights
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.schema import POLYMER, SOLVENT

# Per-family tuples of (distance to the solvent along the first axis, gelled count, failed count).
DATASET_CASES = {
    "separable": [(1, 4_000, 0), (40, 0, 4_000)],
    "lopsided": [(1, 5_000, 0), (2, 3_000, 1), (300, 0, 1)],
    "outlier": [(2, 30, 10), (6, 10, 30), (100_000, 0, 1)],
    "constant": [(5, 3, 1)],
    "one label": [(1, 2, 0)],
}


@pytest.mark.parametrize("broadcast_families", [100, 0])
def test_fit_converges_to_zero_gradient_per_family(
    spark, monkeypatch, broadcast_families
):
    monkeypatch.setattr(axis_weights, "BROADCAST_FAMILIES", broadcast_families)
    batches = [
        (name, *batch)
        for name, family_batches in DATASET_CASES.items()
        for batch in family_batches
    ]
    polymers_df = create_local_dataframe(
        spark,
        [(b_id, *batch, 0, 0) for b_id, batch in enumerate(batches)],
        "b_id long, b_name string, b_hsp_dd double, gelled int, failed int, b_hsp_dp double, b_hsp_dh double",
    )
    label_expr = (
        "explode(concat(array_repeat(1, gelled), array_repeat(0, failed))) AS label"
    )
    samples_df = polymers_df.selectExpr("b_id", "0L AS c_id", label_expr)
    solvents_df = spark.range(1).selectExpr(
        "id AS c_id", *(f"0D AS {c}" for c in SOLVENT.coordinates)
    )

    fits = axis_weights.fit_axis_weights(
        samples_df, {POLYMER: polymers_df, SOLVENT: solvents_df}
    ).collect()
    assert {fit.b_name for fit in fits} == set(DATASET_CASES) - {"one label"}
    for fit in fits:
        distance, n_gelled, n_failed = np.array(
            DATASET_CASES[fit.b_name], dtype=float
        ).T
        features = distance**2 / 100
        probability = (1 + np.tanh((fit.intercept + fit.weight_dd * features) / 2)) / 2
        residuals = (n_gelled + n_failed) * probability - n_gelled
        gradient = [
            residuals.sum(),
            residuals @ features + fit.weight_dd,
            fit.weight_dp,
            fit.weight_dh,
        ]
        assert gradient == pytest.approx([0, 0, 0, 0], abs=1e-4), fit.b_name
