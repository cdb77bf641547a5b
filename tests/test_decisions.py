"""Tests for Pareto fronts and conformal margins on synthetic data."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from gelsieve.models import learners
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.fronts import compute_pareto_front
from gelsieve.plans.intervals import conformal_margins
from gelsieve.sources.outputs import read_published, list_versions
from tests.awkward import LOG_HEADER
from tests.comparing import collect_sorted_tuples


@pytest.mark.parametrize("noise", [3, 300])
def test_pareto_front_matches_brute_force_for_large_and_small_fronts(spark, noise):
    rng = random.Random(0)
    points = [
        (x, x + rng.randrange(noise), rng.randrange(3))
        for x in rng.choices(range(200), k=400)
    ]
    points += [(-0.0, -5, 0), (0.0, -5, 0)]
    rows = [*((key, *point) for key, point in enumerate(points)), (999, 1e9, None, 1e9)]
    samples_df = create_local_dataframe(
        spark, rows, "point long, gain double, cost double, bonus double"
    )

    def dominates(a, b):
        return a != b and a[0] >= b[0] and a[1] <= b[1] and a[2] >= b[2]

    expected = [
        (key,)
        for key, point in enumerate(points)
        if not any(dominates(other, point) for other in points)
    ]
    assert (
        collect_sorted_tuples(
            compute_pareto_front(samples_df, {"gain": 1, "cost": -1, "bonus": 1}, 60),
            "point",
        )
        == expected
    )


def test_conformal_margins_require_enough_calibration_rows_for_coverage_level(spark):
    scales = {"a": 1, "b": 10}
    rows = [
        (target, key, scale * (-1) ** key * key, 0)
        for target, scale in scales.items()
        for key in range(1, 10)
    ]
    calibration_df = create_local_dataframe(
        spark, rows, "target string, row_id long, measured double, predicted double"
    )
    margins = [
        conformal_margins(calibration_df, ["a", "b"], level)
        for level in (0.7, 0.9, 0.91)
    ]
    assert margins == [{"a": 7, "b": 70}, {"a": 9, "b": 90}, {}]
