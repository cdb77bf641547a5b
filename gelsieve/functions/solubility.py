"""Distances between materials in Hansen solubility space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gelsieve.functions.literals import double
from gelsieve.schema import DISTANCES, Material

EUCLIDEAN_WEIGHTS = (1.0, 1.0, 1.0)

# The standard Hansen distance weights the dispersion term by a factor of four.
HANSEN_WEIGHTS = (4.0, 1.0, 1.0)


def _squared_difference_exprs(first: Material, second: Material) -> list[str]:
    return [
        f"({a} - {b}) * ({a} - {b})"
        for a, b in zip(first.coordinates, second.coordinates)
    ]


def squared_differences(first: Material, second: Material) -> list[Column]:
    """Return the per-axis squared differences between two materials in a row."""
    return [
        F.expr(squared_diff)
        for squared_diff in _squared_difference_exprs(first, second)
    ]


def distance(
    first: Material, second: Material, weights: Sequence[float] = EUCLIDEAN_WEIGHTS
) -> Column:
    """Return the weighted Euclidean distance between two materials, or null if a coordinate is missing."""
    terms = (
        f"{squared_diff} * {double(w)}"
        for squared_diff, w in zip(_squared_difference_exprs(first, second), weights)
    )
    return F.expr(f"sqrt({' + '.join(terms)})")


def pairwise_distances(
    weights: Sequence[float] = EUCLIDEAN_WEIGHTS,
) -> dict[str, Column]:
    """Return the three pairwise distances within a formulation, keyed by column name."""
    return {name: distance(*pair, weights) for name, pair in DISTANCES.items()}


def has_coordinates(material: Material) -> Column:
    """Check whether all three of a material's coordinates are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in material.coordinates))
