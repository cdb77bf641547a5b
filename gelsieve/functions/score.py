"""Weighted score expressions for ranking samples."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gelsieve.functions.literals import double, quoted


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Compute the weighted sum of unscaled columns in the given order, or null if any is null."""
    terms = (f"{quoted(name)} * {double(weight)}" for name, weight in weights.items())
    return F.expr(" + ".join([double(0), *terms]))


def has_all_targets(targets: Iterable[str]) -> Column:
    """Check whether all of a sample's target properties are non-null."""
    return F.expr(
        " AND ".join(["true", *(f"{quoted(name)} IS NOT NULL" for name in targets)])
    )


def argmax_by_score(score: Column, *tie_breakers: Column | str) -> Column:
    """Aggregate to a struct of the highest ``score`` and its row's tie-breakers, compared ascending.

    Returns null if all scores in the group are null. Unlike a ranking window, this supports
    map-side partial aggregation.
    """
    sort_key = F.struct(
        (-score).alias("negated_score"), *tie_breakers, score.alias("score")
    )
    return F.min(F.when(score.isNotNull(), sort_key))
