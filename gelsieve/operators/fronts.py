"""Pareto fronts: the non-dominated samples across the selected properties."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted
from gelsieve.functions.score import has_all_targets
from gelsieve.operators.frames import lookup_join, unique_column_name
from gelsieve.sources.scratch import staged

POINTS_PER_BLOCK = 10_000


def compute_pareto_front(
    samples: DataFrame,
    weights: Mapping[str, float],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return the non-dominated samples among those with a value for every target.

    A sample is dominated if another is at least as good on all targets and better on one. Targets
    are maximized unless their weight is negative. Tied samples are kept or dropped together.

    Distinct points are hashed into blocks and pruned within each block, repeating while each pass
    at least halves their number. The remaining blocks are then compared pairwise, so even a front
    that contains most of the points never has to fit in a single task.
    """
    if not weights:
        raise ValueError("A front needs at least one target")
    # Adding zero normalizes -0.0 to 0.0.
    objectives = (
        F.col(quoted(name)) * (-1 if weight < 0 else 1) + 0.0
        for name, weight in weights.items()
    )
    point_col = unique_column_name(samples, "point")
    eligible = samples.filter(has_all_targets(weights)).withColumn(
        point_col, F.array(*objectives)
    )

    points = eligible.select(F.col(point_col).alias("point")).distinct()
    prev_n_points = math.inf
    for iteration in count():
        points = staged(points, "contenders")
        n_points = points.count()
        n_blocks = max(1, math.ceil(n_points / points_per_block))
        block_id = F.pmod(F.xxhash64(F.lit(iteration), "point"), F.lit(n_blocks)).cast(
            "int"
        )
        if n_blocks == 1 or 2 * n_points > prev_n_points:
            break
        points = _non_dominated_per_group(points.withColumn("arena", block_id))
        prev_n_points = n_points

    replicated = points.withColumn(
        "rival", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    block_pairs = replicated.select(
        "point", F.sort_array(F.array(block_id, "rival")).alias("arena")
    )
    front = (
        _non_dominated_per_group(block_pairs)
        .groupBy(F.col("point").alias(point_col))
        .count()
    )
    front = staged(front.filter(F.col("count") == n_blocks).drop("count"), "front")
    return lookup_join(eligible, front, point_col, "left_semi").drop(point_col)


def _non_dominated_per_group(points: DataFrame) -> DataFrame:
    """Return the non-dominated points in each ``arena`` group. A group's points must be distinct."""

    def filter_non_dominated(group: pa.Table) -> pa.Table:
        values = pc.list_flatten(group["point"]).to_numpy().reshape(len(group), -1)
        # A dominating point has a higher rank sum, so the first remaining point is never dominated.
        rank_sums = sum(
            np.unique(column, return_inverse=True)[1] for column in values.T
        )
        remaining, front = np.argsort(-rank_sums), []
        while len(remaining):
            front.append(remaining[0])
            remaining = remaining[
                (values[remaining] > values[remaining[0]]).any(axis=1)
            ]
        return group.select(["point"]).take(front)

    return points.groupBy("arena").applyInArrow(
        filter_non_dominated, "point array<double>"
    )
