"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.frames import (
    explode_records,
    create_local_dataframe,
    union_by_name,
)
from gelsieve.schema import Material

# A theta sketch keeps the 2^14 smallest hashes: exact below that count, 0.8% standard error above.
THETA_SKETCH_BITS = 14


def _percentile_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy for ``rank_error``, with a safety factor of two."""
    return math.ceil(2 / rank_error)


def approx_medians(
    df: DataFrame, features: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute each feature's exact non-null and null counts, and its median within ``rank_error``."""
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_values"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.percentile_approx(
                F.col(name).cast("double"), 0.5, _percentile_accuracy(rank_error)
            ).alias("approx_median"),
        )
        for name in features
    )
    return df.agg(F.array(*feature_stats).alias("report")).select(F.inline("report"))


def estimated_formulation_counts(
    samples_df: DataFrame, materials: Sequence[Material]
) -> DataFrame:
    """Estimate the distinct formulation count per material, with a grand total under kind "all".

    The estimate depends only on the set of formulations, not on row order or duplicates.
    """
    groups = [{"kind": F.lit(m.kind), "material_id": F.col(m.key)} for m in materials]
    groups.append({"kind": F.lit("all"), "material_id": F.lit(0).cast("long")})
    approx_count = F.theta_sketch_estimate(
        F.theta_sketch_agg("key_hash", THETA_SKETCH_BITS)
    )
    hashed_df = samples_df.withColumn("key_hash", F.xxhash64("formulation_key"))
    total_placeholder_df = create_local_dataframe(
        samples_df.sparkSession, [("all", 0)], "kind string, material_id long"
    )
    return (
        union_by_name(
            [
                hashed_df.select("key_hash", explode_records(groups)),
                total_placeholder_df,
            ]
        )
        .groupBy("kind", "material_id")
        .agg(
            F.count("key_hash").alias("n_samples"),
            approx_count.alias("approx_formulations"),
        )
    )


def approx_score_percentiles(
    scored_df: DataFrame, group_column: str, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Compute approximate score percentiles, returning one row per group and ``percent``."""
    probabilities = [percent / 100 for percent in percents]
    cutoffs = F.percentile_approx(
        "score", probabilities, _percentile_accuracy(rank_error)
    )
    return (
        scored_df.filter(F.col("score").isNotNull())
        .groupBy(group_column)
        .agg(
            F.count("*").alias("n_scores"),
            F.map_from_arrays(F.lit(list(percents)), cutoffs).alias("cutoffs"),
        )
        .select(
            group_column, "n_scores", F.explode("cutoffs").alias("percent", "cutoff")
        )
        .select(group_column, "percent", "n_scores", "cutoff")
    )
