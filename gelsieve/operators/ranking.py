"""Rank samples and formulations by score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.score import weighted_score
from gelsieve.operators.frames import explode_records, first_per_key, lookup_join
from gelsieve.operators.ordering import top_per_group, top_rows, with_rank
from gelsieve.operators.samples import (
    complete,
    with_formulation,
    with_formulation_id,
    with_measured_score,
)
from gelsieve.schema import MATERIAL_KEYS
from gelsieve.settings import DEFAULTS, Settings


def ranking_order(row_key: Sequence[str]) -> list[Column | str]:
    """Return the sort order: descending score, nulls last, with ties broken by ``row_key``."""
    return [F.desc_nulls_last("score"), *row_key]


def rank_by_score(scored_df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Rank all rows by descending score, adding ``rank_no``."""
    return with_rank(scored_df, ranking_order(row_key))


def best_per_scenario(
    samples_df: DataFrame,
    scenarios: Mapping[str, Sequence[str]],
    count: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top samples per scenario, scored on only its properties, in a single scan."""
    scenario_scores = explode_records(
        {
            "scenario": F.lit(scenario),
            "score": weighted_score(
                {n: w for n, w in settings.weights.items() if n in properties}
            ),
        }
        for scenario, properties in scenarios.items()
    )
    # Rank first so that formulation keys are only formatted and hashed for the top rows.
    scored_df = samples_df.select(
        "row_id", *MATERIAL_KEYS, "ratio", "solids", scenario_scores
    ).dropna()
    top_df = top_per_group(scored_df, ["scenario"], [F.desc("score"), "row_id"], count)
    return with_formulation(top_df, settings).select(
        "scenario", "rank_no", "row_id", "formulation_id", "score"
    )


def best_formulations_per_family(
    samples_df: DataFrame,
    polymers_df: DataFrame,
    count: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top formulations per polymer name, by mean score of the replicates that gelled."""
    gelled_df = with_measured_score(complete(samples_df, settings), settings).filter(
        F.col("label") == 1
    )
    means_df = gelled_df.groupBy("formulation_key", "b_id").agg(
        F.count("*").alias("n_samples"), F.avg("score").alias("mean_score")
    )
    families_df = polymers_df.select("b_id", "b_name").filter(
        F.col("b_name").isNotNull()
    )
    # Round so that floating-point summation order does not affect the ranking of near-equal means.
    order_by = [F.round("mean_score", 6).desc(), "formulation_key"]
    top_df = top_per_group(
        lookup_join(means_df, families_df, "b_id", "inner"), ["b_name"], order_by, count
    )
    return with_formulation_id(top_df, settings).select(
        "b_name",
        "rank_no",
        "formulation_key",
        "formulation_id",
        "n_samples",
        "mean_score",
    )


def build_shortlist(scored_df: DataFrame, count: int) -> DataFrame:
    """Return the top-scoring candidates, deduplicated by formulation, with their ``rank_no``."""
    order_by = ["deficit", "row_id"]
    deduplicated_df = first_per_key(
        scored_df.withColumn("deficit", -F.col("score")), ["formulation_key"], order_by
    )
    return top_rows(deduplicated_df, order_by, count).drop("deficit")


def property_contributions(
    samples_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each property's contribution to the scores of complete samples.

    Reports its mean contribution, its share of the total absolute contribution, and the number of
    samples in which it has the largest absolute contribution.
    """
    weights = settings.weights
    contributions_df = complete(samples_df, settings).select(
        *((F.col(name) * weight).alias(name) for name, weight in weights.items())
    )
    magnitudes = F.array(*(F.abs(name) for name in weights))
    total_magnitude = reduce(add, (F.sum(F.abs(name)) for name in weights))
    property_stats = (
        F.struct(
            F.lit(name).alias("property"),
            F.lit(float(weight)).alias("weight"),
            F.avg(name).alias("mean_contribution"),
            F.try_divide(F.sum(F.abs(name)), total_magnitude).alias("share"),
            F.count_if(F.col("dominant") == position).alias("n_dominant"),
        )
        for position, (name, weight) in enumerate(weights.items(), start=1)
    )
    return (
        contributions_df.withColumn(
            "dominant", F.array_position(magnitudes, F.array_max(magnitudes))
        )
        .agg(F.array(*property_stats).alias("report"))
        .select(F.inline("report"))
    )
