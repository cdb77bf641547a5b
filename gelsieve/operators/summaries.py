"""Aggregate the log by material, by day and by process window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.dates import utc_date
from gelsieve.functions.statistics import label_counts, sums
from gelsieve.operators.frames import union_by_name
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.medians import exact_medians
from gelsieve.operators.samples import (
    complete,
    explode_materials,
    parse_samples,
    with_measured_score,
)
from gelsieve.schema import MATERIAL_KEYS
from gelsieve.settings import DEFAULTS, Settings

UNKNOWN_BAND = -1


def gelling_rate_by_band(
    samples_df: DataFrame, distance_step: int, solids_step: int
) -> DataFrame:
    """Compute the gelling rate of labelled samples, binned by ``hsp_dist_b_c`` and solids content."""
    distance_band = F.try_multiply(
        F.floor(F.col("hsp_dist_b_c") / distance_step), F.lit(distance_step)
    )
    n_formed = F.count_if(F.col("label") == 1)
    return samples_df.groupBy(
        F.coalesce(distance_band, F.lit(UNKNOWN_BAND)).alias("distance_band"),
        (F.floor(F.col("solids") / solids_step) * solids_step).alias("solids_band"),
    ).agg(
        F.count("*").alias("n_samples"),
        n_formed.alias("n_formed"),
        (n_formed / F.count("*")).alias("formable_rate"),
        F.count_distinct("formulation_key").alias("n_formulations"),
    )


def summarize_materials(
    samples_df: DataFrame, libraries: Libraries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute usage counts, gelling rate and median score per library material, including unused ones."""
    keys = ["kind", "material_id"]
    usage_df = (
        samples_df.groupBy("formulation_key", *MATERIAL_KEYS)
        .agg(*label_counts())
        .select("*", explode_materials())
        .groupBy(*keys)
        .agg(
            *sums("n_samples", "n_labelled", "n_formed"),
            F.count("*").alias("n_formulations"),
        )
    )
    scored_df = with_measured_score(complete(samples_df, settings), settings)
    medians_df = exact_medians(
        scored_df.select(explode_materials(), "score"), keys, "score"
    )
    materials_df = union_by_name(
        library_df.select(
            F.lit(material.kind).alias("kind"),
            F.col(material.key).alias("material_id"),
            F.col(material.column("name")).alias("material_name"),
        )
        for material, library_df in libraries.items()
    )
    count_columns = ["n_samples", "n_formulations", "n_labelled"]
    return (
        materials_df.join(usage_df, keys, "left")
        .join(medians_df, keys, "left")
        .fillna(0, count_columns)
        .select(
            *materials_df.columns,
            *count_columns,
            F.try_divide("n_formed", "n_labelled").alias("formable_rate"),
            F.col("median").alias("median_score"),
        )
    )


def daily_yield(log_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize logged, rejected, gelled and fully measured rows per UTC day. Supports streaming."""
    is_accepted = F.col("fault").isNull()
    label, score = (F.when(is_accepted, F.col(name)) for name in ("label", "score"))
    n_labelled = F.count(label)
    n_formed = F.count_if(label == 1)
    parsed_df = parse_samples(log_df.filter(F.col("made_at").isNotNull()), settings)
    return (
        with_measured_score(parsed_df, settings)
        .groupBy(utc_date(F.col("made_at")).alias("made_on"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("fault").alias("n_rejected"),
            n_labelled.alias("n_labelled"),
            n_formed.alias("n_formed"),
            F.count(score).alias("n_complete"),
            F.try_divide(n_formed, n_labelled).alias("formable_rate"),
            F.max(score).alias("best_score"),
        )
    )
