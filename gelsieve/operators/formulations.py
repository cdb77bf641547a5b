"""Per-formulation aggregations. The log may be heavily skewed towards a control formulation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.functions.score import argmax_by_score
from gelsieve.functions.statistics import (
    array_mean,
    array_variance,
    label_counts,
    sorted_median,
    variance,
)
from gelsieve.operators.frames import explode_records, lookup_join, union_by_name
from gelsieve.operators.medians import exact_medians
from gelsieve.operators.samples import with_formulation_id, with_measured_score
from gelsieve.schema import MATERIAL_KEYS
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.scratch import staged

# Maximum number of readings per formulation that a task sorts in memory.
MAX_IN_MEMORY_READINGS = 20_000


def build_formulation_catalog(
    samples: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per formulation with replicate counts and a flag for conflicting labels."""
    grouped = samples.groupBy("formulation_key", *MATERIAL_KEYS).agg(
        *label_counts(),
        F.coalesce(F.min("label") < F.max("label"), F.lit(False)).alias("is_disputed"),
        F.count_distinct("crosslink_min").alias("n_crosslink_times"),
        F.min("row_id").alias("first_row_id"),
    )
    return with_formulation_id(grouped, settings).select(
        "formulation_key", "formulation_id", *grouped.columns[1:]
    )


def find_id_collisions(
    experiments: DataFrame, candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the formulations whose short ID collides with that of another formulation."""
    keys = union_by_name(
        samples.select("formulation_key", F.lit(is_experiment).alias("is_made"))
        for samples, is_experiment in ((experiments, True), (candidates, False))
    )
    usage = keys.groupBy("formulation_key").agg(
        F.count_if("is_made").alias("n_experiments"),
        F.count_if(~F.col("is_made")).alias("n_candidates"),
    )
    # Keys are already distinct, so each window partition holds only the keys that share a hash.
    n_keys = F.count("*").over(Window.partitionBy("formulation_id"))
    return (
        with_formulation_id(usage, settings)
        .select(
            "formulation_key",
            "formulation_id",
            n_keys.alias("n_keys"),
            *usage.columns[1:],
        )
        .filter(F.col("n_keys") > 1)
    )


def best_sample_aggregates() -> list[Column]:
    """Return the ``best_score`` and ``best_row_id`` aggregates, breaking ties by lowest row ID."""
    best = argmax_by_score(F.col("score"), "row_id")
    return [best["score"].alias("best_score"), best["row_id"].alias("best_row_id")]


def registry(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate replicate counts, time range and best sample per formulation. Supports streaming."""
    grouped = (
        with_measured_score(samples, settings)
        .groupBy("formulation_key")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(F.col("label") == 1).alias("n_formed"),
            F.min("made_at").alias("first_made_at"),
            F.max("made_at").alias("last_made_at"),
            *best_sample_aggregates(),
        )
    )
    return with_formulation_id(grouped, settings).select(
        "formulation_key", "formulation_id", *grouped.columns[1:]
    )


def with_history(
    candidates: DataFrame, experiments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each candidate with the experiment counts and outcomes for its formulation."""
    history = (
        with_measured_score(experiments, settings)
        .groupBy("formulation_key")
        .agg(*label_counts(), *best_sample_aggregates())
    )
    return (
        lookup_join(candidates, history, "formulation_key")
        .withColumn("is_new", F.col("n_samples").isNull())
        .fillna(0, ["n_samples", "n_labelled", "n_formed"])
    )


def filter_untested(candidates: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the candidates whose formulation does not appear in any experiment."""
    tested_keys = experiments.select("formulation_key").distinct()
    return lookup_join(candidates, tested_keys, "formulation_key", "left_anti")


def compute_replicate_stats(
    samples: DataFrame,
    settings: Settings = DEFAULTS,
    in_memory: int = MAX_IN_MEMORY_READINGS,
) -> DataFrame:
    """Compute summary statistics for each formulation and property with at least two readings.

    Nearly all formulations are small. Their samples are collected into an array before being unpivoted,
    because the aggregation sorts its input and one row per reading takes far more space. Skewed
    formulations with more than ``in_memory`` samples use the distributed `exact_medians` instead.
    """
    key = "formulation_key"
    with_readings = samples.dropna("all", subset=list(settings.targets))
    measured = staged(with_readings.select(key, *settings.targets), "readings")
    group_sizes = measured.groupBy(key).count()
    skewed_keys = staged(
        group_sizes.filter(F.col("count") > in_memory).select(key),
        "crowded-formulations",
    )

    stats = _in_memory_replicate_stats(
        lookup_join(measured, skewed_keys, key, "left_anti"), key, settings.targets
    )
    if not skewed_keys.isEmpty():
        skewed_samples = lookup_join(measured, skewed_keys, key, "left_semi")
        stats = stats.unionByName(
            _distributed_replicate_stats(skewed_samples, key, settings.targets)
        )
    return stats


def _in_memory_replicate_stats(
    samples: DataFrame, key: str, targets: Sequence[str]
) -> DataFrame:
    grouped = (
        samples.repartition(key)
        .groupBy(key)
        .agg(F.collect_list(F.struct(*targets)).alias("samples"))
    )
    unpivot = explode_records(
        {"property": F.lit(name), "values": F.array_compact(F.col("samples")[name])}
        for name in targets
    )
    readings = (
        grouped.filter(F.size("samples") >= 2)
        .select(key, unpivot)
        .filter(F.size("values") >= 2)
    )
    values = F.col("values")
    return readings.withColumn("ordered", F.sort_array(values)).select(
        key,
        "property",
        F.size(values).cast("long").alias("n_readings"),
        array_mean(values).alias("mean_value"),
        sorted_median(F.col("ordered")).alias("median_value"),
        F.sqrt(array_variance(values)).alias("std_value"),
        F.array_min(values).alias("min_value"),
        F.array_max(values).alias("max_value"),
    )


def _distributed_replicate_stats(
    samples: DataFrame, key: str, targets: Sequence[str]
) -> DataFrame:
    group_cols = [key, "property"]
    unpivot = explode_records(
        {"property": F.lit(name), "value": F.col(name)} for name in targets
    )
    readings = samples.select(key, unpivot).filter(F.col("value").isNotNull())
    stats = readings.groupBy(*group_cols).agg(
        F.count("*").alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.sqrt(variance("value")).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = exact_medians(readings, group_cols, "value").withColumnRenamed(
        "median", "median_value"
    )
    return stats.filter(F.col("n_readings") >= 2).join(medians, group_cols)
