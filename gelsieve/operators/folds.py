"""Cross-validation folds and class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.ordering import with_rank
from gelsieve.settings import DEFAULTS, Settings


def with_shuffled_fold(
    df: DataFrame,
    row_key: Sequence[str],
    settings: Settings = DEFAULTS,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one, overall and within each stratum.

    Rows are sorted by stratum and a seeded hash of their unique key, then assigned round-robin, so
    the split does not depend on how the input is ordered or partitioned.
    """
    row_hash = F.xxhash64(F.lit(settings.seed), *row_key)
    ranked = with_rank(df, [*strata, row_hash, *row_key], "fold")
    return ranked.withColumn("fold", ((F.col("fold") - 1) % settings.folds).cast("int"))


def fixed_fold(settings: Settings = DEFAULTS) -> Column:
    """Derive the fold from ``row_id`` alone, so assignments stay stable as the log grows."""
    return F.pmod("row_id", F.lit(settings.folds)).cast("int")


def formulation_fold(settings: Settings = DEFAULTS) -> Column:
    """Assign all replicates of a formulation to the same fold by seeded hash. Fold sizes vary."""
    return F.pmod(
        F.xxhash64(F.lit(settings.seed), "formulation_key"), F.lit(settings.folds)
    ).cast("int")


def count_by_label(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the labelled data."""
    return dict(df.groupBy("label").count().collect())


def balanced_class_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a row weight that gives each class equal total weight and sums to the row count."""
    nonzero_counts = {label: count for label, count in class_counts.items() if count}
    weight = F.lit(None).cast("double")
    for label, count in nonzero_counts.items():
        class_weight = sum(nonzero_counts.values()) / (len(nonzero_counts) * count)
        weight = F.when(F.col("label") == label, class_weight).otherwise(weight)
    return weight
