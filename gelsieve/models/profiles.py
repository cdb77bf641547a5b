"""Compute preprocessing statistics for multiple training subsets in a single scan.

Cross-validation needs these statistics for every fold. To avoid a scan per fold, the rows are
aggregated into value counts per feature and subset, and all statistics are derived from those counts.
Each subset is a row predicate, identified in the results by its index in the ``subset`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.models.features import Features
from gelsieve.operators.frames import create_local_dataframe, union_by_name
from gelsieve.operators.medians import medians_from_counts
from gelsieve.sources.scratch import checkpointed

GROUP = ["subset", "feature_no"]


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str, subsets: Sequence[Column]
) -> DataFrame:
    """Return the count ``n`` of each ``value``, including null, per ``subset`` and ``feature_no``."""
    subset_flags = {f"in_{index}": condition for index, condition in enumerate(subsets)}
    values = F.posexplode(F.array(*columns).cast(f"array<{data_type}>"))
    return checkpointed(
        df.withColumns(subset_flags)
        .select(*subset_flags, values.alias("feature_no", "value"))
        .groupBy("feature_no", "value")
        .agg(F.array(*(F.count_if(name) for name in subset_flags)).alias("counts"))
        .select("feature_no", "value", F.posexplode("counts").alias("subset", "n"))
        .filter(F.col("n") > 0)
    )


def _row_counts() -> list[Column]:
    n_missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return [F.sum("n").alias("n_rows"), n_missing.alias("n_missing")]


def number_profile(counts: DataFrame) -> DataFrame:
    """Compute the exact ``median``, and the ``mean`` and ``std`` after median imputation, from `value_counts`.

    ``std`` is the population standard deviation. Moments are centred on the median to avoid catastrophic
    cancellation, and scaled by the feature's range to avoid overflow. They are summed as decimals
    so that row order cannot affect rounding, which could otherwise change a tree split.
    """
    # Small enough to broadcast: one row per subset and feature.
    medians_df = F.broadcast(
        medians_from_counts(counts.filter("value IS NOT NULL"), GROUP)
    )

    def moment(power: int) -> Column:
        term = f"n * pow(nvl(try_divide(value - median, span), 0), {power})"
        return F.expr(f"double(sum(try_cast({term} AS DECIMAL(38, 20)))) / sum(n)")

    span, first_moment = F.col("span"), moment(1)
    return (
        counts.join(medians_df, GROUP, "left")
        .withColumn("span", F.col("highest") - F.col("lowest"))
        .groupBy(*GROUP, "median", "span")
        .agg(
            *_row_counts(),
            (F.col("median") + span * first_moment).alias("mean"),
            (span * F.sqrt(moment(2) - first_moment * first_moment)).alias("std"),
        )
        .drop("span")
    )


def category_profile(counts: DataFrame) -> DataFrame:
    """Compute the ``mode`` (the smallest value on ties) and the cardinality from `value_counts`."""
    value = F.col("value")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-F.col("n"), value)))
    return counts.groupBy(*GROUP).agg(
        *_row_counts(),
        most_frequent["value"].alias("mode"),
        F.count(value).alias("n_categories"),
        F.sum(F.octet_length(value)).alias("n_bytes"),
    )


def feature_profile(
    df: DataFrame, features: Features, subsets: Sequence[Column]
) -> DataFrame:
    """Combine the numeric and categorical profiles into a report with one row per ``subset`` and ``feature``."""
    features_df = features.extract(df)
    profile_specs = (
        (number_profile, features.number_columns, "double"),
        (category_profile, features.category_columns, "string"),
    )
    reports = []
    for profile_fn, columns, data_type in profile_specs:
        keys = [
            (s, i, name) for s in range(len(subsets)) for i, name in enumerate(columns)
        ]
        keys_df = create_local_dataframe(
            df.sparkSession, keys, "subset int, feature_no int, feature string"
        )
        profile_df = profile_fn(
            value_counts(features_df, list(columns.values()), data_type, subsets)
        )
        count_cols = [name for name in profile_df.columns if name.startswith("n_")]
        reports.append(keys_df.join(profile_df, GROUP, "left").fillna(0, count_cols))
    return union_by_name(reports).drop("feature_no", "n_bytes")
