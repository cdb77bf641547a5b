"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in the memory of one task. This module
range-partitions the values instead, uses per-partition row counts to find the partitions that
contain each group's median, and searches only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gelsieve.functions.statistics import midpoint, sums
from gelsieve.operators.ordering import with_range_partition_id
from gelsieve.sources.scratch import checkpointed

# With at most this many distinct values in total, every group fits in a single task's memory.
IN_MEMORY_VALUES = 1_000_000


def exact_medians(rows: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a column for each group with at least one non-null value."""
    values = rows.select(*group_cols, F.col(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy(*group_cols, "value").agg(F.count("*").alias("n"))
    return range_partitioned_medians(counts, group_cols).select(*group_cols, "median")


def medians_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run `range_partitioned_medians` on materialized counts, or ``percentile`` for small inputs."""
    if counts.count() > IN_MEMORY_VALUES:
        return range_partitioned_medians(counts, group_cols)
    return counts.groupBy(*group_cols).agg(
        F.expr("percentile(value, 0.5, n) AS median"), *_min_max_aggregates()
    )


def range_partitioned_medians(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``median``, ``lowest`` and ``highest`` per group from ``value`` and its count ``n``."""
    values = checkpointed(with_range_partition_id(counts, [*group_cols, "value"]))
    group_window = Window.partitionBy(*group_cols)
    group_stats = {
        "n_group": F.sum("n").over(group_window),
        "lowest": F.min("lowest").over(group_window),
        "highest": F.max("highest").over(group_window),
        "n_below": F.lit(0),
    }
    partition_stats = (
        values.groupBy(*group_cols, "slice")
        .agg(*sums("n"), *_min_max_aggregates())
        .withColumns(group_stats)
    )
    median_partitions = _filter_median_ranges(
        partition_stats, group_window.orderBy("slice")
    ).drop("n")
    middle_values = _filter_median_ranges(
        values.join(median_partitions, [*group_cols, "slice"]),
        Window.partitionBy(*group_cols, "slice").orderBy("value"),
    )
    median = midpoint(F.min("value"), F.max("value"))
    return middle_values.groupBy(*group_cols, "lowest", "highest").agg(
        median.alias("median")
    )


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("lowest"), F.max("value").alias("highest")]


def _filter_median_ranges(ranges: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Keep the one or two ranges with at most half of their group below and at most half above."""
    n = F.col("n")
    n_below = F.col("n_below")
    total = F.col("n_group")
    with_offsets = ranges.withColumn(
        "n_below", n_below + F.sum(n).over(ordered_window) - n
    )
    return with_offsets.filter((2 * n_below <= total) & (2 * (n_below + n) >= total))
