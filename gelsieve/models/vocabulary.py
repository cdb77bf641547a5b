"""Vocabularies that map each category to an index (its slot), assigned in code point order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.literals import text, text_array
from gelsieve.models.profiles import GROUP, category_profile, value_counts
from gelsieve.operators.frames import lookup_join, create_local_dataframe
from gelsieve.operators.ordering import with_rank
from gelsieve.sources.scratch import staged

# Count and size limits for inlining a feature's categories as a literal that is shipped with each task.
MAX_IN_MEMORY_CATEGORIES = 2_000
MAX_IN_MEMORY_BYTES = 256 * 1024


@dataclass(frozen=True)
class Categories:
    """The fitted categories of one feature. ``listed`` is None if they exceed the in-memory limits."""

    mode: str
    size: int
    listed: list[str] | None


@dataclass(frozen=True)
class Vocabulary:
    """The categories of each feature column that had a non-null value in training.

    Small category lists are kept in memory. Large ones stay in ``table`` (``column``, ``value``, ``slot``)
    and are looked up with a join, so there is no limit on cardinality.
    """

    columns: dict[str, Categories]
    table: DataFrame | None = None

    @property
    def size(self) -> int:
        return sum(categories.size for categories in self.columns.values())

    def filled(self) -> dict[str, Column]:
        """Return an expression per column that imputes nulls with the training mode."""
        return {
            name: F.expr(f"nvl({name}, {text(c.mode)})")
            for name, c in self.columns.items()
        }

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add `slot_column` for each column. Null and unseen values get the index after the last category."""
        in_memory_slots = {}
        for name, categories in self.columns.items():
            if categories.listed is None:
                lookup_df = self.table.filter(F.col("column") == name).select(
                    "value", "slot"
                )
                joined = lookup_join(
                    rows, lookup_df.toDF(name, slot_column(name)), name
                )
                rows = joined.fillna(categories.size, [slot_column(name)])
            else:
                position_sql = (
                    f"nvl(array_position({text_array(categories.listed)}, {name}), 0)"
                )
                in_memory_slots[slot_column(name)] = F.expr(
                    f"int(pmod({position_sql} - 1, {categories.size + 1}))"
                )
        return rows.withColumns(in_memory_slots)

    def is_known(self, column: str) -> Column:
        """Return whether the column's value was seen in training. Requires `with_slots`."""
        if column not in self.columns:
            return F.lit(False)
        return F.col(slot_column(column)) < self.columns[column].size

    def hot_positions(self, offset: int = 0) -> Column:
        """Return the active one-hot indices across all features, starting at ``offset``. Requires `with_slots`."""
        indices = []
        for name, categories in self.columns.items():
            indices.append(
                F.when(
                    self.is_known(name), F.col(slot_column(name)) + offset
                ).otherwise(-1)
            )
            offset += categories.size
        # Unlike array_compact, array_remove supports codegen, so the slot lookups are compiled too.
        return F.array_remove(F.array(*indices).cast("array<int>"), -1)


def slot_column(column: str) -> str:
    return f"{column}_slot"


def fit_vocabularies(
    rows: DataFrame,
    columns: Sequence[str],
    subsets: Sequence[Column],
    listed_categories: int = MAX_IN_MEMORY_CATEGORIES,
) -> list[Vocabulary]:
    """Fit one vocabulary per training subset."""
    counts = value_counts(rows, columns, "string", subsets).filter(
        F.col("value").isNotNull()
    )
    profiles = {(p.subset, p.feature_no): p for p in category_profile(counts).collect()}
    small_groups = [
        group
        for group, p in profiles.items()
        if p.n_categories <= listed_categories and p.n_bytes <= MAX_IN_MEMORY_BYTES
    ]
    small_group_ids = [
        subset * len(columns) + feature_no for subset, feature_no in small_groups
    ]
    is_small_group = (F.col("subset") * len(columns) + F.col("feature_no")).isin(
        small_group_ids
    )
    values_by_group = {group: [] for group in small_groups}
    for *group, value in sorted(
        counts.filter(is_small_group).select(*GROUP, "value").collect()
    ):
        values_by_group[tuple(group)].append(value)
    large_group_sizes = {
        group: p.n_categories
        for group, p in sorted(profiles.items())
        if group not in values_by_group
    }
    lookup_df = (
        _slot_table(counts.filter(~is_small_group), large_group_sizes, columns)
        if large_group_sizes
        else None
    )

    def build_vocabulary(subset_index: int) -> Vocabulary:
        categories_by_column = {
            columns[feature_no]: Categories(
                p.mode, p.n_categories, values_by_group.get((subset, feature_no))
            )
            for (subset, feature_no), p in sorted(profiles.items())
            if subset == subset_index
        }
        if all(
            categories.listed is not None
            for categories in categories_by_column.values()
        ):
            return Vocabulary(categories_by_column)
        return Vocabulary(
            categories_by_column,
            lookup_df.filter(F.col("subset") == subset_index).drop("subset"),
        )

    return [build_vocabulary(subset_index) for subset_index in range(len(subsets))]


def _slot_table(
    counts: DataFrame, group_sizes: dict[tuple[int, int], int], columns: Sequence[str]
) -> DataFrame:
    """Build the slot lookup table. A value's slot is its global rank minus the first rank in its group."""
    group_offsets, first_rank = [], 1
    for (subset, feature_no), size in group_sizes.items():
        group_offsets.append((subset, feature_no, columns[feature_no], first_rank))
        first_rank += size
    schema = "subset int, feature_no int, column string, first_rank bigint"
    offsets_df = F.broadcast(
        create_local_dataframe(counts.sparkSession, group_offsets, schema)
    )
    slot = (F.col("rank_no") - F.col("first_rank")).cast("int").alias("slot")
    ranked = with_rank(counts, [*GROUP, "value"]).join(offsets_df, GROUP)
    return staged(ranked.select("subset", "column", "value", slot), "categories")
