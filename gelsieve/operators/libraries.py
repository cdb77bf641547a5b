"""Material libraries: typed lookup tables with one row per ID, built from manually entered lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.cells import to_id, to_number
from gelsieve.operators.frames import (
    first_per_key,
    lookup_join,
    require_columns,
    with_missing_columns,
    with_canonical_names,
)
from gelsieve.schema import MATERIALS, Material
from gelsieve.settings import DEFAULTS, Settings

Libraries = Mapping[Material, DataFrame]

TEXT_FIELDS = ("material_name", "smiles")


def parse_library_entries(
    raw: DataFrame, descriptors: tuple[str, ...], *passthrough_cols: str
) -> DataFrame:
    """Parse the ID and numeric descriptors of each library row. Missing columns become null."""
    typed_cols = {
        "material_id": to_id("material_id"),
        **{name: F.expr(f"string({name})") for name in TEXT_FIELDS},
        **{name: to_number(name) for name in descriptors},
    }
    return (
        with_missing_columns(raw, typed_cols, "string")
        .withColumns(typed_cols)
        .selectExpr(*passthrough_cols, *typed_cols)
    )


def _parse_raw_library(
    raw: DataFrame, material: Material, settings: Settings
) -> DataFrame:
    renamed = with_canonical_names(raw, settings.library_headers(material))
    require_columns(renamed, ("row_id", "material_id"), material.kind)
    return parse_library_entries(renamed, material.descriptors, "row_id")


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    entries_with_id = entries.filter(F.col("material_id").isNotNull())
    return first_per_key(entries_with_id, ["material_id"], ["row_id"])


def _prefix_columns(entries: DataFrame, material: Material) -> DataFrame:
    fields = ("smiles", *material.descriptors)
    names = [material.column(field) for field in ("id", "name", *fields)]
    return entries.select("material_id", "material_name", *fields).toDF(*names)


def conform_library(
    raw: DataFrame, material: Material, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse a library, deduplicate it by ID and add the material's prefix to every column.

    The row with the lowest ``row_id`` is kept as is; its nulls are not filled from later rows.
    """
    return _prefix_columns(
        _deduplicate_entries(_parse_raw_library(raw, material, settings)), material
    )


def split_by_kind(merged: DataFrame) -> dict[Material, DataFrame]:
    """Split a table with one typed entry per ``kind`` and ID into the three libraries."""
    return {
        m: _prefix_columns(merged.filter(F.col("kind") == m.kind), m) for m in MATERIALS
    }


def upsert_library(
    existing: DataFrame, updates: DataFrame, material: Material
) -> DataFrame:
    """Upsert entries by ID. An update replaces the entire existing row, even with null values."""
    return existing.join(updates, material.key, "left_anti").unionByName(updates)


def discarded_rows(
    raw: DataFrame, material: Material, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows `conform_library` drops, with the fields that differ from the retained row."""
    entries = _parse_raw_library(raw, material, settings)
    fields = sorted((*TEXT_FIELDS, *material.descriptors))
    deduplicated = _deduplicate_entries(entries).select(
        "material_id",
        F.col("row_id").alias("kept_row_id"),
        F.struct(*fields).alias("kept"),
    )
    has_id = F.col("material_id").isNotNull()
    differences = (
        F.when(has_id & ~F.col(name).eqNullSafe(F.col("kept")[name]), name)
        for name in fields
    )
    reason = (
        F.when(~has_id, "no_id")
        .when(F.size("differing") > 0, "conflict")
        .otherwise("repeat")
    )
    return (
        lookup_join(entries, deduplicated, "material_id")
        .filter(~F.col("row_id").eqNullSafe(F.col("kept_row_id")))
        .withColumn("differing", F.array_compact(F.array(*differences)))
        .select(
            F.lit(material.kind).alias("kind"),
            "row_id",
            "material_id",
            "kept_row_id",
            reason.alias("reason"),
            "differing",
        )
    )
