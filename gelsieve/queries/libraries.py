"""Queries over the monomer, polymer and solvent libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators.frames import union_by_name
from gelsieve.operators.libraries import discarded_rows
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import WITH_SAMPLES, expand_template
from gelsieve.schema import MATERIALS, MONOMER, POLYMER, SOLVENT, Material


def monomer_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed monomer records, deduplicated to the first row per ID."""
    return DataFolder(spark, data_dir).library(MONOMER)


MONOMER_LIBRARY_SQL = f"{WITH_SAMPLES} SELECT * FROM a_library"


def polymer_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed polymer batch records, deduplicated to the first row per ID."""
    return DataFolder(spark, data_dir).library(POLYMER)


POLYMER_LIBRARY_SQL = f"{WITH_SAMPLES} SELECT * FROM b_library"


def solvent_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed solvent records, deduplicated to the first row per ID."""
    return DataFolder(spark, data_dir).library(SOLVENT)


SOLVENT_LIBRARY_SQL = f"{WITH_SAMPLES} SELECT * FROM c_library"


def library_discarded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library rows dropped for a missing or duplicate ID, so that conflicts can be resolved."""
    data = DataFolder(spark, data_dir)
    return union_by_name(discarded_rows(data.table(f"{m.kind}s"), m) for m in MATERIALS)


def _discarded_sql(material: Material) -> str:
    fields = ("material_name", "smiles", *material.descriptors)
    diff_sql = expand_template(
        "CASE WHEN own.@ IS DISTINCT FROM kept.@ THEN '@' END", fields
    )
    return f"""
    SELECT kind, row_id, material_id, kept_row_id,
           CASE WHEN material_id IS NULL THEN 'no_id'
                WHEN len(differing) > 0 THEN 'conflict' ELSE 'repeat' END AS reason, differing
    FROM (
        SELECT '{material.kind}' AS kind, own.row_id, own.material_id, kept.row_id AS kept_row_id,
               if(own.material_id IS NULL, [], list_sort(list_distinct([{diff_sql}]))) AS differing
        FROM {material.prefix}_entries own LEFT JOIN (
            SELECT * FROM {material.prefix}_entries
            QUALIFY row_id = min(row_id) OVER (PARTITION BY material_id)) kept USING (material_id)
        WHERE own.row_id IS DISTINCT FROM kept.row_id)"""


LIBRARY_DISCARDED_ROWS_SQL = WITH_SAMPLES + " UNION ALL ".join(
    map(_discarded_sql, MATERIALS)
)
