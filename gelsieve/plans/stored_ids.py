"""Compare formulation IDs stored in sheets with recomputed IDs, without modifying the sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.frames import lookup_join, union_by_name
from gelsieve.operators.samples import parse_samples
from gelsieve.operators.sheets import Sheets
from gelsieve.plans.enrichment import publish_all
from gelsieve.sources.scratch import staged

CHANGED_IDS = "changed_ids"
NOT_AUDITED = "not_audited"


def audit_stored_ids(sheets_by_origin: Mapping[str, Sheets], output: str) -> DataFrame:
    """Return an audit record for each data row of the log and candidate sheets that store IDs.

    ``outcome`` is "invalid" if the row fails validation, otherwise "missing", "same" or "changed".
    ``n_keys`` counts the distinct formulations that share the row's stored ID across all files.
    Changed rows and the list of skipped files, with reasons, are written to ``output``.
    """
    is_valid = F.isnull("fault")
    stored_id = F.col("stored_id")
    parsed_df = union_by_name(
        parse_samples(sheets.rows_with_stored_ids(), sheets.settings).select(
            F.lit(origin).alias("origin"),
            "file_path",
            "row_no",
            stored_id,
            F.when(is_valid, F.col("formulation_id")).alias("computed_id"),
            F.when(is_valid, F.col("formulation_key")).alias("key"),
        )
        for origin, sheets in sheets_by_origin.items()
    )
    staged_df = staged(parsed_df, "stored-ids")
    key_counts_df = (
        staged_df.filter(stored_id.isNotNull())
        .groupBy(stored_id)
        .agg(F.count_distinct("key").alias("n_keys"))
    )
    outcome = (
        F.when(F.isnull("computed_id"), "invalid")
        .when(stored_id.isNull(), "missing")
        .when(stored_id == F.col("computed_id"), "same")
        .otherwise("changed")
    )
    audit_df = lookup_join(staged_df, key_counts_df, "stored_id").select(
        "origin",
        "file_path",
        "row_no",
        stored_id,
        "computed_id",
        outcome.alias("outcome"),
        "n_keys",
    )
    skipped_df = union_by_name(
        sheets.without_stored_ids().withColumn("origin", F.lit(origin))
        for origin, sheets in sheets_by_origin.items()
    )
    publish_all(
        output,
        {CHANGED_IDS: audit_df.filter("outcome = 'changed'"), NOT_AUDITED: skipped_df},
    )
    return audit_df
