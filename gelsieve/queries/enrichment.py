"""Queries that enrich experiments and candidates and update the persisted experiment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators.edits import OLD_DISTANCES, audit_formulation_ids
from gelsieve.operators.frames import with_missing_columns
from gelsieve.plans.enrichment import enrich_table, export_ml_table, publish_libraries
from gelsieve.plans.maintenance import merge_edits, refresh_libraries, initialize_log
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import (
    WITH_EDITS,
    WITH_SAMPLES,
    WITH_SHEETS,
    expand_template,
    library_columns,
    join_libraries_sql,
)
from gelsieve.schema import (
    COMPUTED_COLUMNS,
    DISTANCES,
    LIBRARY_COLUMNS,
    MATERIAL_KEYS,
    MATERIALS,
    PROCESS_SETTINGS,
    PROPERTY_NAMES,
    Material,
)
from gelsieve.sources.scratch import create_scratch_dir

_RECIPE_COLUMNS = ("sample_id", *MATERIAL_KEYS, *PROCESS_SETTINGS, "label")
_SAMPLE_COLUMNS = (
    *_RECIPE_COLUMNS,
    "type_pn",
    *PROPERTY_NAMES,
    "notes",
    *COMPUTED_COLUMNS,
)

LOG_COLUMNS = ("row_id", "source_file", "made_at", *_SAMPLE_COLUMNS)
CANDIDATE_COLUMNS = (
    "row_id",
    "source_file",
    *_RECIPE_COLUMNS,
    "type_pn",
    *COMPUTED_COLUMNS,
)
EXPORT_COLUMNS = ("row_id", *_SAMPLE_COLUMNS, *LIBRARY_COLUMNS)
EDITED_LOG_COLUMNS = (
    "row_id",
    "edit_id",
    *_RECIPE_COLUMNS,
    *PROPERTY_NAMES,
    "formulation_id",
    *DISTANCES,
)


def enrich_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid experiments with formulation IDs and distances, then write and read back the result."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_dir(spark, "enriched-log")
    return enrich_table(data.table("experiments"), data.libraries, output).select(
        *LOG_COLUMNS
    )


ENRICH_EXPERIMENTS_SQL = (
    f"{WITH_SAMPLES} SELECT {expand_template('@', LOG_COLUMNS)} FROM made_table"
)


def enrich_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid candidates the same way as experiments so that the two can be joined."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_dir(spark, "enriched-candidates")
    return enrich_table(data.table("candidates"), data.libraries, output).select(
        *CANDIDATE_COLUMNS
    )


ENRICH_CANDIDATES_SQL = f"{WITH_SAMPLES} SELECT {expand_template('@', CANDIDATE_COLUMNS)} FROM proposed_table"


def ml_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched log with all library columns to CSV and read it back."""
    export_df = DataFolder(spark, data_dir).experiment_table.select(*EXPORT_COLUMNS)
    return export_ml_table(export_df, create_scratch_dir(spark, "ml-table-export"))


ML_TABLE_EXPORT_SQL = f"""{WITH_SAMPLES}
    SELECT * REPLACE ({expand_template("nullif(@, '') AS @", ("sample_id", "type_pn", "notes"))},
                      {expand_template("nullif(@_name, '') AS @_name, nullif(@_smiles, '') AS @_smiles", "abc")})
    FROM (SELECT {expand_template("@", EXPORT_COLUMNS)} FROM made_table)"""


def enriched_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, inserts and deletes into the persisted enriched log and return the result."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_dir(spark, "edited-log")
    initialize_log(data.table("experiments"), data.libraries, output)
    merged_df = merge_edits(data.table("log_edits"), data.libraries, output)
    return with_missing_columns(merged_df, ["edit_id"], "bigint").select(
        *EDITED_LOG_COLUMNS
    )


ENRICHED_LOG_UPSERT_SQL = f"""{WITH_EDITS},
    edited AS (
        SELECT * FROM made ANTI JOIN latest_edits USING (row_id)
        UNION ALL BY NAME SELECT * FROM latest_edits WHERE NOT is_deleted AND fault IS NULL)
    SELECT {expand_template("@", EDITED_LOG_COLUMNS)} FROM ({join_libraries_sql("edited")})"""


def frozen_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each edited sample's original formulation ID with its recomputed ID."""
    data = DataFolder(spark, data_dir)
    return audit_formulation_ids(data.experiments, data.table("log_edits"))


FROZEN_ID_AUDIT_SQL = f"""{WITH_EDITS}
    SELECT row_id, edit_id, made.formulation_id AS frozen_id,
           CASE WHEN NOT is_deleted AND edit.fault IS NULL THEN edit.formulation_id END AS current_id,
           CASE WHEN is_deleted THEN 'deleted' WHEN current_id IS NULL THEN 'invalid'
                WHEN current_id = frozen_id THEN 'same' ELSE 'changed' END AS outcome
    FROM made JOIN latest_edits edit USING (row_id)"""


def library_update_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the library sheets into the libraries and return the samples whose distances changed."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_dir(spark, "library-update")
    initialize_log(
        data.table("experiments"), publish_libraries(data.libraries, output), output
    )
    changed_df = refresh_libraries(data.table("sheet_rows"), output)
    return changed_df.select(
        "row_id", "formulation_id", *OLD_DISTANCES.values(), *DISTANCES
    )


def _updated_library_sql(material: Material) -> str:
    prefix = material.prefix
    return f"""
    {prefix}_newer AS (
        SELECT {library_columns(material)} FROM sheet_library WHERE kind = '{material.kind}'),
    {prefix}_updated AS (
        SELECT * FROM {prefix}_library ANTI JOIN {prefix}_newer USING ({prefix}_id)
        UNION ALL SELECT * FROM {prefix}_newer)"""


_MOVED_SQL = (
    "(before.@ IS NULL) <> (after.@ IS NULL) OR abs(before.@ - after.@) > 0.000001"
)

LIBRARY_UPDATE_REFRESH_SQL = f"""{WITH_SHEETS}, {", ".join(map(_updated_library_sql, MATERIALS))}
    SELECT row_id, before.formulation_id,
           {expand_template("before.hsp_dist_@ AS old_dist_@", ("a_c", "a_b", "b_c"))},
           {expand_template("after.@", DISTANCES)}
    FROM made_table AS before JOIN ({join_libraries_sql("made", "updated")}) AS after USING (row_id)
    WHERE {expand_template(_MOVED_SQL, DISTANCES, " OR ")}"""
