"""Spreadsheet ingestion queries for uploaded workbooks and sheets exported as text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators.samples import enrich
from gelsieve.operators.sheet_roles import column_roles
from gelsieve.operators.sheets import Sheets
from gelsieve.plans.enrichment import (
    enrich_log_workbooks,
    ingest_workbooks,
    merge_library_sheets,
    republish_sheets,
    union_log_sheets,
)
from gelsieve.plans.stored_ids import audit_stored_ids
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import (
    WITH_SHEETS,
    expand_template,
    join_libraries_sql,
    string_literals,
)
from gelsieve.schema import (
    COMPUTED_COLUMNS,
    DESCRIPTORS,
    MATERIAL_KEYS,
    PROCESS_SETTINGS,
    PROPERTIES,
    PROPERTY_NAMES,
    SAMPLE_KINDS,
)
from gelsieve.settings import COMPUTED_HEADERS
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import read_table

_ORIGIN_COLUMNS = ("file_path", "row_no")
_PROPERTY_HEADERS_SQL = string_literals(prop.header for prop in PROPERTIES)

ENRICHED_SHEET_COLUMNS = (
    *_ORIGIN_COLUMNS,
    "sample_id",
    *MATERIAL_KEYS,
    *COMPUTED_COLUMNS,
    "extra_cells",
)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty cells from the first worksheet of each readable workbook."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return ingest_workbooks(workbooks, create_scratch_dir(spark, "workbook-cells"))


def enrich_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the log workbooks that pass validation into a single enriched log."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return enrich_log_workbooks(
        workbooks, create_scratch_dir(spark, "enriched-workbooks")
    ).select(
        *_ORIGIN_COLUMNS,
        "sample_id",
        *MATERIAL_KEYS,
        *PROCESS_SETTINGS,
        "label",
        "type_pn",
        *PROPERTY_NAMES,
        *COMPUTED_COLUMNS,
    )


def sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's columns with their raw headers and normalized names."""
    columns = Sheets(read_table(spark, data_dir, "sheet_rows")).columns()
    return columns.select(
        "file_path", "col_no", "raw_header", "column_name", "n_filled"
    )


SHEET_HEADERS_SQL = f"""{WITH_SHEETS}
    SELECT file_path, col_no, raw_header, column_name, n_filled FROM sheet_columns"""


def sheet_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run validation and report each sheet's size, missing required columns and status."""
    return (
        Sheets(read_table(spark, data_dir, "sheet_rows")).check().drop("n_rows_taken")
    )


SHEET_SCHEMA_CHECK_SQL = f"""{WITH_SHEETS}
    SELECT file_path, kind, coalesce(len(names), 0)::INT AS n_columns,
           coalesce(n_data_rows, 0) AS n_data_rows, missing_required,
           len(list_intersect(coalesce(names, []), [{_PROPERTY_HEADERS_SQL}]))::INT
               AS n_property_columns,
           verdict
    FROM sheet_verdicts LEFT JOIN (
        SELECT file_path, count(DISTINCT row_no) AS n_data_rows FROM named_cells GROUP BY ALL)
    USING (file_path)"""


def sheet_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the training role of each column in the log sheets that pass validation."""
    roles = column_roles(
        Sheets(read_table(spark, data_dir, "sheet_rows"), kinds=["log"])
    )
    return roles.select(
        "file_path", "col_no", "column_name", "column_role", "n_filled", "n_numbers"
    )


SHEET_COLUMN_ROLES_SQL = f"""{WITH_SHEETS}
    SELECT file_path, col_no, column_name,
           CASE WHEN column_name = '1/0' THEN 'label'
                WHEN column_name IN ({_PROPERTY_HEADERS_SQL}) THEN 'target'
                WHEN column_name IN ('sample#', 'formulation_id') OR suffix(column_name, '_smiles')
                    THEN 'excluded'
                WHEN n_numbers = n_filled OR column_name IN (
                    'Monomer', 'gCP', 'Solvent', 'P_A_to_B_wtfrac', 'P_crosslink_time_min',
                    'P_solids_wt/c', {string_literals(COMPUTED_HEADERS.values())}) THEN 'numeric'
                ELSE 'categorical' END AS column_role,
           n_filled, n_numbers
    FROM sheet_columns JOIN sheet_verdicts USING (file_path) WHERE kind = 'log' AND verdict = 'ok'"""


def log_sheets_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union log sheets of all layouts into one raw log, keeping unknown columns as extra cells."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return union_log_sheets(sheet_rows, create_scratch_dir(spark, "stacked-log"))


LOG_SHEETS_UNION_SQL = f"""{WITH_SHEETS}
    SELECT * EXCLUDE (kind) FROM sheet_samples WHERE kind = 'log' AND file_path IN (
        SELECT file_path FROM sheet_verdicts WHERE verdict <> 'missing_column')"""


def library_sheets_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate materials across all labs' library sheets, keeping the first entry and its source location."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return merge_library_sheets(
        sheet_rows, create_scratch_dir(spark, "merged-libraries")
    ).select(
        "kind",
        "material_id",
        "material_name",
        "smiles",
        *DESCRIPTORS,
        *_ORIGIN_COLUMNS,
        "n_entries",
    )


LIBRARY_SHEETS_MERGE_SQL = f"{WITH_SHEETS} SELECT * FROM sheet_library"


def reenrich_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sheets with refreshed computed columns, then re-enrich the published version."""
    data = DataFolder(spark, data_dir)
    output = create_scratch_dir(spark, "enriched-sheets")
    published = republish_sheets(data.table("sheet_rows"), data.libraries, output)
    samples = Sheets(published).samples(SAMPLE_KINDS)
    return enrich(samples, data.libraries).select(*ENRICHED_SHEET_COLUMNS)


REENRICH_SHEETS_SQL = f"""{WITH_SHEETS},
    taken AS (
        SELECT * FROM parsed_sheet_samples WHERE fault IS NULL
        AND file_path IN (SELECT file_path FROM sheet_verdicts WHERE verdict = 'ok'))
    SELECT {expand_template("@", ENRICHED_SHEET_COLUMNS)} FROM ({join_libraries_sql("taken")})"""


def stored_id_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether the formulation IDs stored in sheets and workbooks still match their row values."""
    sheets_by_source = {
        "sheet_rows": Sheets(
            read_table(spark, data_dir, "sheet_rows"), kinds=SAMPLE_KINDS
        ),
        "workbooks": Sheets.from_workbooks(
            read_table(spark, data_dir, "workbooks"), kinds=SAMPLE_KINDS
        ),
    }
    return audit_stored_ids(
        sheets_by_source, output or create_scratch_dir(spark, "stored-id-audit")
    )
