"""Jobs that ingest raw logs, candidates, sheets and workbooks and publish enriched tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.errors import InputError
from gelsieve.functions.literals import quoted
from gelsieve.operators.extras import flatten_extra_cells
from gelsieve.operators.libraries import Libraries, split_by_kind
from gelsieve.operators.samples import (
    accepted_samples,
    enrich,
    ml_table,
    rejected_samples,
    require_valid_process_settings,
    drop_library_columns,
)
from gelsieve.operators.sheet_rewriting import enriched_sheet_rows
from gelsieve.operators.sheets import Sheets
from gelsieve.schema import LIBRARY_KINDS, SAMPLE_KINDS, SHEET_KINDS
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files
from gelsieve.sources.outputs import publish_csv, publish_table, read_csv_export
from gelsieve.sources.scratch import staged
from gelsieve.sources.workbooks import (
    of_kinds,
    typed_cells,
    unreadable_files,
    workbook_rows,
)

# Output paths, relative to each job's output directory.
CELLS = "cells"
ENRICHED = "enriched"
ENRICHED_SHEETS = "enriched_sheets"
LIBRARIES = "libraries"
ML_TABLE = "ml_table_merged"
QUARANTINE = "quarantine"
RAW_LOG = "raw_log"
REJECTED_SHEETS = "refused"


def publish_all(output_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish tables concurrently under ``output_dir`` and return them reloaded from storage."""
    writers = [
        partial(publish_table, df, files.join(output_dir, name))
        for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, writers)))


def enrich_table(
    raw_df: DataFrame,
    libraries: Libraries,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich log or candidate rows and return the published table.

    Invalid rows are quarantined with their raw values. In strict mode, an invalid process setting
    fails the job before anything is written.
    """
    if settings.strict:
        require_valid_process_settings(raw_df, settings)
    tables = {
        ENRICHED: enrich(raw_df, libraries, settings),
        QUARANTINE: rejected_samples(raw_df, settings),
    }
    return publish_all(output_dir, tables)[ENRICHED]


def prepare_ml_table(
    raw_df: DataFrame,
    libraries: Libraries,
    output_dir: str,
    settings: Settings = DEFAULTS,
    extend: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Materialize the ML table for a training or ranking job, including columns added by ``extend``.

    Also validates and publishes like `enrich_table`, skipping the enriched table if
    ``write_enriched`` is disabled.
    """
    if settings.strict:
        require_valid_process_settings(raw_df, settings)
    ml_df = ml_table(accepted_samples(raw_df, settings), libraries, settings)
    staged_df = staged(extend(ml_df), "ml-table")
    tables = {QUARANTINE: rejected_samples(raw_df, settings)}
    if settings.write_enriched:
        tables[ENRICHED] = staged_df.select(
            *map(quoted, drop_library_columns(ml_df).columns)
        )
    publish_all(output_dir, tables)
    return staged_df


def export_ml_table(
    ml_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export an ML table as CSV and return it reloaded from storage."""
    flattened_df = flatten_extra_cells(ml_df, settings)
    path = publish_csv(flattened_df, files.join(output_dir, ML_TABLE))
    return read_csv_export(ml_df.sparkSession, path, flattened_df.schema)


def publish_rejected_sheets(
    rejected_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Publish rejected sheets with their reasons. In strict mode, raise `InputError` if there are any."""
    if settings.strict and (first_rejected := rejected_df.orderBy("file_path").first()):
        raise InputError(
            f"{first_rejected.file_path} is refused: {first_rejected.verdict}"
        )
    publish_table(rejected_df, files.join(output_dir, REJECTED_SHEETS))


def load_workbooks(
    workbooks_df: DataFrame, kind: str, output_dir: str, settings: Settings = DEFAULTS
) -> tuple[Sheets, Libraries]:
    """Decode and validate the library workbooks and the "log" or "candidate" workbooks."""
    sheets = Sheets.from_workbooks(workbooks_df, settings, (*LIBRARY_KINDS, kind))
    merged_df, _ = run_concurrently(
        workbooks_df.sparkSession,
        [
            partial(staged, sheets.merged_library(), "sheet-libraries"),
            lambda: publish_rejected_sheets(sheets.refused(), output_dir, settings),
        ],
    )
    return sheets, split_by_kind(merged_df)


def enrich_log_workbooks(
    workbooks_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one enriched log from log workbooks, looking up materials in the library workbooks."""
    sheets, libraries = load_workbooks(workbooks_df, "log", output_dir, settings)
    return enrich_table(sheets.samples(["log"]), libraries, output_dir, settings)


def ingest_workbooks(
    workbooks_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the non-empty cells of all workbooks as one table, and record the unreadable files."""
    rows_df = staged(
        workbook_rows(of_kinds(workbooks_df, SHEET_KINDS), settings.tab),
        "workbook-rows",
    )
    unreadable_df = unreadable_files(rows_df).withColumn("verdict", F.lit("unreadable"))
    return publish_all(
        output_dir, {CELLS: typed_cells(rows_df), REJECTED_SHEETS: unreadable_df}
    )[CELLS]


def union_log_sheets(
    sheet_rows_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the union of all log sheets that have the required columns, including invalid rows."""
    sheets = Sheets(sheet_rows_df, settings, ["log"])
    raw_log_df = sheets.samples(["log"], validated=False)
    return publish_all(
        output_dir, {RAW_LOG: raw_log_df, REJECTED_SHEETS: sheets.lacking_columns()}
    )[RAW_LOG]


def publish_libraries(libraries: Libraries, output_dir: str) -> Libraries:
    """Publish a new version of each library table and return the libraries reloaded from storage."""
    published = publish_all(
        files.join(output_dir, LIBRARIES), {m.kind: df for m, df in libraries.items()}
    )
    return {material: published[material.kind] for material in libraries}


def merge_library_sheets(
    sheet_rows_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one merged library per kind and return the deduplicated entries with their provenance."""
    sheets = Sheets(sheet_rows_df, settings, LIBRARY_KINDS)
    publish_rejected_sheets(sheets.lacking_columns(), output_dir, settings)
    merged_df = staged(sheets.merged_library(), "sheet-libraries")
    publish_libraries(split_by_kind(merged_df), output_dir)
    return merged_df


def republish_sheets(
    sheet_rows_df: DataFrame,
    libraries: Libraries,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a new version of the log and candidate sheets with refreshed computed columns.

    The output keeps the input layout, including banner rows, so it is valid input for this job.
    """
    sheets = Sheets(sheet_rows_df, settings, SAMPLE_KINDS)
    publish_rejected_sheets(sheets.refused(), output_dir, settings)
    return publish_table(
        enriched_sheet_rows(sheets, libraries), files.join(output_dir, ENRICHED_SHEETS)
    )
