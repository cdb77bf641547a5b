"""Tests for workbook decoding and the sheet rules applied to decoded cells."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gelsieve.errors import InputError
from gelsieve.functions.cells import MISSING_MARKERS
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.plans.enrichment import (
    enrich_log_workbooks,
    ingest_workbooks,
    republish_sheets,
)
from gelsieve.queries import sheets, sql, streams
from gelsieve.queries.folder import DataFolder
from gelsieve.schema import MATERIALS
from gelsieve.settings import Settings
from gelsieve.sources.outputs import read_published, list_versions
from tests import awkward
from tests.comparing import assert_tables_equal, run_sql, collect_sorted_tuples
from tests.spreadsheets import scan_cells, build_workbook, build_workbook_from_xml

SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> 007 </t></si>'
    "<si><r><t>rich</t></r><r><t> &amp; joined</t></r><rPh><t>hint</t></rPh></si>"
    "<si><t>N/A</t></si>"
)
FIRST_TAB_XML = """
<row r="2">
  <c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>
  <c r="D2"/><c r="E2" t="e"><v>#DIV/0!</v></c><c r="AB2"><f>1/4</f><v>2.5E-1</v></c>
</row>
<row r="5">
  <c r="C5" t="b"><v>1</v></c><c t="str"><f>LOWER("P")</f><v>p</v></c><c><f>1+1</f></c>
</row>
<row><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c><c t="b"><v>false</v></c></row>"""
TWO_TAB_WORKBOOK = build_workbook_from_xml(
    {"Data": FIRST_TAB_XML, "Other": "<row><c><v>9</v></c></row>"}, SHARED_STRINGS_XML
)


def make_uploads_df(spark, contents):
    return create_local_dataframe(
        spark, contents.items(), "file_path string, file_bytes binary"
    )


@pytest.fixture(scope="module")
def scanned(medium_data):
    files = pq.read_table(f"{medium_data}/workbooks.parquet").to_pylist()
    return {file["file_path"]: scan_cells(file["file_bytes"]) for file in files}


@pytest.fixture(scope="module")
def scanned_as_sheets(scanned, tmp_path_factory):
    """Return a data folder with a sheet_rows table built from the brute-force workbook scan."""
    rows = {}
    for path, cells in scanned.items():
        for (row_no, col_no), (text, _) in (cells or {}).items():
            rows.setdefault((path, row_no), [None] * 60)[col_no - 1] = text
    sheet_rows = [
        {"file_path": path, "row_no": row_no, "cells": cells}
        for (path, row_no), cells in rows.items()
    ]
    return awkward.write_tables(
        tmp_path_factory.mktemp("scanned"), {"sheet_rows": sheet_rows}
    )


def test_corrupt_files_are_reported_and_yield_no_cells(spark, tmp_path):
    # Synthetic files, deliberately corrupted for this test.
    corrupt_files = {
        "log/cut off": TWO_TAB_WORKBOOK[:-30],
        "log/empty": b"",
        "log/flipped": TWO_TAB_WORKBOOK.replace(b"<v>9</v>", b"<v>8</v>"),
        "log/not closed": build_workbook_from_xml(
            {"Data": "<row><c><v>1</v></c></row><row>"}
        ),
        "log/text": b"ID,MW\n1,2\n",
    }
    valid_files = {
        "log/blank": build_workbook([]),
        "log/good": build_workbook([[1]]),
        "misc/other": build_workbook([[2]]),
    }
    cells_df = ingest_workbooks(
        make_uploads_df(spark, corrupt_files | valid_files), str(tmp_path)
    )
    assert collect_sorted_tuples(cells_df, "file_path") == [("log/good",)]
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/refused"), "file_path"
    ) == list(zip(corrupt_files))


def test_ingest_matches_brute_force_scan(spark, medium_data, scanned):
    expected = sorted(
        (
            path,
            *position,
            None if is_number else text,
            float(text) if is_number else None,
        )
        for path, cells in scanned.items()
        for position, (text, is_number) in (cells or {}).items()
        if text not in MISSING_MARKERS
    )
    assert collect_sorted_tuples(sheets.workbook_ingest(spark, medium_data)) == expected


def test_enriched_workbooks_match_reference_sql(spark, medium_data, scanned_as_sheets):
    actual = sheets.enrich_workbooks(spark, medium_data).toArrow()
    library_ctes = (
        f"{m.prefix}_own AS "
        f"(SELECT {sql.library_columns(m)} FROM sheet_library WHERE kind = '{m.kind}')"
        for m in MATERIALS
    )
    reference_sql = f"""{sql.WITH_SHEETS}, {", ".join(library_ctes)},
        taken AS (
            SELECT * FROM parsed_sheet_samples WHERE fault IS NULL AND kind = 'log'
            AND file_path IN (SELECT file_path FROM sheet_verdicts WHERE verdict = 'ok'))
        SELECT {", ".join(actual.column_names)} FROM ({sql.join_libraries_sql("taken", "own")})"""
    assert len(actual) > 500
    assert_tables_equal(actual, run_sql(reference_sql, scanned_as_sheets))


def test_intake_ledger_matches_reference_sql(
    spark, medium_data, scanned, scanned_as_sheets
):
    unreadable_paths = [path for path, cells in scanned.items() if cells is None]
    reference_sql = f"""{sql.WITH_SHEETS},
        usable AS (
            SELECT file_path FROM parsed_sheet_samples WHERE fault IS NULL
            UNION ALL SELECT file_path FROM named_cells WHERE kind NOT IN ('log', 'candidate')
                AND column_name = 'ID' AND {sql.material_id("cell")} IS NOT NULL)
        SELECT file_path, kind, verdict,
               (SELECT count(DISTINCT row_no) FROM named_cells WHERE file_path = v.file_path)
                   AS n_data_rows,
               (SELECT count(*) FROM usable WHERE file_path = v.file_path AND verdict = 'ok')
                   AS n_rows_taken
        FROM sheet_verdicts v
        UNION ALL SELECT path, split_part(path, '/', 1), 'unreadable', NULL, 0
        FROM (SELECT unnest([{sql.string_literals(unreadable_paths)}]::VARCHAR[]) AS path)"""
    ledger = streams.stream_workbook_intake(spark, medium_data).toArrow()
    assert_tables_equal(ledger, run_sql(reference_sql, scanned_as_sheets))


def test_strict_mode_error_identifies_rejected_workbook(spark, tmp_path):
    contents = {"log/a.xlsx": build_workbook(awkward.SHEETS["log/bad solids.csv"])}
    with pytest.raises(InputError, match="log/a.xlsx is refused: bad_solids"):
        enrich_log_workbooks(
            make_uploads_df(spark, contents), str(tmp_path), Settings(strict=True)
        )
    assert not list(tmp_path.iterdir())


def test_republish_sheets_is_idempotent(spark, awkward_data, tmp_path):
    data = DataFolder(spark, awkward_data)
    first_df = republish_sheets(data.table("sheet_rows"), data.libraries, str(tmp_path))
    second_df = republish_sheets(first_df, data.libraries, str(tmp_path))
    assert len(list_versions(spark, f"{tmp_path}/enriched_sheets")) == 2
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)

    stale_sheet = {
        row_no: cells
        for path, row_no, cells in collect_sorted_tuples(first_df)
        if path == "log/stale.csv"
    }
    assert stale_sheet[2][-4:] == [
        "P_A_to_B_wtfrac_r3",
        "P_solids_r2",
        "HSP_dist_A_B",
        "HSP_dist_B_C",
    ]
    assert (
        stale_sheet[5][0] is None
        and len(stale_sheet[5][1]) == 12
        and stale_sheet[4][8] == "older"
    )
