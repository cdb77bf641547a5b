"""Tests for material libraries and enrichment, using handwritten data with sheet headers as column names."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from gelsieve.errors import BadSettingError, MissingColumnError
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.libraries import conform_library
from gelsieve.operators.samples import accepted_samples, enrich, ml_table
from gelsieve.plans.enrichment import enrich_table, publish_libraries
from gelsieve.plans.maintenance import merge_edits, refresh_libraries, initialize_log
from gelsieve.schema import DISTANCES, MONOMER, POLYMER, SOLVENT, Property
from gelsieve.settings import Settings
from gelsieve.sources import files
from gelsieve.sources.outputs import read_published, list_versions
from gelsieve.sources.scratch import checkpointed
from tests.comparing import collect_sorted_tuples

MONOMERS_CSV = """ID,Monomer,Monomer.1,MW,HSP_dD,HSP_dP,HSP_dH
1,mono_a,C=CC(=O)O,72.06,18,10,8
2,mono_b,C=CC(N)=O,unknown,16,8,7
2,mono_b_repeat,,99,1,1,1
2.7,mono_b_fraction,,99,1,1,1
3,mono_c,,130.14,17,,12
x,bad_id,,1,1,1,1
,,,,,,"""
POLYMERS_CSV = """ID,gCP,MW,PDI,HSP_dD,HSP_dP,HSP_dH
10,poly_a,25000,1.8,18,7,4
11,poly_b,40000,2.1,20,13,14"""
SOLVENTS_CSV = """ID,Solvent,Solvent.1, Boiling   Point ,Dielectric,HSP_dD,HSP_dP,HSP_dH
100,solv_a,O,100,80.1,18,7,16
101,solv_b,CS(C)=O,189,46.7,17,10,9"""
LOG_HEADER = (
    "sample#,Monomer,gCP,Solvent,P_A_to_B_wtfrac,P_solids_wt/c,1/0,Vth_V,Lot no. `1`"
)
LOG_CSV = f"""{LOG_HEADER}
h1,1,10,100,0.5,10,1,-0.3,a
h2,1,10,100,0.5004,10.004,1,-0.2,b
h3,tbd,10,100,oops,10,0,0.1,c
h4,2,10,101,0.5015,0.545,0,n.d.,d
h5,3,11,999,0.0625,100,,0.5,e
h6,1.9,11,100,-0.0001,0,0,0.1,f"""


def make_sheet_df(spark, csv_text):
    header, *rows = (line.split(",") for line in csv_text.splitlines())
    records = [
        (row_id, *(cell or None for cell in row)) for row_id, row in enumerate(rows, 1)
    ]
    schema = ", ".join(
        ["row_id long", *(f"c{index} string" for index in range(len(header)))]
    )
    return create_local_dataframe(spark, records[::-1], schema).toDF("row_id", *header)


@pytest.fixture(scope="module")
def materials(spark):
    csv_by_material = {
        MONOMER: MONOMERS_CSV,
        POLYMER: POLYMERS_CSV,
        SOLVENT: SOLVENTS_CSV,
    }
    return {
        m: checkpointed(conform_library(make_sheet_df(spark, text), m))
        for m, text in csv_by_material.items()
    }


def test_library_deduplication_keeps_entire_first_row_per_id(materials):
    assert collect_sorted_tuples(
        materials[MONOMER], "a_id", "a_name", "a_smiles", "a_mw"
    ) == [
        (1, "mono_a", "C=CC(=O)O", 72.06),
        (2, "mono_b", "C=CC(N)=O", None),
        (3, "mono_c", None, 130.14),
    ]


def test_missing_columns_are_null_and_padded_headers_are_matched(materials):
    assert collect_sorted_tuples(materials[POLYMER], "b_smiles") == [(None,), (None,)]
    assert collect_sorted_tuples(materials[SOLVENT], "c_boiling_point") == [
        (100.0,),
        (189.0,),
    ]


def test_error_lists_missing_required_columns(spark, materials):
    with pytest.raises(MissingColumnError, match="material_id"):
        conform_library(make_sheet_df(spark, POLYMERS_CSV).drop("ID"), POLYMER)
    with pytest.raises(MissingColumnError, match="polymer.*solids"):
        enrich(make_sheet_df(spark, LOG_CSV).drop("gCP", "P_solids_wt/c"), materials)


def test_enrichment_computes_expected_ids_and_distances(spark, materials):
    squared_distances = {name: F.round(F.col(name) ** 2, 9) for name in DISTANCES}
    enriched_df = enrich(make_sheet_df(spark, LOG_CSV), materials).withColumns(
        squared_distances
    )
    assert collect_sorted_tuples(
        enriched_df, "sample_id", "formulation_key", "formulation_id", *DISTANCES, "vth"
    ) == [
        ("h1", "1|10|100|0.500|10.00", "9f078965e8dd", 73, 25, 144, -0.3),
        ("h2", "1|10|100|0.500|10.00", "9f078965e8dd", 73, 25, 144, -0.2),
        ("h4", "2|10|101|0.501|0.55", "09d46d96ab5d", 9, 14, 35, None),
        ("h5", "3|11|999|0.062|100.00", "6f6102ee7b38", None, None, None, 0.5),
        ("h6", "1|11|100|-0.000|0.00", "c590613f4f77", 73, 49, 44, 0.1),
    ]


def test_enrichment_is_idempotent(spark, materials):
    enriched_df = enrich(make_sheet_df(spark, LOG_CSV), materials)
    reenriched_df = enrich(
        enriched_df.withColumn("hsp_dist_a_b", F.lit("stale")), materials
    )
    first, second = (
        df.orderBy("row_id").toArrow().to_pylist()
        for df in (enriched_df, reenriched_df)
    )
    assert first == second
    assert first[0]["Lot no. `1`"] == "a"


def test_stale_derived_columns_with_sheet_headers_are_replaced(spark, materials):
    log_df = make_sheet_df(spark, LOG_CSV)
    stale_df = log_df.withColumns(
        dict.fromkeys(["P_solids_r2", "HSP_dist_A_C"], F.lit("todo"))
    )
    expected_df = enrich(log_df, materials)
    refreshed_df = enrich(stale_df, materials)
    assert sorted(refreshed_df.dtypes) == sorted(expected_df.dtypes)


def test_library_column_overwrites_sample_column_with_same_name(spark, materials):
    samples_df = accepted_samples(
        make_sheet_df(spark, LOG_CSV).withColumn("a_mw", F.lit("typed by hand"))
    )
    assert collect_sorted_tuples(ml_table(samples_df, materials), "sample_id", "a_mw")[
        0
    ] == ("h1", 72.06)


def test_settings_change_headers_rounding_ids_and_distances(spark, materials):
    settings = Settings(
        headers={"sample": {"sample_id": "gel#"}},
        properties=(Property("threshold", "Vth_V", 1.0),),
        ratio_decimals=1,
        solids_decimals=0,
        id_digits=32,
        axis_weights=(4, 1, 1),
    )
    log_df = make_sheet_df(spark, LOG_CSV.replace("sample#", "gel#"))
    row = enrich(log_df, materials, settings).filter("sample_id = 'h4'").first()
    assert row.formulation_id == hashlib.md5(b"2|10|101|0.5|1").hexdigest()
    assert (row.hsp_dist_a_b**2, row.threshold) == (pytest.approx(26), None)


def test_typed_columns_are_parsed_like_strings(spark):
    schema = "monomer int, polymer double, solvent long, ratio double, solids float, formable boolean"
    row = accepted_samples(
        create_local_dataframe(spark, [(1, 10.9, 100, 1e-4, 10.0, True)], schema)
    ).first()
    assert (row.formulation_key, row.label) == ("1|10|100|0.000|10.00", 1)


@pytest.mark.parametrize(
    ("ratio", "solids", "fault"),
    [
        ("abc", "5%", "bad_ratio"),
        ("0.5", "", "bad_solids"),
        ("0.5", "-0.01", "solids_range"),
        ("0.5", "100.001", "solids_range"),
    ],
)
def test_strict_mode_fails_before_writing_output(
    spark, materials, tmp_path, ratio, solids, fault
):
    log_df = make_sheet_df(spark, f"{LOG_CSV}\nh7,1,10,100,{ratio},{solids},1,0,g")
    with pytest.raises(BadSettingError, match=fault):
        enrich_table(log_df, materials, str(tmp_path), Settings(strict=True))
    assert not list(tmp_path.iterdir())


def test_strict_mode_quarantines_invalid_keys_and_reruns_overwrite_output(
    spark, materials, tmp_path
):
    for _ in range(2):
        enrich_table(
            make_sheet_df(spark, LOG_CSV),
            materials,
            str(tmp_path),
            Settings(strict=True),
        )
    assert read_published(spark, f"{tmp_path}/enriched").count() == 5
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "monomer", "ratio", "fault") == [
        ("tbd", "oops", "bad_key")
    ]


def make_edits_df(spark, *changes):
    rows = [
        (
            edit_id,
            row_id,
            datetime(2024, 1, day, tzinfo=UTC),
            not solids,
            "1",
            "10",
            "100",
            "1",
            solids,
        )
        for edit_id, row_id, day, solids in changes
    ]
    schema = (
        "edit_id long, row_id long, edited_at timestamp, is_deleted boolean, monomer string, "
        "polymer string, solvent string, ratio string, solids string"
    )
    return create_local_dataframe(spark, rows, schema)


def test_merge_ignores_stale_and_duplicate_edits(spark, materials, tmp_path):
    output_dir = str(tmp_path)
    enrich_table(make_sheet_df(spark, LOG_CSV), materials, output_dir)
    newer_edits = [(1, 1, 5, "11"), (2, 2, 5, None), (3, 4, 5, "999"), (4, 50, 5, "12")]
    older_edits = [(5, 1, 2, "1"), (6, 2, 2, "2"), (7, 4, 2, "3")]
    expected = [(1, 1, 11.0), (5, None, 100.0), (6, None, 0.0), (50, 4, 12.0)]

    def merge_and_collect(batch):
        log_df = merge_edits(make_edits_df(spark, *batch), materials, output_dir)
        return collect_sorted_tuples(log_df, "row_id", "edit_id", "solids")

    assert merge_and_collect(newer_edits) == merge_and_collect(older_edits) == expected
    assert len(list_versions(spark, f"{output_dir}/enriched")) == 2
    assert merge_and_collect(older_edits + newer_edits) == expected
    quarantine_df = read_published(spark, f"{output_dir}/quarantined_edits")
    assert collect_sorted_tuples(quarantine_df, "edit_id", "fault") == [
        (3, "solids_range")
    ]

    enrich_table(make_sheet_df(spark, LOG_CSV), materials, output_dir)
    assert merge_and_collect([*newer_edits, (8, 2, 9, "13")]) == sorted(
        [*expected, (2, 8, 13.0)]
    )


def test_library_refresh_is_idempotent(spark, materials, tmp_path):
    output_dir = str(tmp_path)
    enrich_table(
        make_sheet_df(spark, LOG_CSV),
        publish_libraries(materials, output_dir),
        output_dir,
    )
    cells = [["ID", "HSP_dD", "HSP_dP", "HSP_dH"], ["999", "20", "13", "17"]]
    rows = [("solvent/new.csv", row_no, row) for row_no, row in enumerate(cells, 2)]
    sheets_df = create_local_dataframe(
        spark, rows, "file_path string, row_no int, cells array<string>"
    )

    changed_df = refresh_libraries(sheets_df, output_dir)
    assert collect_sorted_tuples(
        changed_df, "sample_id", "old_dist_b_c", "hsp_dist_b_c"
    ) == [("h5", None, 3.0)]
    assert refresh_libraries(sheets_df, output_dir).isEmpty()
    assert len(list_versions(spark, f"{output_dir}/enriched")) == 2
    solvent_versions = list_versions(spark, f"{output_dir}/libraries/solvent")
    assert [read_published(spark, version).count() for version in solvent_versions] == [
        2,
        3,
    ]


def test_quarantined_edits_persist_across_merges_until_row_is_corrected(
    spark, materials, tmp_path
):
    def merge_batches(subdir, *batches):
        output_dir = f"{tmp_path}/{subdir}"
        initialize_log(make_sheet_df(spark, LOG_CSV), materials, output_dir)
        for batch in batches:
            log_df = merge_edits(make_edits_df(spark, *batch), materials, output_dir)
        return collect_sorted_tuples(log_df, "row_id", "solids"), collect_sorted_tuples(
            read_published(spark, f"{output_dir}/quarantined_edits"), "row_id"
        )

    first_batch = [(1, 1, 5, "999"), (2, 2, 5, "7")]
    second_batch = [(3, 4, 5, "oops")]
    incremental = merge_batches("apart", first_batch, second_batch)
    assert incremental == merge_batches(
        "together", first_batch + second_batch
    ) and incremental[1] == [(1,), (4,)]
    merge_edits(make_edits_df(spark, (4, 1, 6, "8")), materials, f"{tmp_path}/apart")
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/apart/quarantined_edits"), "row_id"
    ) == [(4,)]


def test_single_edit_rewrites_one_bucket_and_failed_merge_leaves_log_intact(
    spark, materials, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("power cut")

    output_dir = str(tmp_path)
    columns = ("row_id", "solids", "formulation_id", *DISTANCES)
    raw_df = make_sheet_df(spark, LOG_CSV)
    edit_df = make_edits_df(spark, (1, 4, 5, "11"))
    initial_rows = collect_sorted_tuples(
        initialize_log(raw_df, materials, output_dir, rows_per_bucket=2), *columns
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "write_json", fail_write)
        merge_edits(edit_df, materials, output_dir)
    assert (
        collect_sorted_tuples(read_published(spark, f"{output_dir}/enriched"), *columns)
        == initial_rows
    )

    expected = [row for row in initial_rows if row[0] != 4] + collect_sorted_tuples(
        enrich(edit_df, materials), *columns
    )
    assert collect_sorted_tuples(
        merge_edits(edit_df, materials, output_dir), *columns
    ) == sorted(expected)
    bucket_counts = [
        len(files.glob_paths(spark, version, "_bucket=*"))
        for version in list_versions(spark, f"{output_dir}/enriched")
    ]
    assert bucket_counts == [4, 1]
