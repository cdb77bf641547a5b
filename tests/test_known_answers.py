"""Check reports for a synthetic nine-sample dataset against hand-calculated expected rows."""

from __future__ import annotations

import hashlib
from datetime import timedelta

import pytest

from gelsieve.queries import (
    baselines,
    enrichment,
    features,
    formulations,
    libraries,
    quality,
    ranking,
    sheets,
)
from gelsieve.schema import DESCRIPTORS, PROPERTY_NAMES
from tests import awkward
from tests.comparing import is_close, collect_sorted_tuples

A = "1|10|100|0.500|10.00"
B = "1|11|100|0.500|100.00"
C = "2|10|100|-0.000|14.99"
D = "2|10|999|0.000|10.00"
NOTE = ' a "note",\\\né '


def hash_key(key: str) -> str:
    return hashlib.md5(key.encode()).hexdigest()[:12]


def library(*entries: tuple) -> list[dict]:
    """Build material rows where hsp_dd is the only varying descriptor, so distances are absolute differences."""
    columns = ("material_id", "material_name", "hsp_dd")
    return [
        dict.fromkeys(DESCRIPTORS, "1") | dict(zip(columns, entry), row_id=i)
        for i, entry in enumerate(entries, 1)
    ]


def sample(row_id: int, csv_row: str, **overrides) -> dict:
    columns = (
        "monomer",
        "polymer",
        "solvent",
        "ratio",
        "crosslink_min",
        "solids",
        "formable",
    )
    cells = {
        name: None if cell == "-" else cell
        for name, cell in zip(columns, csv_row.split(","))
    }
    return (
        dict.fromkeys(PROPERTY_NAMES, 0.0)
        | {"row_id": row_id, "source_file": "f1", "type_pn": "p"}
        | cells
        | overrides
    )


def edit(edit_id: int, row_id: int, day: int, csv_row: str = "") -> dict:
    return sample(
        row_id,
        csv_row,
        edit_id=edit_id,
        edited_at=awkward.BASE_TIMESTAMP + timedelta(day),
        is_deleted=not csv_row,
    )


SHEET = [
    [*awkward.LOG_HEADER, "1/0", "Vth_V", "x_smiles", "Oven", "Who"],
    ["s1", "1", "10", "100", "0.5", "10", "1", "2", "C", "80", "7"],
    ["s2", "x", "10", "100", "0.5", "10", "yes", "NA", "C", None, "Ann"],
]
LAB_TABLES = {
    "monomers": library(
        ("1", "m1", "0"),
        ("2", "m2", None),
        ("1.0", "m1", "0.0"),
        ("2", "m2", "5"),
        ("new", "m3", "1"),
    ),
    "polymers": library(("10", "P", "3"), ("11", "P", "8")),
    "solvents": library(("100", "s", "4"), ("101", "unused", "0")),
    "experiments": [
        sample(1, "1,10,100,0.5,30,10,1", mobility=10.0, notes=NOTE),
        sample(2, "1.0,10,100,0.5004,60,10.0,0", mobility=10.0, notes=""),
        sample(3, "1,10,100,.5,-,10,yes", mobility=None),
        sample(4, "1,11,100,0.5,30,100,1", mobility=20.0, youngs_modulus=40.0),
        sample(5, "2,10,100,-0.0001,30,14.99,1", source_file="f2"),
        sample(6, "2,10,999,0,30,10,0", source_file="f2", mobility=awkward.NAN),
        sample(7, "x,10,100,oops,-,10,-"),
        sample(8, "1,10,100,0.5,30,101,1", source_file="f2"),
        sample(9, "1,10,100,,30,10,1", source_file="f2"),
    ],
    "candidates": [
        sample(1, "1,10,100,0.5,45,10"),
        sample(2, "2,10,999,0,30,10"),
        sample(3, "1,10,101,0.5,30,10", type_pn="n"),
    ],
    "log_edits": [
        edit(1, 1, 1),
        *[edit(2, 1, 1, "1,10,100,0.5001,99,10,0")] * 2,
        edit(3, 2, 1, "1,11,100,0.5,30,100,1"),
        edit(4, 4, 2),
        edit(5, 4, 1, "1,10,100,0.5,30,10,1"),
        edit(6, 5, 1, "2,10,100,0,30,x,1"),
        edit(7, 7, 1, "1,10,100,0.5,30,10,1"),
    ],
    "sheet_rows": [
        {"file_path": "log/a", "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(SHEET, 2)
    ],
}

_MISSING_COLUMNS = (
    "a_hsp_dd c_boiling_point c_dielectric c_hsp_dd c_hsp_dh c_hsp_dp c_name".split()
)
_COLUMN_ROLES = [
    "excluded",
    *["numeric"] * 5,
    "label",
    "target",
    "excluded",
    "numeric",
    "categorical",
]
_FORMULATION_KEYS = {1: A, 2: A, 3: A, 4: B, 5: C, 6: D}
_SCENARIOS = {
    "all": {1: 2.0, 2: 2.0, 4: 0.0, 5: 0.0},
    "electrical": {4: 4.0, 1: 2.0, 2: 2.0, 5: 0.0},
    "mechanical": {1: 0.0, 2: 0.0, 3: 0.0, 5: 0.0, 6: 0.0, 4: -4.0},
}
_RULES = [
    ("hsp_dist_a_b", [2], (0, 0, 2, 1, 0.0, 1 / 3)),
    ("hsp_dist_a_b", [4, 6], (1, 1, 1, 0, 0.5, 1 / 3)),
    ("hsp_dist_a_b", range(8, 21, 2), (2, 1, 0, 0, 0.8, 2 / 3)),
    ("hsp_dist_a_c", [2], (0, 0, 2, 1, 0.0, 1 / 3)),
    ("hsp_dist_a_c", range(4, 21, 2), (2, 1, 0, 0, 0.8, 2 / 3)),
    ("hsp_dist_b_c", [2], (2, 1, 1, 0, 2 / 3, 0.5)),
    ("hsp_dist_b_c", range(4, 21, 2), (3, 1, 0, 0, 6 / 7, 0.75)),
]

# Columns to compare per query. Queries not listed here are compared on all columns.
COMPARED_COLUMNS = {
    ranking.score_contributions: [
        "property",
        "mean_contribution",
        "share",
        "n_dominant",
    ],
    enrichment.ml_table_export: [
        "row_id",
        "ratio",
        "notes",
        "formulation_id",
        "hsp_dist_a_b",
        "c_name",
    ],
}
EXPECTED_ROWS = {
    formulations.formulation_catalog: [
        (A, hash_key(A), 1, 10, 100, 3, 2, 1, True, 2, 1),
        (B, hash_key(B), 1, 11, 100, 1, 1, 1, False, 1, 4),
        (C, hash_key(C), 2, 10, 100, 1, 1, 1, False, 1, 5),
        (D, hash_key(D), 2, 10, 999, 1, 1, 0, False, 1, 6),
    ],
    formulations.candidate_history: [
        (1, hash_key(A), False, 3, 2, 1, 2.0, 1),
        (2, hash_key(D), False, 1, 1, 0, None, None),
        (3, hash_key("1|10|101|0.500|10.00"), True, 0, 0, 0, None, None),
    ],
    formulations.formability_by_distance: [
        (-1, 10, 1, 0, 0.0, 1),
        (0, 10, 3, 2, 2 / 3, 2),
        (4, 100, 1, 1, 1.0, 1),
    ],
    formulations.material_scorecard: [
        ("monomer", 1, "m1", 4, 2, 3, 2 / 3, 2.0),
        ("monomer", 2, "m2", 2, 2, 2, 0.5, 0.0),
        ("polymer", 10, "P", 5, 3, 4, 0.5, 2.0),
        ("polymer", 11, "P", 1, 1, 1, 1.0, 0.0),
        ("solvent", 100, "s", 5, 3, 4, 0.75, 1.0),
        ("solvent", 101, "unused", 0, 0, 0, None, None),
    ],
    libraries.library_discarded_rows: [
        ("monomer", 3, 1, 1, "repeat", []),
        ("monomer", 4, 2, 2, "conflict", ["hsp_dd"]),
        ("monomer", 5, None, None, "no_id", []),
    ],
    quality.validate_source_files: [
        ("f1", 5, 4, 1, 0, 0, 0, "ok", None),
        ("f2", 4, 2, 0, 1, 0, 1, "bad_ratio", 9),
    ],
    quality.numeric_cell_report: [
        ("crosslink_min", 2, 7, 0, 30, 60, None),
        ("formable", 1, 7, 1, 0, 1, "yes"),
        ("monomer", 0, 8, 1, 1, 2, "x"),
        ("polymer", 0, 9, 0, 10, 11, None),
        ("ratio", 0, 7, 2, -0.0001, 0.5004, ""),
        ("solids", 0, 9, 0, 10, 101, None),
        ("solvent", 0, 9, 0, 100, 999, None),
    ],
    quality.unknown_materials: [
        ("monomer", 2, "no_coordinates", 2, 1, 1),
        ("solvent", 999, "unlisted", 1, 1, 1),
    ],
    quality.training_row_counts: [(9, 6, 5, 3, 1, 4, 3, False)],
    quality.property_coverage: [
        ("mobility", 4, 1, 1, 2, 6),
        *((name, 6, 0, 0, 0, 4) for name in PROPERTY_NAMES[1:]),
    ],
    enrichment.frozen_id_audit: [
        (1, 2, hash_key(A), hash_key(A), "same"),
        (2, 3, hash_key(A), hash_key(B), "changed"),
        (4, 4, hash_key(B), None, "deleted"),
        (5, 6, hash_key(C), None, "invalid"),
    ],
    sheets.sheet_column_roles: list(
        zip(
            ["log/a"] * 11,
            range(1, 12),
            SHEET[0],
            _COLUMN_ROLES,
            [*[2] * 7, 1, 2, 1, 2],
            [0, 1, 2, 2, 2, 2, 1, 1, 0, 1, 1],
        )
    ),
    features.candidate_coverage: [
        (1, [], [], [], True),
        (
            2,
            [*_MISSING_COLUMNS, "hsp_dist_a_b", "hsp_dist_a_c", "hsp_dist_b_c"],
            [],
            [],
            False,
        ),
        (3, [], ["c_hsp_dd", "hsp_dist_a_c"], ["c_name", "type_pn"], False),
    ],
    baselines.distance_rule_metrics: [
        (name, cutoff, *metrics)
        for name, cutoffs, metrics in _RULES
        for cutoff in cutoffs
    ],
    baselines.baseline_classifier_leaderboard: [
        ("monomer_rate", None, None, None, 1, True),
        ("polymer_rate", None, None, None, 2, False),
        ("solvent_rate", None, None, None, 3, False),
    ],
    ranking.rank_by_target_subset: [
        (scenario, rank_no, row_id, hash_key(_FORMULATION_KEYS[row_id]), score)
        for scenario, scores in _SCENARIOS.items()
        for rank_no, (row_id, score) in enumerate(scores.items(), 1)
    ],
    ranking.top_formulations_by_polymer: [
        ("P", 1, A, hash_key(A), 1, 2.0),
        ("P", 2, B, hash_key(B), 1, 0.0),
        ("P", 3, C, hash_key(C), 1, 0.0),
    ],
    ranking.score_contributions: [
        (
            name,
            *{"mobility": (2.0, 2 / 3, 4), "youngs_modulus": (-1.0, 1 / 3, 0)}.get(
                name, (0.0, 0.0, 0)
            ),
        )
        for name in PROPERTY_NAMES
    ],
    enrichment.ml_table_export: [
        (1, 0.5, NOTE, hash_key(A), 3.0, "s"),
        (2, 0.5004, None, hash_key(A), 3.0, "s"),
        (3, 0.5, None, hash_key(A), 3.0, "s"),
        (4, 0.5, None, hash_key(B), 8.0, "s"),
        (5, -0.0001, None, hash_key(C), None, "s"),
        (6, 0.0, None, hash_key(D), None, None),
    ],
}


@pytest.fixture(scope="module")
def lab_data(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("lab"), LAB_TABLES)


@pytest.mark.parametrize("data", ["lab_data"])
@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_report_matches_expected_rows(query, result):
    actual = sorted(
        list(row.values())
        for row in result.select(
            COMPARED_COLUMNS.get(query, result.column_names)
        ).to_pylist()
    )
    assert is_close(actual, sorted(map(list, EXPECTED_ROWS[query]))), actual


def test_leaderboard_ranks_perfect_baseline_first_and_breaks_ties_by_name(
    spark, tmp_path
):
    experiments = [
        sample(i, "1,10,100,0.5,30,10,1" if i < 5 else "2,10,100,0.5,30,10,0")
        for i in range(10)
    ]
    leaderboard_df = baselines.baseline_classifier_leaderboard(
        spark, awkward.write_tables(tmp_path, {"experiments": experiments})
    )
    assert collect_sorted_tuples(leaderboard_df) == [
        ("monomer_rate", 1.0, 1.0, 1.0, 1, True),
        ("polymer_rate", 0.5, 0.0, 0.5, 2, False),
        ("solvent_rate", 0.5, 0.0, 0.5, 3, False),
    ]
