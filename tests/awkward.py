"""A small synthetic test dataset covering many edge cases."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gelsieve.schema import MATERIALS, PROPERTY_NAMES

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Synthetic, deliberately malformed cell values.
INVALID_NUMBERS = [
    "",
    " ",
    "0,5",
    "12%",
    "1d",
    "2f",
    "0x10",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "０.５",
    ".",
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a "quoted", split',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "it's ${here}",
    "#first",
    "null",
    "\ufeffmark\x00inside",
    "￮",
    "\U0001f9ea",
    "é",
    "é",
]

LOG_HEADER = [
    "sample#",
    "Monomer",
    "gCP",
    "Solvent",
    "P_A_to_B_wtfrac",
    "P_solids_wt/c",
]


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_ROW_ID_FIELD = ("row_id", pa.int64())
_RECIPE_FIELDS = _string_fields(
    "sample_id", "monomer", "polymer", "solvent", "ratio", "crosslink_min", "solids"
)
_LOG_ROW_FIELDS = [
    *_string_fields("source_file"),
    ("made_at", _TIMESTAMP_TYPE),
    *_RECIPE_FIELDS,
    *_string_fields("formable", "type_pn"),
    *((name, pa.float64()) for name in PROPERTY_NAMES),
    *_string_fields("notes"),
]
SCHEMAS = {
    **{
        f"{m.kind}s": [
            _ROW_ID_FIELD,
            *_string_fields("material_id", "material_name", "smiles", *m.descriptors),
        ]
        for m in MATERIALS
    },
    "experiments": [_ROW_ID_FIELD, *_LOG_ROW_FIELDS],
    "candidates": [
        _ROW_ID_FIELD,
        *_string_fields("source_file"),
        ("proposed_at", _TIMESTAMP_TYPE),
        *_RECIPE_FIELDS,
        *_string_fields("type_pn", "notes"),
    ],
    "log_edits": [
        ("edit_id", pa.int64()),
        _ROW_ID_FIELD,
        ("edited_at", _TIMESTAMP_TYPE),
        ("is_deleted", pa.bool_()),
        *_LOG_ROW_FIELDS,
    ],
    "sheet_rows": [
        *_string_fields("file_path"),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ],
    "workbooks": [
        *_string_fields("file_path"),
        ("modified_at", _TIMESTAMP_TYPE),
        ("file_bytes", pa.binary()),
    ],
}


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    experiments = [_sample(rng, row_id) for row_id in range(-40, 360)]
    return {
        **{
            f"{material.kind}s": _library(rng, material.descriptors)
            for material in MATERIALS
        },
        "experiments": rng.sample(experiments, len(experiments)),
        "candidates": [_sample(rng, row_id, proposed=True) for row_id in range(120)],
        "log_edits": _generate_edits(rng),
        "sheet_rows": sheet_rows(SHEETS),
    }


def _library(rng: random.Random, descriptors: tuple[str, ...]) -> list[dict]:
    ids = [
        *map(str, range(8)),
        "1.7",
        " 2 ",
        "3.0",
        "-0.4",
        "3",
        "new",
        None,
        "9007199254740992",
    ]
    rows = [
        {
            "row_id": row_id,
            "material_id": material_id,
            "material_name": rng.choice(
                [None, "plain", "plain", *EDGE_CASE_TEXTS[::2]]
            ),
            "smiles": rng.choice([None, "", "/C=C\\"]),
            **{
                name: (
                    rng.choice(INVALID_NUMBERS)
                    if rng.random() < 0.06
                    else str(rng.randint(1, 5))
                )
                for name in descriptors
                if name != "pdi"
            },
            "dielectric": "0.1",
        }
        for row_id, material_id in enumerate(ids)
    ]
    return [{**rows[4], "row_id": 99}, *reversed(rows)]


def _sample(rng: random.Random, row_id: int, proposed: bool = False) -> dict:
    def random_cell(*values: str) -> str | None:
        return rng.choice([None, *INVALID_NUMBERS] if rng.random() < 0.04 else values)

    def random_measurement() -> float | None:
        if rng.random() < 0.04:
            return rng.choice([None, NAN, INF, -INF])
        return float(rng.randint(-64, 64) * 16)

    ids = (
        "0",
        "1",
        "2",
        "3",
        "4",
        "5",
        "1.9",
        "+2",
        "3e0",
        "\t4\n",
        "-0.9",
        "77",
        "-3",
    )
    recipe = {
        "monomer": random_cell(*ids),
        "polymer": random_cell(*ids),
        "solvent": random_cell(*ids, "1e30"),
        "ratio": random_cell(
            "0.5", ".5004", "0.5015", "0.0625", "-0.0001", "0", "1.", "-2.5"
        ),
        "solids": random_cell(
            "10", "10.004", "0.545", "0", "100", "100.001", "-0.01", "5", "-0"
        ),
    }
    if row_id % 3 == 0:
        recipe = {
            "monomer": "1",
            "polymer": "2",
            "solvent": "3",
            "ratio": "0.5",
            "solids": "10",
        }
    elif proposed and row_id % 10 == 1:
        recipe["ratio"] = rng.choice(["1e30", "-123456789012345.678", "9.3e18"])
    return {
        "row_id": row_id,
        "source_file": rng.choice(
            ["lab/a.xlsx", "lab/A.xlsx", "", f"lab/{row_id // 4}.xlsx"]
        ),
        "made_at": rng.choice(
            [None, *(BASE_TIMESTAMP + timedelta(hours=h) for h in (-1e-9, 0, 23, 30))]
        ),
        "sample_id": rng.choice([None, *EDGE_CASE_TEXTS]),
        **recipe,
        "crosslink_min": random_cell(
            "0", "-0", "30", "30.0", "45", *["900"] * proposed
        ),
        "formable": random_cell(
            "1", "1", "0", "0", "1.9", "0.5", "-0.5", "-1", "2", "yes"
        ),
        "type_pn": rng.choice(
            [None, "p", "P", *EDGE_CASE_TEXTS[-7:], "", *["novel"] * proposed]
        ),
        **{name: random_measurement() for name in PROPERTY_NAMES},
        "cyclability": 8.0,
        "notes": rng.choice([None, *EDGE_CASE_TEXTS, "long " * 6_000]),
    }


def _generate_edits(rng: random.Random) -> list[dict]:
    edits = []
    for edit_id in range(150):
        row_id = rng.randint(320, 380)
        is_deleted = rng.random() < 0.2
        row = (
            {"row_id": row_id, "source_file": "x"}
            if is_deleted
            else _sample(rng, row_id)
        )
        edited_at = BASE_TIMESTAMP + timedelta(days=rng.randint(0, 2))
        edits.append(
            {
                **row,
                "edit_id": edit_id,
                "edited_at": edited_at,
                "is_deleted": is_deleted,
            }
        )
    edits_with_duplicates = [*edits, *edits[::4], *[edits[5]] * 90]
    return rng.sample(edits_with_duplicates, len(edits_with_duplicates))


def sheet_rows(sheets: dict[str, list[list | None]]) -> list[dict]:
    """Flatten sheets into records with 1-based row numbers, skipping rows given as None."""
    return [
        {"file_path": path, "row_no": row_no, "cells": cells}
        for path, rows in sheets.items()
        for row_no, cells in enumerate(rows, start=1)
        if cells is not None
    ][::-1]


_VALID_ROW = ["s1", "1", "2", "3", "0.5", "10"]
SHEETS = {
    "log/repeats.csv": [
        LOG_HEADER,
        [*LOG_HEADER, "X", " X ", "X.1", "Monomer", "NA", " ", "b_smiles", "label"],
        [*_VALID_ROW, "a", "b", "shadowed", "9", "1", "2", "CC", "7"],
        [*_VALID_ROW],
        [None, "", "N/A"],
        [None] * 8 + ["only shadowed"],
        ["bad key", "tbd", "2", "3", "oops", "500"],
    ],
    "log/unnamed.csv": [
        None,
        [*LOG_HEADER, None, None, "Unnamed: 6", "Unnamed: 7"],
        [*_VALID_ROW, None, None, "x", "y", "past the header"],
        ["dropped", "", "2", "3", "0.5", "10", "only here"],
    ],
    "log/stale.csv": [
        ["banner"] * 30,
        [
            "HSP_dist_A_C",
            "formulation_id",
            *LOG_HEADER[::-1],
            "formulation_id",
            "\tp-\n or n- ",
        ],
        None,
        ["junk", "old", *_VALID_ROW[::-1], "older", "1"],
        ["junk", "old", "0", "-0.0001", "77", "2", "1", "nan", None, "2"],
    ],
    "log/measured.csv": [
        [],
        [*LOG_HEADER, "1/0", "Vth_V", "vth_v", "Toughness", "Cure temp"],
        [*_VALID_ROW, "1", " -.5", "3", "n.d.", "25"],
        [*_VALID_ROW, "no", "1e999", None, "4", "warm"],
    ],
    "log/bad ratio.csv": [
        [],
        LOG_HEADER,
        [*_VALID_ROW[:5], "101"],
        [*_VALID_ROW[:4], "x", "y"],
        _VALID_ROW,
    ],
    "log/bad solids.csv": [[], LOG_HEADER, [*_VALID_ROW[:5], "-1"], _VALID_ROW[:5]],
    "log/no data.csv": [[], LOG_HEADER],
    "log/no banner.csv": [LOG_HEADER, _VALID_ROW, _VALID_ROW],
    "log/no header.csv": [["banner"], None, _VALID_ROW],
    "log/banner only.csv": [LOG_HEADER],
    "candidate/range.csv": [[], LOG_HEADER, [*_VALID_ROW[:5], "100.001"]],
    "candidate/good.csv": [[], LOG_HEADER[1:], _VALID_ROW[1:], _VALID_ROW[1:]],
    "candidate/case.csv": [[], [name.lower() for name in LOG_HEADER], _VALID_ROW],
    "monomer/b.csv": [
        [],
        ["ID", "Monomer", "Monomer", "MW", "PDI", "HSP_dD", "HSP_dP", "HSP_dH"],
        ["1", "later file", "C", "1", "2", "9", "9", "9"],
        ["2.5", " first ", "NULL", "~3", "2", "9", "8", "7"],
        ["2", "second", "C", "3", "2", "1", "1", "1"],
        ["77", "added", None, None, None, "2", "2", "2"],
        ["new", "no ID"],
    ],
    "monomer/B.csv": [[], ["Monomer", "ID"], ["earlier file", "1"]],
    "polymer/no id.csv": [[], ["Id", "gCP"], ["2", "ignored"]],
    "solvent/a.csv": [
        [],
        [" Boiling   Point ", "ID", "gCP", "Toughness"],
        ["100", "4", "x", "1"],
    ],
    "archive/ignored.csv": [[], LOG_HEADER, _VALID_ROW],
}
