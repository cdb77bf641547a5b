"""End-to-end CLI tests, from directories of workbooks to a ranked CSV."""

from __future__ import annotations

import csv
import json
import random
import subprocess
import sys
from pathlib import Path

import pytest

from gelsieve.cli import EXIT_BAD_INPUT, main
from gelsieve.schema import LIBRARY_KINDS
from tests.awkward import LOG_HEADER
from tests.spreadsheets import build_workbook

pytestmark = pytest.mark.usefixtures("spark")


def write_lab_workbooks(base_dir: Path, target_header: str) -> list[str]:
    """Write synthetic workbooks and return the common CLI arguments.

    The extra "Oven" column determines both gelation and the measured property.
    """
    rng = random.Random(5)

    def make_sample(sample_id, oven_temp):
        return [sample_id, *(rng.randint(1, 3) for _ in range(3)), 0.5, 10, oven_temp]

    oven_temps = [rng.randint(20, 80) for _ in range(80)]
    log_rows = [
        [*make_sample("made", oven_temp), int(oven_temp > 50), 2 * oven_temp, "a", 3]
        for oven_temp in oven_temps
    ]
    library_rows = [
        ["ID", "HSP_dD", "HSP_dP", "HSP_dH"],
        *([n, 17, n, 2 * n] for n in (1, 2, 3)),
    ]
    sheets = {
        **{f"{kind}/list.xlsx": library_rows for kind in LIBRARY_KINDS},
        "log/good.xlsx": [
            [*LOG_HEADER, "Oven", "1/0", target_header, "Lot `no.`", "Label"],
            *log_rows,
        ],
        "log/refused.xlsx": [LOG_HEADER, ["x", 1, 1, 1, "half", 10]],
        "candidate/new.xlsx": [
            [*LOG_HEADER, "Oven"],
            make_sample("cold", 22),
            make_sample("hot", 78),
        ],
    }
    for name, rows in sheets.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(build_workbook([["banner"], *rows]))
    (base_dir / "settings.json").write_text('{"folds": 2, "model_size": "quick"}')
    library_args = [f"--{kind}s={base_dir / kind}" for kind in LIBRARY_KINDS]
    return [
        *library_args,
        f"--settings={base_dir}/settings.json",
        f"--output={base_dir}/out",
    ]


def test_trains_from_directories_and_ranks_candidates_in_new_process(tmp_path, capsys):
    common_args = write_lab_workbooks(tmp_path, "Toughness")
    assert (
        main(
            [
                "train",
                *common_args,
                f"--log={tmp_path}/log",
                "--learners",
                "LogRegPoly2",
                "RF_MO",
            ]
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert "Oven" in summary["feature_cols"]
    assert (summary["target_cols"], summary["n_rows_ml"]) == (["toughness"], 80)
    assert summary["cv_auc_mean"] > 0.9 and summary["cv_r2_mean"] > 0.9

    model_args = [
        f"--classifier={summary['classifier_path']}",
        f"--regressor={summary['regressor_path']}",
    ]
    command = [
        "rank",
        *common_args,
        *model_args,
        f"--candidates={tmp_path}/candidate",
        "--master=local[2]",
    ]
    stdout = subprocess.check_output(
        [sys.executable, "-m", "gelsieve", *command],
        cwd=Path(__file__).parents[1],
        timeout=600,
    )
    part_files = sorted(Path(json.loads(stdout)["path"]).glob("*.csv"))
    hot, cold = (
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    )
    assert (hot["sample_id"], hot["Oven"], hot["pred_mobility"]) == ("hot", "78", "")
    assert float(hot["pred_formable_prob"]) > 0.5 > float(cold["pred_formable_prob"])


def test_trains_only_classifier_when_log_has_no_properties(tmp_path, capsys):
    args = [
        *write_lab_workbooks(tmp_path, "Shelf"),
        f"--log={tmp_path}/log/good.xlsx",
        "--no-enriched",
    ]
    assert main(["train", *args, "--learners", "RF"]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["best_regressor"],
        summary["cv_r2_mean"],
        summary["n_rows_reg"],
    ) == (None, None, 0)
    assert not (tmp_path / "out/enriched").exists()


def test_enrich_succeeds_unless_strict_validation_fails_or_log_is_missing(
    small, tmp_path, capsys
):
    library_args = [
        f"--{kind}s={small.data_dir}/{kind}s.parquet" for kind in LIBRARY_KINDS
    ]
    command = ["enrich", *library_args, "--format=parquet", f"--output={tmp_path}"]
    log_arg = f"--log={small.data_dir}/experiments.parquet"
    assert main([*command, log_arg]) == 0
    assert json.loads(capsys.readouterr().out)["n_rows"] == small.experiments.count()
    assert (
        main([*command, log_arg, "--strict"])
        == main([*command, "--log=nowhere"])
        == EXIT_BAD_INPUT
    )
    assert {"bad_ratio:", "nowhere"} <= set(capsys.readouterr().err.split())


def test_query_writes_result_as_parquet(spark, small_data, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "property_coverage",
                f"--data={small_data}",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert spark.read.parquet(json.loads(capsys.readouterr().out)["path"]).count() == 12


def test_query_applies_model_size_overrides_and_saves_models(
    spark, small_data, tmp_path, capsys
):
    (settings_path := tmp_path / "settings.json").write_text(
        '{"properties": [{"name": "vth", "header": "Vth_V"}]}'
    )
    path_args = [
        f"--data={small_data}",
        f"--output={tmp_path}/out",
        f"--settings={settings_path}",
    ]
    assert (
        main(
            [
                "query",
                "train_sized_models",
                *path_args,
                "--model-size=quick",
                "--size=RF.trees=7",
            ]
        )
        == 0
    )
    report_df = spark.read.parquet(json.loads(capsys.readouterr().out)["path"])
    assert report_df.filter("model = 'RF'").first().n_trees == 7
    assert (
        len(list(tmp_path.glob("out/job/sized_models/*/*/model.json")))
        == report_df.count()
        == 6
    )
    assert main(["query", "property_coverage", *path_args]) == EXIT_BAD_INPUT
