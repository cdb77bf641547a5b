"""Tests for versioned outputs, the shared directory and settings."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gelsieve.plans.ranking import rank_log
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import outputs
from gelsieve.sources.scratch import create_scratch_dir, get_shared_dir
from tests.comparing import collect_sorted_tuples


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table_path = str(tmp_path / "runs [2024]")
    outputs.publish_table(spark.range(2), table_path)
    with pytest.raises(Exception, match="stopped"):
        outputs.publish_table(
            spark.range(3).filter(F.raise_error("stopped").isNull()), table_path
        )
    with pytest.raises(KeyboardInterrupt), outputs.new_version(
        spark, table_path
    ) as version_dir:
        spark.range(4).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert collect_sorted_tuples(outputs.read_published(spark, table_path)) == [
        (0,),
        (1,),
    ]

    outputs.publish_table(
        outputs.read_published(spark, table_path).filter("id > 0"), table_path
    )
    counts = [
        outputs.read_published(spark, v).count()
        for v in outputs.list_versions(spark, table_path)
    ]
    assert counts == [2, 1]


def test_reading_unpublished_output_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        outputs.read_published(spark, str(tmp_path))


def test_ranked_part_files_are_globally_sorted_by_descending_score(
    small, tmp_path, many_partitions
):
    settings = DEFAULTS.with_weights({"vth": -1})
    ranking = rank_log(small.table("experiments"), str(tmp_path), settings)
    part_files = sorted(Path(ranking.path).glob("*.csv"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    scores = [float(row["score"] or "-inf") for row in rows]
    assert len(part_files) > 1
    assert [int(row["rank_no"]) for row in rows] == list(range(1, ranking.n_rows + 1))
    assert scores == sorted(scores, reverse=True)
    assert (
        scores[0]
        == -small.experiments.filter(f"row_id = {rows[0]['row_id']}").first().vth
    )


def test_csv_export_splits_large_partition_for_parallel_reads(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    df = spark.range(120_000, numPartitions=1).withColumn("notes", F.lit("two\nlines"))
    path = outputs.publish_csv(df, str(tmp_path))
    parts = [
        part.read_text().splitlines(keepends=True)
        for part in sorted(Path(path).glob("*.csv"))
    ]
    assert [int(row["id"]) for part in parts for row in csv.DictReader(part)] == list(
        range(120_000)
    )
    counts_df = (
        outputs.read_csv_export(spark, path, df.schema)
        .groupBy(F.spark_partition_id(), "notes")
        .count()
    )
    assert collect_sorted_tuples(counts_df, "count", "notes") == [
        (size, "two\nlines") for size in (20_000, 50_000, 50_000)
    ]


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_settings_load_from_json_values():
    settings = Settings.from_dict(
        {
            "properties": [
                {"name": "haze", "header": "Haze %"},
                {"name": "tack", "header": "Tack"},
            ],
            "weights": {"haze": -2},
            "axis_weights": [4, 1, 1],
        }
    )
    assert (settings.weights, settings.axis_weights) == (
        {"haze": -2, "tack": 0},
        (4, 1, 1),
    )


@pytest.mark.parametrize(
    "options", [{"folds": 1}, {"model_size": "big"}, {"weights": {"x": 1}}]
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        Settings.from_dict(options)
