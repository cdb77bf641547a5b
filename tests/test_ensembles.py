"""Tests comparing multi-target tree ensemble training with MLlib's per-target training."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gelsieve.models import ensembles, learners, training
from gelsieve.models.features import Features
from gelsieve.models.learners import TREE_LEARNERS, Learner
from gelsieve.settings import QUICK
from tests.comparing import collect_sorted_tuples

FEATURES = Features(("solids", "ratio", "crosslink_min", "a_mw"), ("a_name", "c_name"))
TARGETS = ["vth", "toughness"]
LEARNER_SIZES = {
    learner.name: {"trees": 6 if learner.is_forest else 3, "depth": 3}
    for learner in TREE_LEARNERS
}
SMALL_MODEL_SETTINGS = replace(QUICK, learner_sizes=LEARNER_SIZES)


@pytest.fixture(scope="module")
def table(spark):
    """Return a synthetic sample log with nulls, a constant column, and more categories than one byte can index."""
    samples_df = spark.range(33_000, numPartitions=2).selectExpr(
        "id AS row_id",
        "if(id % 17 > 0, 20 * rand(1), NULL) AS solids",
        "id % 7 / 7D AS ratio",
        "30D AS crosslink_min",
        "exp(randn(100)) AS a_mw",
        "string(int(300 * pow(rand(200), 6))) AS a_name",
        "string(pmod(xxhash64(id), 6)) AS c_name",
    )
    return samples_df.selectExpr(
        "*",
        "int(nvl(solids, 3) / 20 + ratio + int(c_name = '2') + randn(300) > 1.6) AS label",
        "nvl(solids, 9) * ratio - if(a_name = '0', 7, 0) + randn(400) AS vth",
        "1e4 * (ln(a_mw) + if(c_name = '4', 2, 0) + randn(500)) AS toughness",
    )


@pytest.fixture(scope="module")
def splits(table):
    datasets = training.classification_examples(
        table, FEATURES
    ), training.regression_examples(table, TARGETS, FEATURES)
    return {
        dataset.task: training.make_splits(
            dataset.stored(), [F.expr("row_id % 5 > 0")], SMALL_MODEL_SETTINGS
        )[0]
        for dataset in datasets
    }


def collect_holdout_predictions(split, model):
    df = split.predictions(model, F.col("held_out"))
    return collect_sorted_tuples(
        df, "row_id", *(name for name in df.columns if name.startswith("pred_"))
    )


def parameters(model):
    return {param.name: value for param, value in model.extractParamMap().items()}


@pytest.mark.parametrize("learner", TREE_LEARNERS, ids=lambda learner: learner.name)
def test_multi_target_training_matches_mllib_without_per_target_fits(
    splits, learner, monkeypatch
):
    split = splits[learner.task]
    with monkeypatch.context() as patch:
        patch.setattr(
            Learner, "fit", lambda *_: pytest.fail("A target was fitted on its own")
        )
        patch.setattr(ensembles, "MAX_BLOCK_ROWS", 15_000)
        actual = split.fit(learner)
    monkeypatch.setattr(training, "MAX_UNBLOCKED_ROWS", math.inf)
    expected = split.fit(learner)

    np.testing.assert_allclose(
        collect_holdout_predictions(split, actual),
        collect_holdout_predictions(split, expected),
        rtol=1e-9,
    )
    for model, reference in zip(
        actual.by_target.values(), expected.by_target.values(), strict=True
    ):
        assert (type(model), model.totalNumNodes, model.treeWeights) == (
            type(reference),
            reference.totalNumNodes,
            reference.treeWeights,
        )
        assert parameters(model) == parameters(reference)
        np.testing.assert_allclose(
            model.featureImportances.toArray(),
            reference.featureImportances.toArray(),
            atol=1e-9,
        )


def test_fits_run_in_parallel_when_block_count_is_low(spark, splits, monkeypatch):
    split = splits[learners.REGRESSION]
    learner = learners.DEEP_BOOSTED_REGRESSOR
    monkeypatch.setattr(split, "partitions", 5 * spark.sparkContext.defaultParallelism)
    assert (
        split.parallel_fits == 1
        and split.parallel_fits_of(learner) > training.PARTITIONS_PER_CORE
    )

    monkeypatch.setattr(split, "n_rows", split.partitions * ensembles.MAX_BLOCK_ROWS)
    assert split.parallel_fits_of(learner) == 1
