"""Test batch predictions against MLlib's row-by-row predictions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from gelsieve.models import learners
from gelsieve.models.diagnostics import boosting_curve
from gelsieve.models.training import (
    classification_examples,
    make_splits,
    regression_examples,
)
from gelsieve.operators.folds import fixed_fold
from gelsieve.settings import QUICK
from tests import made_up_lab

SMALL_MODEL_SETTINGS = replace(
    QUICK,
    learner_sizes={
        learner.name: {"trees": 2, "depth": 4} for learner in learners.TREE_LEARNERS
    },
)


@pytest.fixture(scope="module")
def splits(spark):
    """Return one split per task, with one solvent name held out of the training data."""
    ml_df = made_up_lab.make_ml_table(spark)
    datasets = (
        classification_examples(ml_df),
        regression_examples(ml_df, ["vth", "toughness"]),
    )
    return {
        dataset.task: make_splits(
            dataset.stored(), [F.col("_category3") != "name 3"], SMALL_MODEL_SETTINGS
        )[0]
        for dataset in datasets
    }


def test_boosting_curve_avoids_per_tree_transforms(spark, monkeypatch):
    applied_stages = []
    original_transform = Transformer.transform
    monkeypatch.setattr(
        Transformer,
        "transform",
        lambda stage, df: applied_stages.append(stage) or original_transform(stage, df),
    )
    ml_df = made_up_lab.make_ml_table(spark)
    learner = learners.UNSAMPLED_BOOSTED_CLASSIFIER
    first_round, second_round = (
        boosting_curve(ml_df, learner, 2, fixed_fold() == 0, QUICK)
        .orderBy("round_no")
        .collect()
    )
    assert (second_round.n_train, second_round.n_test) == (
        320,
        80,
    ) and second_round.train_loss < first_round.train_loss
    assert not any(stage.hasParam("maxDepth") for stage in applied_stages)
