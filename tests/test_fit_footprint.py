"""Tests for memory usage and input scan counts during training. Optimizing either must not change the model."""

from __future__ import annotations

import threading
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.models import learners, training
from gelsieve.models.features import Features
from gelsieve.models.learners import FOREST_CLASSIFIER, FOREST_REGRESSOR, Learner
from gelsieve.settings import QUICK
from tests import made_up_lab

FEATURES = Features(("hsp_dist_b_c", "crosslink_min", "solids"), ("type_pn", "c_name"))
TARGETS = ["vth", "toughness"]


@pytest.fixture(scope="module")
def table(spark):
    return made_up_lab.make_ml_table(spark)


@pytest.fixture(scope="module")
def splits(table):
    """Return a split for each random forest learner, with one solvent name excluded from training."""
    datasets = {
        FOREST_CLASSIFIER: training.classification_examples(table, FEATURES),
        FOREST_REGRESSOR: training.regression_examples(table, TARGETS, FEATURES),
    }
    is_train = ~F.col("_category1").eqNullSafe("name 3")
    return {
        learner: training.make_splits(dataset.stored(), [is_train], QUICK)[0]
        for learner, dataset in datasets.items()
    }


def trees(model):
    return [
        ensemble.toDebugString.partition("\n")[2]
        for ensemble in model.by_target.values()
    ]


def with_read_counter(table):
    """Return the instrumented table and an accumulator that counts its evaluated rows."""
    rows_read = table.sparkSession.sparkContext.accumulator(0)
    return (
        table.withColumn(
            "solids", F.udf(lambda value: rows_read.add(1) or value, "double")("solids")
        ),
        rows_read,
    )


def spy_on_fit(monkeypatch, callback):
    original_fit = Learner.fit

    def fit_with_callback(learner, data, *args):
        callback(data)
        return original_fit(learner, data, *args)

    monkeypatch.setattr(Learner, "fit", fit_with_callback)


@pytest.mark.parametrize(
    "learner", [FOREST_CLASSIFIER, FOREST_REGRESSOR], ids=lambda learner: learner.name
)
def test_small_forests_cache_only_binned_rows_in_memory(splits, learner, monkeypatch):
    use_memory_flags = set()
    spy_on_fit(
        monkeypatch, lambda data: use_memory_flags.add(data.rows.storageLevel.useMemory)
    )
    uncached_model = splits[learner].fit(learner)
    assert use_memory_flags == {False}
    assert not any(
        ensemble.getCacheNodeIds() for ensemble in uncached_model.by_target.values()
    )

    monkeypatch.setattr(learners, "MAX_SENT_LEAVES", 0)
    cached_model = splits[learner].fit(learner)
    assert all(
        ensemble.getCacheNodeIds() for ensemble in cached_model.by_target.values()
    )
    assert trees(uncached_model) == trees(cached_model)


def test_fits_that_saturate_cluster_run_sequentially_across_learners(
    spark, splits, monkeypatch
):
    events, original_fit = [], Learner.fit

    def fit_and_record_events(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    for learner, split in splits.items():
        split.fit(learner)
        monkeypatch.setattr(
            split, "partitions", 100 * spark.sparkContext.defaultParallelism
        )
    monkeypatch.setattr(Learner, "fit", fit_and_record_events)
    run_concurrently(
        spark, [partial(split.fit, learner) for learner, split in splits.items()]
    )
    assert events == ["start", "end"] * 3


def test_fit_screen_trains_both_models_with_single_input_scan(table):
    cols_with_nulls = {
        "label": F.expr("if(row_id % 7 > 0, label, NULL)"),
        "vth": F.expr("if(row_id % 3 > 0, vth, NULL)"),
    }
    log_df, rows_read = with_read_counter(table.withColumns(cols_with_nulls))
    screen = training.fit_screen(
        log_df, FOREST_CLASSIFIER, FOREST_REGRESSOR, QUICK, TARGETS, FEATURES
    )
    assert rows_read.value == table.count()

    classifier = training.fit_model(
        training.classification_examples(log_df, FEATURES), FOREST_CLASSIFIER, QUICK
    )
    regressor = training.fit_model(
        training.regression_examples(log_df, TARGETS, FEATURES), FOREST_REGRESSOR, QUICK
    )
    assert (trees(screen.classifier), trees(screen.regressor)) == (
        trees(classifier),
        trees(regressor),
    )


def test_splits_of_different_sizes_checkpoint_only_their_own_rows(splits, monkeypatch):
    row_counts = []
    original_checkpointed = training.checkpointed
    monkeypatch.setattr(
        training,
        "checkpointed",
        lambda df: row_counts.append(df.count()) or original_checkpointed(df),
    )
    examples = splits[FOREST_CLASSIFIER].examples
    settings = replace(QUICK, rows_per_fit_task=100)
    in_first_100 = F.col("row_id") < 100
    in_first_200 = F.col("row_id") < 200
    separate_models = [
        split.fit(FOREST_CLASSIFIER)
        for split in training.make_splits(
            examples, [in_first_100, in_first_200], settings
        )
    ]
    assert row_counts == [100, 200]

    shared_model = training.make_splits(
        examples, [in_first_200, ~in_first_200], settings
    )[0].fit(FOREST_CLASSIFIER)
    assert row_counts == [100, 200, 400, 200]
    assert trees(shared_model) == trees(separate_models[1])


def test_fit_screen_fits_per_task_preprocessing_with_shared_scans(table, monkeypatch):
    subsets_per_call = []
    fit_on_subsets = training.fit_on_subsets
    monkeypatch.setattr(
        training,
        "fit_on_subsets",
        lambda *args: subsets_per_call.append(args[2]) or fit_on_subsets(*args),
    )
    cols_with_nulls = {
        "label": F.expr("if(solids > 8, label, NULL)"),
        "vth": F.expr("if(solids BETWEEN 7 AND 11, vth, NULL)"),
    }
    log_df = table.withColumns(cols_with_nulls)
    screen = training.fit_screen(
        log_df, FOREST_CLASSIFIER, FOREST_REGRESSOR, QUICK, ["vth"], FEATURES
    )
    assert [len(subsets) for subsets in subsets_per_call] == [2]
    for model, target in ((screen.classifier, "label"), (screen.regressor, "vth")):
        features_df = FEATURES.extract(log_df.dropna(subset=target))
        assert [model.preprocessing] == fit_on_subsets(
            features_df, FEATURES, [F.lit(True)]
        )


def test_large_fits_run_concurrently_only_with_sufficient_memory(splits, monkeypatch):
    split = splits[FOREST_REGRESSOR]
    start_barrier = threading.Barrier(2)
    active_partition_counts = []
    monkeypatch.setattr(training, "PARTITIONS_PER_CORE", 0)
    with monkeypatch.context() as patch:
        spy_on_fit(patch, lambda data: start_barrier.wait(60))
        concurrent_model = split.fit(FOREST_REGRESSOR)

    bytes_per_fit = split.n_rows * FOREST_REGRESSOR.binned_row_bytes(
        concurrent_model.preprocessing.size, QUICK
    )
    monkeypatch.setattr(training, "storage_bytes", lambda spark: 2 * bytes_per_fit)
    spy_on_fit(
        monkeypatch,
        lambda data: active_partition_counts.append(training._partitions_in_fits._size),
    )
    assert trees(split.fit(FOREST_REGRESSOR)) == trees(concurrent_model)
    assert active_partition_counts == [split.partitions] * len(TARGETS)
