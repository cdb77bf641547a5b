"""Tests for model fitting: data leakage, logistic regression solvers and boosting curves."""

from __future__ import annotations

import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from gelsieve.models import learners, logistic
from gelsieve.models.diagnostics import boosting_curve
from gelsieve.models.features import Features
from gelsieve.models.logistic import fit_ridge_logistic
from gelsieve.models.preprocessing import INPUTS_COL, fit_preprocessing
from gelsieve.models.training import (
    fit_model,
    fit_screen,
    classification_examples,
    holdout_predictions,
    regression_examples,
)
from gelsieve.operators.folds import fixed_fold
from gelsieve.operators.samples import labelled
from gelsieve.schema import PROBABILITY
from gelsieve.settings import DEFAULTS, QUICK
from gelsieve.sources.outputs import list_versions
from tests.comparing import pairwise_auc, ridge_logistic, collect_sorted_tuples

TWO_FOLD_SETTINGS = replace(QUICK, folds=2)
CANDIDATE_LEARNERS = (
    learners.FOREST_CLASSIFIER,
    replace(
        learners.FOREST_CLASSIFIER, name="Stump", quick={"numTrees": 1, "maxDepth": 1}
    ),
    learners.FOREST_REGRESSOR,
    replace(
        learners.SHALLOW_BOOSTED_REGRESSOR,
        name="Stump_MO",
        quick={"maxIter": 1, "maxDepth": 1},
    ),
)


def predictions(df, learner=learners.FOREST_CLASSIFIER):
    return holdout_predictions(
        classification_examples(df), learner, fixed_fold() == 0, QUICK
    )


def test_model_is_independent_of_holdout_rows_and_partitioning(small_table):
    is_held_out = fixed_fold() == 0
    perturbed_columns = {
        "label": F.when(is_held_out, 1 - F.col("label")).otherwise(F.col("label")),
        "solids": F.when(is_held_out, 1e6).otherwise(F.col("solids")),
        "type_pn": F.when(is_held_out, "A").otherwise(F.col("type_pn")),
    }
    original_predictions, perturbed_predictions = (
        collect_sorted_tuples(
            predictions(df).where("NOT held_out"), "row_id", PROBABILITY
        )
        for df in (
            small_table,
            small_table.withColumns(perturbed_columns).repartition(3),
        )
    )
    np.testing.assert_allclose(original_predictions, perturbed_predictions, atol=1e-12)


def test_random_labels_give_chance_level_auc(small_table):
    random_label = F.pmod(F.xxhash64("row_id"), F.lit(2)).cast("int")
    holdout_df = predictions(small_table.withColumn("label", random_label)).where(
        "held_out"
    )
    assert (
        0.38
        < pairwise_auc(*zip(*collect_sorted_tuples(holdout_df, "label", PROBABILITY)))
        < 0.62
    )


def test_fit_succeeds_on_single_row(small_table):
    single_row_df = small_table.dropna().orderBy("row_id").limit(1)
    model = fit_screen(
        single_row_df,
        learners.QUADRATIC_LOGISTIC,
        learners.SHALLOW_BOOSTED_REGRESSOR,
        QUICK,
        ["vth"],
    )
    predictions_df = model.score(small_table).selectExpr(
        f"round({PROBABILITY}) AS gels", "pred_vth"
    )
    assert collect_sorted_tuples(predictions_df.distinct()) == collect_sorted_tuples(
        single_row_df, "label", "vth"
    )


def test_logistic_solvers_converge_to_same_model(small_table):
    features = Features(("solids", "hsp_dist_b_c"), ("type_pn",))
    preprocessing = fit_preprocessing(labelled(small_table), features, degree=2)
    train_df = classification_examples(small_table, features).stored().rows
    newton_model, fallback_model = (
        fit_ridge_logistic(
            train_df, preprocessing, train_df.count(), 500, max_newton_inputs=limit
        )
        for limit in (100, 0)
    )
    np.testing.assert_allclose(
        newton_model.coefficients.toArray(),
        fallback_model.coefficients.toArray(),
        atol=0.01,
    )
    assert newton_model.intercept == pytest.approx(fallback_model.intercept, abs=0.01)


def test_logistic_pass_aggregates_one_hessian_per_core(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = set()
    original_loss_fn = logistic._loss_and_slopes

    def record_partition_count(design_df, *args):
        partition_counts.add(design_df.rdd.getNumPartitions())
        return original_loss_fn(design_df, *args)

    monkeypatch.setattr(logistic, "_loss_and_slopes", record_partition_count)
    df = spark.range(30 * n_cores).selectExpr(
        "id AS row_id", "id % 10D AS solids", "int(id % 10 > id % 7) AS label"
    )
    examples = classification_examples(df, Features(("solids",), ()))
    fit_model(
        examples, learners.QUADRATIC_LOGISTIC, replace(QUICK, rows_per_fit_task=15)
    )
    assert partition_counts == {n_cores}


def test_logistic_pass_is_exact_with_sparse_high_cardinality_features(
    spark, monkeypatch
):
    calls = []
    original_loss_fn = logistic._loss_and_slopes

    def record_call(design_df, expand, is_dense, weights):
        calls.append(
            (is_dense, weights, original_loss_fn(design_df, expand, is_dense, weights))
        )
        return calls[-1][2]

    monkeypatch.setattr(logistic, "_loss_and_slopes", record_call)
    cardinalities = {"a_name": 40, "type_pn": 2, "b_name": 17, "c_name": 23}
    category_exprs = (
        f"string(pmod(xxhash64(id, {size}), {size})) AS {name}"
        for name, size in cardinalities.items()
    )
    df = spark.range(2_500).selectExpr(
        "id AS row_id",
        "id % 10D AS solids",
        "int(id % 10 > id % 7) label",
        *category_exprs,
    )
    examples = classification_examples(df, Features(("solids",), tuple(cardinalities)))
    preprocessing = fit_model(
        examples, learners.QUADRATIC_LOGISTIC, QUICK
    ).preprocessing
    vectors, labels = zip(
        *preprocessing.with_inputs(examples.rows).select(INPUTS_COL, "label").collect()
    )
    inputs = np.array([[*vector.toArray(), 1] for vector in vectors])
    inputs[:, :2] -= inputs[:, :2].mean(axis=0)

    for is_dense, weights, (loss, gradient, hessian) in calls:
        probs = 1 / (1 + np.exp(-inputs @ weights))
        assert is_dense.sum() == 2 + cardinalities["type_pn"] + 1
        assert loss == pytest.approx(-np.log(np.where(labels, probs, 1 - probs)).sum())
        np.testing.assert_allclose(gradient, (probs - labels) @ inputs, atol=1e-9)
        np.testing.assert_allclose(
            hessian, (inputs.T * probs * (1 - probs)) @ inputs, atol=1e-9
        )


def test_logistic_fit_is_stable_with_large_near_constant_features(small_table):
    near_constant_df = small_table.withColumns(
        {"b_mw": F.lit(7e7), "a_mw": F.expr("1e9D + solids")}
    )
    examples = classification_examples(
        near_constant_df, Features(("b_mw", "a_mw", "hsp_dist_b_c"), ())
    )
    model = fit_model(examples, learners.QUADRATIC_LOGISTIC, DEFAULTS)
    predictions_df = model.predict_inputs(
        model.preprocessing.with_inputs(examples.rows)
    )
    vectors, labels, probs = zip(
        *predictions_df.select(INPUTS_COL, "label", PROBABILITY).collect()
    )
    inputs = np.array([vector.toArray() - vectors[0].toArray() for vector in vectors])
    weights = ridge_logistic(inputs, np.array(labels))
    np.testing.assert_allclose(
        probs, 1 / (1 + np.exp(-weights[0] - inputs @ weights[1:])), atol=1e-4
    )


def test_boosting_curve_evaluates_model_after_each_round(small_table):
    learner = replace(
        learners.DEEP_BOOSTED_CLASSIFIER, full={"maxIter": 2, "maxDepth": 2}, quick={}
    )
    curve = (
        boosting_curve(small_table, learner, 3, fixed_fold() == 0, QUICK)
        .orderBy("round_no")
        .collect()
    )
    df = (
        predictions(small_table, learner)
        .select("label", "held_out", PROBABILITY)
        .toPandas()
    )
    losses = -np.log(np.where(df.label == 1, df[PROBABILITY], 1 - df[PROBABILITY]))
    is_test = df.held_out
    auc = pairwise_auc(df.label[is_test], df[PROBABILITY][is_test])
    expected = (
        2,
        (~is_test).sum(),
        is_test.sum(),
        losses[~is_test].mean(),
        losses[is_test].mean(),
        auc,
    )
    assert tuple(curve[1]) == pytest.approx(expected)
    assert curve[2].train_loss < curve[1].train_loss < curve[0].train_loss
