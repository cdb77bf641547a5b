"""Tests for feature selection and fitted preprocessing."""

from __future__ import annotations

from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gelsieve.errors import InputError
from gelsieve.models.features import Features, choose_features, table_features
from gelsieve.models.preprocessing import (
    INPUTS_COL,
    Preprocessing,
    fit_numbers,
    fit_on_subsets,
    fit_preprocessing,
)
from gelsieve.models.terms import with_terms
from gelsieve.models.vocabulary import fit_vocabularies
from gelsieve.operators import medians
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.settings import Settings

SCHEMA = "row_id int, x double, flat double, void double, tag string, unused string"
FEATURES = Features(("x", "flat", "void"), ("tag", "unused"))
STD = float(np.std([1, 2, 3, 10, 2.5]))


@pytest.fixture(scope="module")
def training(spark):
    values = zip([1, 2, 3, 10, np.nan], ["b", "", "b", "", None])
    return create_local_dataframe(
        spark,
        [(i, x, 0.1, None, tag, None) for i, (x, tag) in enumerate(values)],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def unseen(spark):
    rows = [
        (0, None, 1.1, 5, None, "q"),
        (1, 10, None, None, "b", None),
        (2, 3.7, 0.1, 1, "z", None),
    ]
    return FEATURES.extract(create_local_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def fitted(training):
    return fit_preprocessing(training, FEATURES)


def vectors(preprocessing, df):
    rows = preprocessing.with_inputs(df).orderBy("row_id").select(INPUTS_COL).collect()
    return np.array([vector.toArray() for (vector,) in rows])


def test_handles_missing_values_constants_all_null_features_and_unseen_categories(
    fitted, unseen
):
    expected = [[-1.2 / STD, 1, 1, 0], [6.3 / STD, 0, 0, 1], [0, 0, 0, 0]]
    np.testing.assert_allclose(vectors(fitted, unseen), expected, atol=1e-12)


def test_polynomial_expansion_orders_linear_terms_before_quadratic(spark):
    df = with_terms(
        spark.range(1), [F.lit(value) for value in (2.0, 3.0, 5.0)], "terms"
    )
    assert df.first().terms.toArray().tolist() == [2, 3, 5, 4, 6, 10, 9, 15, 25]


def test_numpy_and_mllib_feature_expansions_match(fitted, training, unseen):
    quadratic = fitted.at_degree_two(FEATURES.extract(training))
    compact_df, expand = quadratic.for_numpy(unseen, "row_id")
    (batch,) = compact_df.orderBy("row_id").toArrow().combine_chunks().to_batches()
    np.testing.assert_allclose(expand(batch), vectors(quadratic, unseen))
    np.testing.assert_allclose(expand(batch.slice(1)), expand(batch)[1:])
    assert expand(batch)[1, :2] == pytest.approx([10 / STD, 0.1])


def test_large_vocabulary_remains_table_backed_after_save_and_load(
    spark, fitted, training, unseen, tmp_path, many_partitions
):
    columns = list(FEATURES.category_columns.values())
    subsets = [F.col("row_id") == 0, F.lit(True), F.col("row_id") < 4]
    small_vocab, *large_vocabs = fit_vocabularies(
        FEATURES.extract(training), columns, subsets, listed_categories=1
    )
    assert small_vocab.table is None
    for index, vocabulary in enumerate(large_vocabs):
        replace(fitted, vocabulary=vocabulary).save(spark, f"{tmp_path}/{index}")
        loaded = Preprocessing.load(spark, f"{tmp_path}/{index}")
        assert loaded.vocabulary.table is not None
        np.testing.assert_array_equal(vectors(loaded, unseen), vectors(fitted, unseen))


@pytest.mark.parametrize("in_memory_values", [0, 1_000])
def test_subsets_are_fitted_independently(training, monkeypatch, in_memory_values):
    monkeypatch.setattr(medians, "IN_MEMORY_VALUES", in_memory_values)
    subsets = [F.col("row_id") != 3, F.lit(True), F.lit(False)]
    no_outlier_fit, full_fit, empty_fit = fit_on_subsets(
        FEATURES.extract(training), FEATURES, subsets
    )
    assert astuple(no_outlier_fit.numbers["_number0"]) == pytest.approx(
        (2, 2, np.std([1, 2, 3, 2]))
    )
    assert astuple(full_fit.numbers["_number0"]) == pytest.approx((2.5, 3.7, STD))
    assert no_outlier_fit.vocabulary.columns["_category0"].mode == "b"
    assert empty_fit.size == 0


def test_numeric_stats_are_order_independent_and_do_not_overflow(
    spark, many_partitions
):
    df = spark.range(5_000).selectExpr(
        "sin(id) AS wave", "if(id = 0, 1e200, 0.5D) AS spike"
    )
    original_stats, repartitioned_stats = (
        fit_numbers(input_df, df.columns, [F.lit(True)])
        for input_df in (df, df.repartition(3))
    )
    assert original_stats == repartitioned_stats
    assert original_stats[0]["spike"].std == pytest.approx(
        1e200 * np.std([1] + [0] * 4_999)
    )


def test_extra_sheet_column_named_label_does_not_leak_target(spark):
    schema = "label int, ratio double, extra_cells array<struct<column_name:string,cell:string>>"
    df = create_local_dataframe(
        spark, [(1, 0.5, [("label", "7"), ("ratio", "9")]), (1, 0.5, [])], schema
    )
    features = Features(("label", "ratio", "absent"), ())
    actual = features.extract(df).select(features.columns).collect()
    assert [tuple(row) for row in actual] == [(7, 0.5, None), (None, 0.5, None)]


def test_feature_selection_skips_smiles_and_excluded_columns():
    extra_columns = {"Oven": True, "Operator": False, "x_smiles": False, "ratio": False}
    features = choose_features(extra_columns, Settings(excluded_features=("a_id",)))
    assert (len(features.numeric), features.numeric[-1]) == (25, "Oven")
    assert features.categorical == ("type_pn", "a_name", "b_name", "c_name", "Operator")


def test_extra_table_columns_are_classified_by_data_type(small_table):
    df = small_table.withColumn("is_aged", F.lit(True))
    features = table_features(df, Settings(extra_features=("source_file", "is_aged")))
    assert (features.numeric[-1], features.categorical[-1]) == (
        "is_aged",
        "source_file",
    )
    for invalid_column in ("made_at", "mobility", "no_such_column"):
        with pytest.raises(InputError, match=invalid_column):
            table_features(df, Settings(extra_features=(invalid_column,)))
