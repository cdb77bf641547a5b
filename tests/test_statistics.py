"""Check ranks, medians, metrics and folds on multi-partition data against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gelsieve.operators import metrics
from gelsieve.operators.baselines import mean_baseline_metrics
from gelsieve.operators.folds import balanced_class_weight, with_shuffled_fold
from gelsieve.operators.formulations import find_id_collisions, compute_replicate_stats
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.medians import exact_medians
from gelsieve.operators.ordering import top_rows, with_rank
from gelsieve.operators.sketches import estimated_formulation_counts
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.formulations import REPLICATE_STATS_SQL
from gelsieve.schema import Property, predicted
from gelsieve.settings import Settings
from tests.comparing import (
    assert_tables_equal,
    pairwise_auc,
    run_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(3)
GROUP_SIZES = {"hot": 2_000, "odd": 301, "pair": 2, "single": 1, "tied": 600}
ROWS = [
    (group, _rng.randint(0, 1), 1.0 if group == "tied" else _rng.randint(-500, 500) / 7)
    for group, size in GROUP_SIZES.items()
    for _ in range(size)
]


def get_labels_and_scores(group):
    return tuple(
        zip(*((label, score) for group_key, label, score in ROWS if group_key == group))
    )


@pytest.fixture
def scored(spark):
    rows = [(row_id, *row) for row_id, row in enumerate([*ROWS, ("blank", 1, None)])]
    return create_local_dataframe(
        spark, rows, "row_id long, group string, label int, score double"
    )


def test_ranks_have_no_gaps_across_partitions(scored):
    ranked_df = with_rank(scored, [F.desc_nulls_last("score"), "row_id"])
    expected = [
        *sorted(range(len(ROWS)), key=lambda row_id: -ROWS[row_id][2]),
        len(ROWS),
    ]
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(ranked_df, "rank_no", "row_id") == list(
        enumerate(expected, 1)
    )


def test_top_rows_are_ranked_in_sort_order(scored):
    expected = sorted((score, row_id) for row_id, (_, _, score) in enumerate(ROWS))[:7]
    top_df = top_rows(scored.dropna(), ["score", "row_id"], 7)
    assert [
        row[1:] for row in collect_sorted_tuples(top_df, "rank_no", "score", "row_id")
    ] == expected


def test_medians_are_exact_when_groups_span_partitions(scored):
    expected = [
        (group, statistics.median(get_labels_and_scores(group)[1]))
        for group in GROUP_SIZES
    ]
    assert collect_sorted_tuples(exact_medians(scored, ["group"], "score")) == expected


def test_replicate_stats_match_reference_sql_above_in_memory_limit(spark, awkward_data):
    stats_df = compute_replicate_stats(
        DataFolder(spark, awkward_data).experiments, in_memory=20
    )
    assert_tables_equal(stats_df.toArrow(), run_sql(REPLICATE_STATS_SQL, awkward_data))


def test_auc_matches_pairwise_reference(scored):
    expected = {
        group: pairwise_auc(*get_labels_and_scores(group)) for group in GROUP_SIZES
    }
    assert dict(
        collect_sorted_tuples(metrics.roc_auc(scored, ["group"]), "group", "auc")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("bin_width", [0.5, 1_000])
def test_approximate_auc_is_within_tolerance_for_any_bin_width(scored, bin_width):
    expected = {
        group: pairwise_auc(*get_labels_and_scores(group)) for group in GROUP_SIZES
    }
    actual = metrics.approx_roc_auc(scored, ["group"], bin_width, tolerance=0.002)
    assert dict(collect_sorted_tuples(actual, "group", "auc")) == pytest.approx(
        expected, abs=0.002
    )


def test_classification_metrics_match_known_values(spark):
    rows = [(0, 1, p) for p in (0.9, 0.6, 0.4)] + [
        (0, 0, p) for p in (0.6, 0.3, 0.2, 0.1)
    ]
    scored_df = create_local_dataframe(
        spark, [*rows, (1, 0, 0.5)], "fold int, label int, score double"
    )
    actual = metrics.classification_metrics(
        metrics.score_counts(scored_df, ["fold"]), ["fold"]
    )
    assert collect_sorted_tuples(actual, "fold", "auc", "f1", "accuracy") == [
        (0, 0.875, 2 / 3, 5 / 7),
        (1, None, 0, 1),
    ]


def test_regression_metrics_match_known_values(spark):
    columns = {
        "a": (1, 2, 3),
        "pred_a": (1, 2, 4),
        "b": (10, 20, 30),
        "pred_b": (20, 20, 20),
        "hit": (0.1, 0.1, 0.1),
        "pred_hit": (0.1, 0.1, 0.1),
        "miss": (0.1, 0.1, 0.1),
        "pred_miss": (0.1, 0.1, 0.2),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    mean_metrics = metrics.mean_over_properties(
        metrics.regression_metrics(df, [], ["a", "b"]), []
    )
    assert tuple(mean_metrics.first()) == pytest.approx((0.25, 4.371158))
    constant_target_metrics = metrics.regression_metrics(df, [], ["hit", "miss"])
    assert collect_sorted_tuples(constant_target_metrics, "property", "r2") == [
        ("hit", 1.0),
        ("miss", 0.0),
    ]


def test_constant_values_have_zero_variance_across_partitions(spark):
    settings = Settings(
        properties=tuple(Property(f"p{k}", f"P{k}") for k in range(1, 10))
    )
    constant_targets = {
        name: F.lit(k / 10 + 0.003) for k, name in enumerate(settings.targets)
    }
    wrong_predictions = {predicted(name): F.lit(5.0) for name in settings.targets}
    df = (
        spark.range(343, numPartitions=7)
        .selectExpr("'one' AS formulation_key", "1L AS b_id", "int(id % 5) AS fold")
        .withColumns(constant_targets | wrong_predictions)
    )
    stats_df = compute_replicate_stats(df, settings, in_memory=10)
    baseline_metrics = mean_baseline_metrics(df, {"polymer_mean": "b_id"}, settings)
    assert set(
        collect_sorted_tuples(
            metrics.regression_metrics(df, [], settings.targets), "r2"
        )
    ) == {(0,)}
    assert set(collect_sorted_tuples(stats_df, "std_value")) == {(0,)}
    assert set(collect_sorted_tuples(baseline_metrics, "r2", "rmse")) == {(1, 0)}


def test_folds_are_balanced_seeded_and_independent_of_partitioning(scored):
    def assign_folds(df, seed):
        folds_df = with_shuffled_fold(df, ["row_id"], Settings(seed=seed), ["label"])
        return collect_sorted_tuples(folds_df, "row_id", "label", "fold")

    assignments = assign_folds(scored, 42)
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(fold for _, label, fold in assignments if label in labels)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert assign_folds(scored.repartition(3, "score"), 42) == assignments
    assert (
        np.mean([a == b for a, b in zip(assignments, assign_folds(scored, 43))]) < 0.3
    )


def test_class_weights_balance_labels(spark):
    df = create_local_dataframe(spark, [(0,), (1,)], "label int")
    assert collect_sorted_tuples(
        df.withColumn("weight", balanced_class_weight({0: 3, 1: 1}))
    ) == [(0, 2 / 3), (1, 2)]


def test_short_id_collisions_match_brute_force(spark, awkward_data):
    data = DataFolder(spark, awkward_data, Settings(id_digits=2))
    columns = ("formulation_key", "formulation_id")
    id_by_key = dict(
        collect_sorted_tuples(data.experiments, *columns)
        + collect_sorted_tuples(data.candidates, *columns)
    )
    id_counts = Counter(id_by_key.values())
    expected = sorted(
        (key, id_counts[short_id])
        for key, short_id in id_by_key.items()
        if id_counts[short_id] > 1
    )
    actual = find_id_collisions(data.experiments, data.candidates, data.settings)
    assert (
        expected
        and collect_sorted_tuples(actual, "formulation_key", "n_keys") == expected
    )


def test_saturated_sketch_ignores_duplicates_and_row_order(spark):
    keys_df = spark.range(200_000).selectExpr("string(id) AS formulation_key")
    estimate, estimate_with_duplicates = (
        estimated_formulation_counts(df, []).first().approx_formulations
        for df in (
            keys_df.coalesce(1),
            keys_df.union(keys_df.filter("id % 3 = 0")).repartition(5),
        )
    )
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.03)
