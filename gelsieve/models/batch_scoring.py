"""Score Arrow batches with fitted MLlib models.

MLlib's ``transform`` builds a vector for each row and converts it again for every model, which costs
far more than evaluating the trees. Here each task receives the splits or coefficients once, as arrays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted
from gelsieve.models import scorers
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing
from gelsieve.models.scorers import Inputs, Tree, lists_to_columns
from gelsieve.sources import files
from gelsieve.sources.scratch import get_shared_dir

# Pickle by value so that executors can score without having the package installed.
cloudpickle.register_pickle_by_value(scorers)

Scorer = Callable[[Inputs], list[np.ndarray]]

# Every task holds a copy of the arrays. Larger models stay in the JVM, where an executor's tasks share one copy.
MAX_COPIED_NODES = 2_000_000

_TREE_SCORERS = {
    RandomForestRegressionModel: scorers.forest_mean,
    RandomForestClassificationModel: scorers.forest_chance,
    GBTRegressionModel: scorers.boosted_sum,
    GBTClassificationModel: scorers.boosted_chance,
}

# A model's debug string lists each tree's nodes depth first, with numbers at full precision.
_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(\S+)\})\)|Predict: (\S+)"
)


def batch_scorer(
    spark: SparkSession, models: Sequence[Model], preprocessing: Preprocessing
) -> Scorer | None:
    """Build a scorer for each model's prediction or probability of label 1. Return None if MLlib is required."""
    if preprocessing.terms is not None:
        if not all(isinstance(model, LogisticRegressionModel) for model in models):
            return None
        return partial(
            scorers.each, [_logistic_scorer(model, preprocessing) for model in models]
        )
    if not all(type(model) in _TREE_SCORERS for model in models):
        return None
    if sum(model.totalNumNodes for model in models) > MAX_COPIED_NODES:
        return None
    score_fns = [
        partial(_TREE_SCORERS[type(model)], extract_trees(spark, model, preprocessing))
        for model in models
    ]
    return partial(scorers.each, score_fns)


def with_scores(
    df: DataFrame,
    preprocessing: Preprocessing,
    scorer: Scorer,
    output_cols: Sequence[str],
) -> DataFrame:
    """Replace the intermediate columns with the scorer's outputs. Only the compact inputs leave the JVM.

    Spark inlines the intermediate columns into the UDF argument, so they never widen the rows.
    """
    width = len(preprocessing.compact_columns)

    def score(inputs: pa.Array) -> pa.Array:
        scores = np.column_stack(
            [
                np.broadcast_to(out, len(inputs))
                for out in scorer(lists_to_columns(inputs, width))
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], scores.ravel()
        )

    compact_df = preprocessing.with_compact_inputs(df.drop(*output_cols), INPUTS_COL)
    scored_df = compact_df.withColumn(
        "_scores", F.arrow_udf(score, "array<double>")(INPUTS_COL)
    )
    output_exprs = (
        f"_scores[{index}] AS {quoted(name)}" for index, name in enumerate(output_cols)
    )
    return scored_df.selectExpr("*", *output_exprs).drop(INPUTS_COL, "_scores")


def extract_trees(
    spark: SparkSession, model: Model, preprocessing: Preprocessing
) -> list[Tree]:
    """Extract the trees of a forest or GBT model, remapped to compact inputs. Leaf values include the tree weight."""
    n_numeric = len(preprocessing.numbers)
    feature_map = [(column, None) for column in range(n_numeric)]
    for column, categories in enumerate(
        preprocessing.vocabulary.columns.values(), n_numeric
    ):
        feature_map += [(column, slot) for slot in range(categories.size)]
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    leaf_probs = (
        _leaf_class_probabilities(spark, model)
        if isinstance(model, RandomForestClassificationModel)
        else None
    )
    return [
        _parse_next_tree(nodes, feature_map, weight, leaf_probs)
        for weight in model.treeWeights
    ]


def _parse_next_tree(
    nodes: Iterator[re.Match],
    feature_map: Sequence[tuple[int, int | None]],
    weight: float,
    leaf_probs: Iterator[list[float]] | None,
) -> Tree:
    """Parse one tree. ``feature_map`` maps each feature index to its compact column and one-hot slot, if any."""
    node_table, leaf_values = [], []

    def parse_subtree() -> tuple[int, int]:
        feature_index, threshold, left_value, prediction = next(nodes).groups()
        node_index = len(node_table)
        node_table.append((0, 0.0, 0.0, (node_index, node_index), len(leaf_values)))
        if feature_index is None:
            leaf_values.append(
                next(leaf_probs) if leaf_probs else [float(prediction) * weight]
            )
            return node_index, 0
        (left, left_depth), (right, right_depth) = parse_subtree(), parse_subtree()
        column, slot = feature_map[int(feature_index)]
        bounds = (
            (float(threshold), math.inf) if slot is None else (slot - 0.5, slot + 0.5)
        )
        node_table[node_index] = (
            column,
            *bounds,
            (right, left) if left_value == "1.0" else (left, right),
            -1,
        )
        return node_index, 1 + max(left_depth, right_depth)

    _, depth = parse_subtree()
    return Tree(*map(np.array, zip(*node_table)), np.array(leaf_values).T.copy(), depth)


def _leaf_class_probabilities(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Iterator[list[float]]:
    """Read each leaf's class probabilities, depth first, from a saved model, since the debug string omits them."""
    with files.temporary_folder(spark, get_shared_dir(spark), "forest") as temp_dir:
        forest.save(files.join(temp_dir, "model"))
        nodes_df = spark.read.parquet(
            files.escape_glob(files.join(temp_dir, "model", "data"))
        )
        leaves_df = nodes_df.filter("nodeData.leftChild < 0").select(
            "treeID", "nodeData.id", "nodeData.impurityStats"
        )
        leaves = leaves_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
    return (
        [count / (sum(counts) or 1.0) for count in counts]
        for counts in leaves["impurityStats"].to_pylist()
    )


def _logistic_scorer(
    model: LogisticRegressionModel, preprocessing: Preprocessing
) -> Callable[[Inputs], np.ndarray]:
    sizes = [
        preprocessing.numeric_size,
        *(categories.size for categories in preprocessing.vocabulary.columns.values()),
    ]
    term_coefs, *category_coefs = np.split(
        model.coefficients.toArray(), np.cumsum(sizes)[:-1]
    )
    terms = [
        (1 / divisor, float(weight))
        for divisor, weight in zip(preprocessing.term_divisors, term_coefs)
    ]
    # Append a zero coefficient for the extra slot that holds unseen categories.
    return partial(
        scorers.logistic_chance,
        model.intercept,
        terms,
        [np.append(coefs, 0) for coefs in category_coefs],
    )
