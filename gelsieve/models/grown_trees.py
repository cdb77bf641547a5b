"""Decision tree state during training, and conversion of trained trees to standard MLlib models."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import SparkSession

from gelsieve.models.histograms import Search
from gelsieve.sources import files
from gelsieve.sources.scratch import get_shared_dir

# Maps each estimator to its ensemble model class and its tree model class.
MODEL_CLASSES = {
    RandomForestClassifier: (
        RandomForestClassificationModel,
        DecisionTreeClassificationModel,
    ),
    GBTClassifier: (GBTClassificationModel, DecisionTreeRegressionModel),
    RandomForestRegressor: (RandomForestRegressionModel, DecisionTreeRegressionModel),
    GBTRegressor: (GBTRegressionModel, DecisionTreeRegressionModel),
}


class GrownTree:
    """A tree's splits and impurity statistics, indexed by node ID. ``open`` holds the nodes still to be split."""

    def __init__(self, split_finder: Search, max_depth: int, weight: float):
        self.search = split_finder
        self.weight = weight
        self.level = 0
        self.cuts = np.full(2 ** (max_depth + 1), -1)
        self.is_set_left = np.zeros(len(self.cuts), bool)
        self.sums = np.zeros(
            (3 if split_finder.class_weights is None else 2, len(self.cuts))
        )
        self.open = np.array([1])

    @property
    def routes(self) -> tuple[np.ndarray, ...]:
        return self.search.bins.routes(
            self.cuts[: 2**self.level], self.is_set_left[: 2**self.level]
        )

    @property
    def values(self) -> np.ndarray:
        """The weighted prediction for the rows that `routes` assigns to each node."""
        _, _, predictions, _ = self.search.describe(self.sums)
        for leaf in np.flatnonzero(self.cuts[: 2**self.level] < 0):
            predictions[2 * leaf] = predictions[leaf]
        return predictions * self.weight

    def split(
        self,
        split_bins: np.ndarray,
        is_set_left: np.ndarray,
        left_stats: np.ndarray,
        right_stats: np.ndarray,
    ) -> None:
        """Apply the result of `Search.best_splits` to the open nodes, then mark their impure children as open."""
        if not self.level:
            self.sums[:, self.open] = left_stats + right_stats
        self.cuts[self.open], self.is_set_left[self.open] = split_bins, is_set_left
        self.sums[:, 2 * self.open], self.sums[:, 2 * self.open + 1] = (
            left_stats,
            right_stats,
        )
        children = (2 * self.open[split_bins >= 0, None] + [0, 1]).ravel()[::-1]
        *_, impurities = self.search.describe(self.sums[:, children])
        self.open, self.level = (
            children[np.abs(impurities) >= np.finfo(float).eps],
            self.level + 1,
        )

    def nodes(self) -> pa.StructArray:
        """Return the nodes in MLlib's persistence format, pruning sibling leaves that have the same prediction."""
        bins = self.search.bins
        class_weights = self.search.class_weights
        n_rows, weights, predictions, impurities = self.search.describe(self.sums)
        is_split = self.cuts >= 0
        for node in np.flatnonzero(is_split)[::-1].tolist():
            left, right = 2 * node, 2 * node + 1
            if (
                not (is_split[left] or is_split[right])
                and predictions[left] == predictions[right]
            ):
                is_split[node], predictions[node] = False, predictions[left]
        parents = np.flatnonzero(is_split)
        node_ids = np.sort([1, *2 * parents, *2 * parents + 1])
        gains = np.full(len(is_split), -1.0)
        losses = weights * impurities
        gains[parents] = (
            impurities[parents]
            - (losses[2 * parents] + losses[2 * parents + 1]) / weights[parents]
        )

        is_split = is_split[node_ids]
        split_bins = self.cuts[node_ids]
        left = np.searchsorted(node_ids, 2 * node_ids)
        feature_indices = bins.places[split_bins]
        is_numeric = feature_indices < len(bins.thresholds)
        thresholds = np.concatenate(
            [
                *(np.append(edges, 0) for edges in bins.thresholds),
                np.zeros(sum(bins.n_categories)),
            ]
        )
        split_values = np.where(
            is_numeric, thresholds[split_bins], self.is_set_left[node_ids]
        )
        stats = self.sums[:, node_ids].T * (
            1 if class_weights is None else class_weights
        )
        split = {
            "featureIndex": np.where(is_split, feature_indices, -1).astype(np.int32),
            "leftCategoriesOrThreshold": pa.ListArray.from_arrays(
                np.cumsum([0, *is_split]), split_values[is_split]
            ),
            "numCategories": np.where(is_split & ~is_numeric, 2, -1).astype(np.int32),
        }
        fields = {
            "id": np.arange(len(node_ids), dtype=np.int32),
            "prediction": np.where(n_rows > 0, predictions, 0)[node_ids],
            "impurity": impurities[node_ids],
            "impurityStats": pa.ListArray.from_arrays(
                np.arange(len(node_ids) + 1) * stats.shape[1], stats.ravel()
            ),
            "rawCount": n_rows[node_ids].astype(np.int64),
            "gain": gains[node_ids],
            "leftChild": np.where(is_split, left, -1).astype(np.int32),
            "rightChild": np.where(is_split, left + 1, -1).astype(np.int32),
            "split": pa.record_batch(split).to_struct_array(),
        }
        return pa.record_batch(fields).to_struct_array()


def _metadata_json(
    spark: SparkSession, model_class: type[Model], uid: str, **extra_metadata: object
) -> str:
    jvm_class_name = f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"
    header = {
        "class": jvm_class_name,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": uid,
    }
    return json.dumps(header | {"paramMap": {}, "defaultParamMap": {}} | extra_metadata)


def as_mllib_model(
    spark: SparkSession, estimator: Estimator, trees: Sequence[GrownTree], n_inputs: int
) -> Model:
    """Build the estimator's MLlib model from the given trees. MLlib can only import trees by loading a saved model."""
    (model_class, tree_class), params = (
        MODEL_CLASSES[type(estimator)],
        estimator.extractParamMap().items(),
    )
    metadata = _metadata_json(
        spark,
        model_class,
        estimator.uid,
        paramMap={
            param.name: value for param, value in params if estimator.isSet(param)
        },
        defaultParamMap={
            param.name: value for param, value in params if not estimator.isSet(param)
        },
        numFeatures=n_inputs,
        numClasses=2,
        numTrees=len(trees),
    )
    tree_ids = np.arange(len(trees), dtype=np.int32)
    nodes = [tree.nodes() for tree in trees]
    tree_metadata = [_metadata_json(spark, tree_class, estimator.uid)] * len(trees)
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": tree_metadata,
            "weights": [tree.weight for tree in trees],
        },
        "data": {
            "treeID": tree_ids.repeat(list(map(len, nodes))),
            "nodeData": pa.concat_arrays(nodes),
        },
    }
    with files.temporary_folder(spark, get_shared_dir(spark), "trees") as model_dir:
        files.write_bytes(
            spark, files.join(model_dir, "metadata", "part-00000"), metadata.encode()
        )
        for name, columns in tables.items():
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.table(columns), buffer)
            files.write_bytes(
                spark,
                files.join(model_dir, name, "part-00000.parquet"),
                buffer.getvalue().to_pybytes(),
            )
        return model_class.load(model_dir)
