"""Candidate learners for model selection, with size presets from quick to full."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from gelsieve.models.logistic import fit_ridge_logistic
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing
from gelsieve.settings import Settings

CLASSIFICATION = "classification"
REGRESSION = "regression"

CLASS_WEIGHT = "class_weight"

# Maximum tree depth supported by MLlib.
DEEPEST = 30

_WORKING_FOREST = {"numTrees": 50, "maxDepth": 10}
_WORKING_ROUNDS = {"maxIter": 30}

# Cache each row's node IDs to avoid resending the partial trees to the tasks on every pass.
_NODE_CACHE = {"cacheNodeIds": True, "checkpointInterval": 20}

# Up to this many leaves, sending the trees is cheaper than the node ID cache, which scans the rows twice per pass.
MAX_SENT_LEAVES = 8_192

# Per-row object overhead on top of the bins, including the running prediction and error used by boosting.
_BYTES_AROUND_BINS = 256


class TrainingData(NamedTuple):
    """Training rows: input vectors for degree one, or unexpanded features for degree two."""

    rows: DataFrame
    preprocessing: Preprocessing
    n_rows: int


@dataclass(frozen=True, eq=False)
class Learner:
    """An MLlib estimator and its hyperparameters.

    Attributes:
        full: Hyperparameters for the full production model.
        quick: Tree count and depth overrides for the quick preset.
        degree: 1 for standardised features, 2 for scaled degree-two polynomial terms.
    """

    name: str
    task: str
    estimator: type[Estimator]
    full: Mapping[str, Any]
    quick: Mapping[str, Any] = field(default_factory=dict)
    degree: int = 1

    @property
    def is_forest(self) -> bool:
        return "numTrees" in self.full

    @property
    def has_trees(self) -> bool:
        return "maxDepth" in self.full

    def parameters(self, settings: Settings) -> dict[str, Any]:
        """Return the hyperparameters for the configured model size. Size settings apply only to tree models."""
        if not self.has_trees:
            return dict(self.full)
        presets = {
            "quick": self.quick,
            "working": _WORKING_FOREST if self.is_forest else _WORKING_ROUNDS,
        }
        param_names = {
            "trees": "numTrees" if self.is_forest else "maxIter",
            "depth": "maxDepth",
            "leaf_rows": "minInstancesPerNode",
        }
        overrides = {
            param_names[option]: value
            for option, value in settings.learner_sizes.get(self.name, {}).items()
        }
        return {**self.full, **presets.get(settings.model_size, {}), **overrides}

    def binned_row_bytes(self, n_inputs: int, settings: Settings) -> int:
        """Estimate the bytes MLlib caches per row: a bin per input, plus a sample count and node ID per forest tree."""
        return (
            _BYTES_AROUND_BINS
            + 4 * n_inputs
            + 8 * self.parameters(settings).get("numTrees", 1)
        )

    def fit(self, training: TrainingData, target: str, settings: Settings) -> Model:
        """Fit a model for one target."""
        if self.estimator is LogisticRegression:
            return fit_ridge_logistic(*training, self.parameters(settings)["maxIter"])
        return self.configured(target, settings).fit(training.rows)

    def configured(self, target: str, settings: Settings) -> Estimator:
        """Build the MLlib estimator for one target."""
        estimator = self.estimator(
            featuresCol=INPUTS_COL, labelCol=target, **self.parameters(settings)
        )
        if estimator.hasParam("seed"):
            estimator.setSeed(settings.seed)
        if self.is_forest:
            estimator.setMaxMemoryInMB(settings.forest_memory_mb)
            if estimator.getNumTrees() * 2 ** estimator.getMaxDepth() > MAX_SENT_LEAVES:
                estimator.setParams(**_NODE_CACHE)
        return estimator


_NINE_IN_TEN = {"subsamplingRate": 0.9, "featureSubsetStrategy": "0.9"}
_SMALL_TREES = {"maxDepth": 5, "minInstancesPerNode": 20}

FOREST_CLASSIFIER = Learner(
    "RF",
    CLASSIFICATION,
    RandomForestClassifier,
    full={
        "numTrees": 500,
        "maxDepth": DEEPEST,
        "featureSubsetStrategy": "sqrt",
        "weightCol": CLASS_WEIGHT,
    },
    quick={"numTrees": 20, "maxDepth": 8},
)
DEEP_BOOSTED_CLASSIFIER = Learner(
    "GBT_deep",
    CLASSIFICATION,
    GBTClassifier,
    full={"maxIter": 700, "maxDepth": 6, "stepSize": 0.05, **_NINE_IN_TEN},
    quick={"maxIter": 4},
)
SHALLOW_BOOSTED_CLASSIFIER = Learner(
    "GBT_shallow",
    CLASSIFICATION,
    GBTClassifier,
    full={
        "maxIter": 1000,
        "stepSize": 0.05,
        "featureSubsetStrategy": "0.9",
        **_SMALL_TREES,
    },
    quick={"maxIter": 5, "maxDepth": 4},
)
QUADRATIC_LOGISTIC = Learner(
    "LogRegPoly2",
    CLASSIFICATION,
    LogisticRegression,
    full={"maxIter": 5000},
    degree=2,
)

# Subsampling is disabled so that the learning curve reflects only the number of boosting rounds.
UNSAMPLED_BOOSTED_CLASSIFIER = Learner(
    "GBT_unsampled",
    CLASSIFICATION,
    GBTClassifier,
    full={"maxIter": 700, "maxDepth": 6, "stepSize": 0.05},
)

# Predicts labels but not probabilities, so it cannot be ranked by AUC and is excluded from model selection.
MARGIN_CLASSIFIER = Learner(
    "LinearSVC",
    CLASSIFICATION,
    LinearSVC,
    full={"maxIter": 200, "regParam": 0.001},
)

FOREST_REGRESSOR = Learner(
    "RF_MO",
    REGRESSION,
    RandomForestRegressor,
    full={"numTrees": 700, "maxDepth": DEEPEST, "featureSubsetStrategy": "all"},
    quick={"numTrees": 3, "maxDepth": 5},
)
DEEP_BOOSTED_REGRESSOR = Learner(
    "GBT_deep_MO",
    REGRESSION,
    GBTRegressor,
    full={"maxIter": 1000, "maxDepth": 8, "stepSize": 0.05, **_NINE_IN_TEN},
    quick={"maxIter": 2, "maxDepth": 5},
)
SHALLOW_BOOSTED_REGRESSOR = Learner(
    "GBT_shallow_MO",
    REGRESSION,
    GBTRegressor,
    full={"maxIter": 1400, "stepSize": 0.05, **_SMALL_TREES},
    quick={"maxIter": 3, "maxDepth": 4},
)

CLASSIFIERS = (
    FOREST_CLASSIFIER,
    DEEP_BOOSTED_CLASSIFIER,
    SHALLOW_BOOSTED_CLASSIFIER,
    QUADRATIC_LOGISTIC,
)
REGRESSORS = (FOREST_REGRESSOR, DEEP_BOOSTED_REGRESSOR, SHALLOW_BOOSTED_REGRESSOR)
TREE_LEARNERS = tuple(
    learner for learner in (*CLASSIFIERS, *REGRESSORS) if learner.has_trees
)
