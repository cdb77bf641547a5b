"""Fit learners on training splits without leaking held-out data."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.concurrency import CapacityLimiter, run_concurrently, storage_bytes
from gelsieve.errors import TooFewRowsError
from gelsieve.functions.score import has_all_targets
from gelsieve.models.ensembles import (
    MAX_BLOCK_ROWS,
    CompactRows,
    supports_joint_fit,
    compact_rows,
    fit_ensembles,
)
from gelsieve.models.features import STANDARD_FEATURES, Features
from gelsieve.models.fitted import FittedModel, ScreeningModel, set_output_columns
from gelsieve.models.learners import (
    CLASS_WEIGHT,
    CLASSIFICATION,
    REGRESSION,
    Learner,
    TrainingData,
)
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing, fit_on_subsets
from gelsieve.operators.folds import balanced_class_weight
from gelsieve.operators.samples import labelled
from gelsieve.settings import Settings
from gelsieve.sources.scratch import checkpointed

ROW_ID = ("row_id",)
SHEET_ROW = ("file_path", "row_no")

_SINGLE_PARTITION_ROWS = 5_000

# Up to this row count, binning rows into blocks for `fit_ensembles` is not worth the extra Spark jobs.
MAX_UNBLOCKED_ROWS = 25_000

# Partitions needed to saturate a core. Additional concurrent fits would only evict each other's cached rows.
PARTITIONS_PER_CORE = 4

# A single fit leaves cores idle between tree levels. Up to this many partitions per core, a second fit is worth
# the memory, provided that the binned rows of both use at most this fraction of executor storage memory.
PAIRED_PARTITIONS_PER_CORE = 48
PAIRED_STORAGE_SHARE = 0.75

# The limiter is global because fits from all tasks and splits share executor memory.
_partitions_in_fits = CapacityLimiter()


@dataclass(frozen=True)
class Examples:
    """The dataset for one ML task, projected to a unique key, the extracted features and the targets."""

    task: str
    rows: DataFrame
    row_key: tuple[str, ...]
    features: Features
    targets: tuple[str, ...]

    def stored(self) -> Examples:
        """Return a copy with the rows checkpointed to avoid recomputation."""
        return replace(self, rows=checkpointed(self.rows))


def classification_examples(
    ml_table: DataFrame,
    features: Features = STANDARD_FEATURES,
    row_key: tuple[str, ...] = ROW_ID,
    kept: Sequence[str] = (),
) -> Examples:
    """Build classification examples from the labelled rows of an ML table."""
    rows = features.extract(labelled(ml_table)).select(
        *row_key, *kept, *features.columns, "label"
    )
    return Examples(CLASSIFICATION, rows, row_key, features, ("label",))


def regression_examples(
    ml_table: DataFrame,
    targets: Sequence[str],
    features: Features = STANDARD_FEATURES,
    row_key: tuple[str, ...] = ROW_ID,
) -> Examples:
    """Build regression examples from the rows that have every target, regardless of label."""
    rows = features.extract(ml_table.filter(has_all_targets(targets)))
    projected = rows.select(*row_key, *features.columns, *targets)
    return Examples(REGRESSION, projected, row_key, features, tuple(targets))


def training_partitions(n_rows: int, settings: Settings) -> int:
    """Return the partition count for a training set. It ignores cluster size, so fits are reproducible."""
    sqrt_partitions = math.sqrt(n_rows / _SINGLE_PARTITION_ROWS)
    return max(
        1, math.ceil(sqrt_partitions), math.ceil(n_rows / settings.rows_per_fit_task)
    )


class OrderedRows:
    """Examples partitioned and sorted by key, since MLlib sampling depends on partition and row order.

    ``partition_counts`` holds each split's partition count. Splits with the same count share one sorted
    checkpoint. Other splits are not checkpointed, so Spark shuffles only their training rows.
    """

    def __init__(self, examples: Examples, partition_counts: Sequence[int]):
        self._examples = examples
        self._readers = Counter(partition_counts)
        self._by_partitions: dict[int, DataFrame] = {}
        self._lock = threading.Lock()

    def in_partitions(self, count: int) -> DataFrame:
        with self._lock:
            if count not in self._by_partitions:
                key = self._examples.row_key
                rows = self._examples.rows.repartition(
                    count, *key
                ).sortWithinPartitions(*key)
                self._by_partitions[count] = (
                    checkpointed(rows) if self._readers[count] > 1 else rows
                )
            return self._by_partitions[count]


class Split:
    """A training subset of checkpointed examples. Learners fitted on it share its input vectors."""

    def __init__(
        self,
        examples: Examples,
        ordered_rows: OrderedRows,
        in_training: Column,
        preprocessing: Preprocessing,
        n_rows: int,
        n_positive: int,
        settings: Settings,
    ):
        self.examples = examples
        self.in_training = in_training
        self.n_rows = n_rows
        self.n_positive = n_positive
        self.settings = settings
        self.partitions = training_partitions(n_rows, settings)
        self._ordered = ordered_rows
        self._preprocessing = preprocessing
        self._running_fits: Counter[int] = Counter()
        self._prepared: dict[int, TrainingData] = {}
        self._compact: CompactRows | None = None
        self._locks = {1: threading.Lock(), 2: threading.Lock()}

    @property
    def parallel_fits(self) -> int:
        """The number of concurrent fits needed to saturate the cores, or 1 if a single fit already does."""
        return min(
            self.settings.parallel_fits, 1 + self._busy_partitions // self.partitions
        )

    @property
    def parallel_models(self) -> int:
        """The number of models that fill `parallel_fits`, plus one to prepare or evaluate while the others fit."""
        fits_per_model = min(self.parallel_fits, len(self.examples.targets))
        return math.ceil(
            min(self.parallel_fits + fits_per_model, self.settings.parallel_fits)
            / fits_per_model
        )

    def parallel_fits_of(self, learner: Learner) -> int:
        """Return `parallel_fits` for a learner. Block-based tree fits use one core per block, not per partition."""
        if not self._grows_together(learner):
            return self.parallel_fits
        return min(
            self.settings.parallel_fits,
            1 + self._busy_partitions // math.ceil(self.n_rows / MAX_BLOCK_ROWS),
        )

    @property
    def _busy_partitions(self) -> int:
        return (
            PARTITIONS_PER_CORE
            * self.examples.rows.sparkSession.sparkContext.defaultParallelism
        )

    def fit(self, learner: Learner) -> FittedModel:
        """Fit one independent model per target."""
        if not self.n_rows:
            raise TooFewRowsError(f"There are no rows to fit {learner.name} on")
        if self._grows_together(learner):
            models = zip(
                self.examples.targets,
                fit_ensembles(learner, self._compact_rows(), self.settings),
            )
            models_by_target = {
                target: set_output_columns(model, learner.task, target)
                for target, model in models
            }
            return FittedModel(
                learner.name, learner.task, self._preprocessing, models_by_target
            )
        targets, parallelism, max_other_partitions = (
            self.examples.targets,
            self.parallel_fits,
            self._busy_partitions,
        )
        if parallelism == 1 and self._has_room_for_two(learner):
            parallelism, max_other_partitions = 2, self.partitions

        def fit_target(training: TrainingData, target: str) -> Model:
            with _partitions_in_fits.added(self.partitions, max_other_partitions):
                return set_output_columns(
                    learner.fit(training, target, self.settings), learner.task, target
                )

        with self._cached(learner.degree) as training:
            fits = [partial(fit_target, training, target) for target in targets]
            models = run_concurrently(training.rows.sparkSession, fits, parallelism)
        return FittedModel(
            learner.name,
            learner.task,
            training.preprocessing,
            dict(zip(targets, models)),
        )

    def predictions(
        self, model: FittedModel, wanted: Column | None = None
    ) -> DataFrame:
        """Predict on the examples, optionally filtered by ``wanted``. ``held_out`` flags the non-training rows."""
        rows = self.examples.rows.withColumn("held_out", ~self.in_training)
        return model.predict_features(rows if wanted is None else rows.filter(wanted))

    def _grows_together(self, learner: Learner) -> bool:
        return self.n_rows > MAX_UNBLOCKED_ROWS and supports_joint_fit(
            learner, self._preprocessing, self.settings
        )

    def _training_rows(self) -> DataFrame:
        return self._ordered.in_partitions(self.partitions).filter(self.in_training)

    def _compact_rows(self) -> CompactRows:
        with self._locks[1]:
            if self._compact is None:
                args = (
                    self.examples.targets,
                    self.n_rows,
                    self.n_positive,
                    self.settings.seed,
                )
                self._compact = compact_rows(
                    self._training_rows(), self._preprocessing, *args
                )
            return self._compact

    def _has_room_for_two(self, learner: Learner) -> bool:
        spark = self.examples.rows.sparkSession
        has_idle_cores = (
            self.partitions
            <= PAIRED_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        if not (
            has_idle_cores and learner.has_trees and self.settings.parallel_fits > 1
        ):
            return False
        binned_bytes = self.n_rows * learner.binned_row_bytes(
            self._preprocessing.size, self.settings
        )
        return 2 * binned_bytes <= PAIRED_STORAGE_SHARE * storage_bytes(spark)

    @contextmanager
    def _cached(self, degree: int) -> Iterator[TrainingData]:
        """Yield the training data. If there are multiple targets, keep it persisted while any fit is running.

        DISK_ONLY leaves memory for MLlib's binned rows, which are read at every level of every tree.
        """
        with self._locks[degree]:
            if degree not in self._prepared:
                self._prepared[degree] = self._prepare(degree)
            training = self._prepared[degree]
            if not self._running_fits[degree] and len(self.examples.targets) > 1:
                training.rows.persist(StorageLevel.DISK_ONLY).count()
            self._running_fits[degree] += 1
        try:
            # A DataFrame checks for cached data only once, so each use needs a new DataFrame.
            yield training._replace(rows=training.rows.select("*"))
        finally:
            with self._locks[degree]:
                self._running_fits[degree] -= 1
                if not self._running_fits[degree]:
                    training.rows.unpersist()

    def _prepare(self, degree: int) -> TrainingData:
        """Build and checkpoint the training data, so that a fit's many jobs do not each carry its full lineage."""
        rows = self._training_rows()
        if degree == 2:
            # Polynomial terms take over ten times the space of their features, so they are not materialized.
            rows = checkpointed(rows)
            return TrainingData(
                rows, self._preprocessing.at_degree_two(rows), self.n_rows
            )
        vectors = self._with_outcomes(self._preprocessing.with_inputs(rows))
        if self.n_rows == 1:
            # MLlib trees reject a feature whose metadata declares more categories than there are rows.
            vectors = vectors.withMetadata(INPUTS_COL, {})
        return TrainingData(checkpointed(vectors), self._preprocessing, self.n_rows)

    def _with_outcomes(self, inputs: DataFrame) -> DataFrame:
        if self.examples.task == REGRESSION:
            return inputs.select(INPUTS_COL, *self.examples.targets)
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        weight = balanced_class_weight(
            {0: self.n_rows - self.n_positive, 1: self.n_positive}
        )
        label = F.col("label").cast("double").alias("label", metadata=label_metadata)
        return inputs.select(INPUTS_COL, label, weight.alias(CLASS_WEIGHT))


def _profile_subsets(
    rows: DataFrame, features: Features, subsets: Sequence[Column], has_labels: bool
) -> tuple[list[Preprocessing], Sequence[Sequence[int]]]:
    """Fit preprocessing on each subset, and count its total and positive (label 1) rows."""
    is_positive = F.col("label") == 1 if has_labels else F.lit(False)
    count_exprs = [
        F.array(F.count_if(subset), F.count_if(subset & is_positive))
        for subset in subsets
    ]
    preprocessors, subset_counts = run_concurrently(
        rows.sparkSession,
        [
            partial(fit_on_subsets, rows, features, subsets),
            rows.agg(*count_exprs).first,
        ],
    )
    return preprocessors, subset_counts


def make_splits(
    examples: Examples, subsets: Sequence[Column], settings: Settings
) -> list[Split]:
    """Create one split per filter condition on checkpointed examples, fitting their preprocessing together."""
    preprocessors, subset_counts = _profile_subsets(
        examples.rows, examples.features, subsets, examples.task == CLASSIFICATION
    )
    ordered_rows = OrderedRows(
        examples, [training_partitions(n_rows, settings) for n_rows, _ in subset_counts]
    )
    return [
        Split(examples, ordered_rows, subset, preprocessing, *counts, settings)
        for subset, preprocessing, counts in zip(subsets, preprocessors, subset_counts)
    ]


def task_splits(
    ml_table: DataFrame,
    targets: Mapping[str, Sequence[str]],
    settings: Settings,
    features: Features = STANDARD_FEATURES,
    row_key: tuple[str, ...] = ROW_ID,
) -> dict[str, Split]:
    """Create a split of all eligible rows for each task in ``targets``.

    The ML table is read once, and preprocessing for all tasks is fitted together.
    """
    shared_cols = (*row_key, *features.columns)
    all_targets = (name for names in targets.values() for name in names)
    rows = checkpointed(features.extract(ml_table).select(*shared_cols, *all_targets))
    is_labelled = F.col("label").isNotNull()
    subsets = [
        is_labelled if task == CLASSIFICATION else has_all_targets(names)
        for task, names in targets.items()
    ]

    def build_split(
        task: str,
        is_eligible: Column,
        preprocessing: Preprocessing,
        counts: Sequence[int],
    ) -> Split:
        task_targets = tuple(targets[task])
        examples = Examples(
            task,
            rows.filter(is_eligible).select(*shared_cols, *task_targets),
            row_key,
            features,
            task_targets,
        )
        ordered_rows = OrderedRows(examples, [training_partitions(counts[0], settings)])
        return Split(
            examples, ordered_rows, F.lit(True), preprocessing, *counts, settings
        )

    preprocessors, subset_counts = _profile_subsets(
        rows, features, subsets, CLASSIFICATION in targets
    )
    return dict(
        zip(targets, map(build_split, targets, subsets, preprocessors, subset_counts))
    )


def fit_model(examples: Examples, learner: Learner, settings: Settings) -> FittedModel:
    """Fit a learner and its preprocessing on all the examples."""
    (split,) = make_splits(examples.stored(), [F.lit(True)], settings)
    return split.fit(learner)


def holdout_predictions(
    examples: Examples, learner: Learner, is_held_out: Column, settings: Settings
) -> DataFrame:
    """Fit on the examples that are not held out, then predict on both training and held-out examples."""
    (split,) = make_splits(examples.stored(), [~is_held_out], settings)
    return split.predictions(split.fit(learner))


def fit_screen(
    ml_table: DataFrame,
    classifier: Learner,
    regressor: Learner,
    settings: Settings,
    targets: Sequence[str] | None = None,
    features: Features = STANDARD_FEATURES,
    row_key: tuple[str, ...] = ROW_ID,
) -> ScreeningModel:
    """Fit the given classifier and regressor on all eligible rows of an ML table, without model selection."""
    targets = settings.targets if targets is None else targets
    targets_by_task = {CLASSIFICATION: ["label"]} | (
        {REGRESSION: targets} if targets else {}
    )
    splits = task_splits(ml_table, targets_by_task, settings, features, row_key)
    fits = [
        partial(split.fit, learner)
        for split, learner in zip(splits.values(), (classifier, regressor))
    ]
    models_by_task = dict(zip(splits, run_concurrently(ml_table.sparkSession, fits)))
    return ScreeningModel(
        models_by_task[CLASSIFICATION], models_by_task.get(REGRESSION)
    )
