"""Train random forests or gradient-boosted trees for all targets jointly, with one Spark job per tree level.

MLlib fits one target at a time, re-bins the rows for each, stores four bytes per one-hot feature per row, and scans
every one-hot feature at every level. Here the rows are binned once, to one byte per feature, and cached in blocks.
Tasks compute per-block histograms, Spark aggregates them by tree, and only the best splits are collected.

Thresholds, sampling and gains match MLlib, so the trees are identical, except that MLlib lets floating-point rounding
break ties between splits of equal gain. The result is a standard MLlib model per target.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.models import draws, histograms, scorers
from gelsieve.models.grown_trees import MODEL_CLASSES, GrownTree, as_mllib_model
from gelsieve.models.histograms import Bins, Block, Search
from gelsieve.models.learners import CLASSIFICATION, Learner
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing
from gelsieve.models.scorers import lists_to_columns
from gelsieve.operators.frames import codegen_boundary
from gelsieve.settings import Settings
from gelsieve.sources.scratch import checkpointed

# Pickle by value so that training does not require the package on the executors.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(scorers)

# MLlib defaults: maximum bins per numeric feature, and approximate sample size for computing bin thresholds.
MAX_BINS = 32
THRESHOLD_ROWS = 10_000

MAX_BLOCK_ROWS = 250_000
MAX_BLOCK_BYTES = 48 * 2**20

# A task holds a whole tree level in memory. Deeper or wider trees fall back to MLlib, which processes a level in chunks.
MAX_LEVEL_CELLS = 2_000_000

# Limits on the histogram cells aggregated per task and shuffled per job.
_CELLS_PER_TASK = 2_000_000
_CELLS_PER_JOB = 100_000_000

# Fewer trees per task would not justify the cost of re-reading a block.
_MIN_TREES_PER_TASK = 4

_ROUNDS_PER_CHECKPOINT = 20

_SHARED_PARAMETERS = {"maxDepth", "minInstancesPerNode", "featureSubsetStrategy"}
_FOREST_PARAMETERS = {*_SHARED_PARAMETERS, "numTrees", "weightCol"}
_BOOSTING_PARAMETERS = {*_SHARED_PARAMETERS, "maxIter", "stepSize", "subsamplingRate"}

# Cached because all folds of a hyperparameter search use the same sequence of feature subsets.
_cached_feature_subsets = lru_cache(maxsize=32)(draws.FeatureSubsets)


def _subset_size(strategy: str, n_inputs: int) -> int | None:
    """Return the number of candidate features per split, or None if only MLlib supports the strategy."""
    if strategy.startswith("0."):
        return math.ceil(float(strategy) * n_inputs)
    return {"all": n_inputs, "sqrt": math.ceil(math.sqrt(n_inputs))}.get(strategy)


def supports_joint_fit(
    learner: Learner, preprocessing: Preprocessing, settings: Settings
) -> bool:
    """Return whether `fit_ensembles` supports the learner."""
    params = learner.parameters(settings)
    supported_params = _FOREST_PARAMETERS if learner.is_forest else _BOOSTING_PARAMETERS
    if not (
        learner.estimator in MODEL_CLASSES
        and params.get("maxDepth")
        and set(params) <= supported_params
    ):
        return False
    strategy = params.get(
        "featureSubsetStrategy", "all" if "maxIter" in params else "auto"
    )
    n_cells = 2 ** (params["maxDepth"] - 1) * (
        MAX_BINS * len(preprocessing.numbers) + preprocessing.vocabulary.size
    )
    has_tree_count = learner.is_forest or "maxIter" in params
    return (
        has_tree_count
        and bool(_subset_size(strategy, preprocessing.size))
        and n_cells <= MAX_LEVEL_CELLS
    )


class CompactRows(NamedTuple):
    """Checkpointed compact inputs and targets, with a bounded ``sample`` for computing bin thresholds."""

    rows: DataFrame
    preprocessing: Preprocessing
    targets: tuple[str, ...]
    n_rows: int
    n_positive: int
    sample: pa.Table


def compact_rows(
    rows: DataFrame,
    preprocessing: Preprocessing,
    targets: tuple[str, ...],
    n_rows: int,
    n_positive: int,
    seed: int,
) -> CompactRows:
    """Encode, checkpoint and sample extracted training rows for reuse across `fit_ensembles` calls.

    Sampling depends on partition IDs, which `codegen_boundary` may permute, so it is applied here as for input vectors.
    """
    compact_df = checkpointed(
        codegen_boundary(
            preprocessing.with_compact_inputs(rows, INPUTS_COL).select(
                INPUTS_COL, *targets
            )
        )
    )
    sample = draws.threshold_sample(compact_df, THRESHOLD_ROWS / n_rows, seed).toArrow()
    return CompactRows(compact_df, preprocessing, targets, n_rows, n_positive, sample)


def _quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split the sample into equal-weight bins. As in MLlib, missing weight counts as zero values."""
    is_zero = values == 0
    values = values[~is_zero]
    weights = weights[~is_zero]
    if (missing_weight := expected_weight - weights.sum()) > 100 * len(
        values
    ) * np.finfo(float).eps:
        values = np.append(values, 0)
        weights = np.append(weights, missing_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    thresholds = []
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    stride = expected_weight / MAX_BINS
    target_weight = stride
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += stride
    return np.array(thresholds)


def fit_ensembles(
    learner: Learner, data: CompactRows, settings: Settings
) -> list[Model]:
    """Fit one model per target, equivalent to `Learner.fit`, sharing each pass over the data across targets."""
    trainer = _EnsembleTrainer(learner, data, settings)
    trees_by_target = trainer.run()
    builders = [
        partial(
            as_mllib_model,
            trainer.spark,
            learner.configured(target, settings),
            trees,
            data.preprocessing.size,
        )
        for target, trees in zip(data.targets, trees_by_target)
    ]
    return run_concurrently(trainer.spark, builders)


class _EnsembleTrainer:
    """Trains one learner on all targets jointly."""

    def __init__(self, learner: Learner, data: CompactRows, settings: Settings):
        self.spark = data.rows.sparkSession
        self.data = data
        self.seed = settings.seed
        self.is_forest = learner.is_forest
        self.estimator = learner.configured(data.targets[0], settings)
        self.n_trees = (
            self.estimator.getNumTrees()
            if self.is_forest
            else self.estimator.getMaxIter()
        )
        is_classifier = learner.task == CLASSIFICATION
        class_weights = (
            self._class_weights() if is_classifier and self.is_forest else None
        )
        min_leaf_rows = self.estimator.getMinInstancesPerNode()
        self.search = Search(
            self._bins(class_weights),
            min_leaf_rows,
            is_classifier and not self.is_forest,
            class_weights,
        )

    def run(self) -> list[list[GrownTree]]:
        """Train and return each target's trees. Forest trees are trained together, boosted trees one round at a time."""
        cached_rdds = [self._blocks().persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            if self.is_forest:
                return self._grow(cached_rdds[0], range(self.n_trees), 1.0)
            trees_by_target = self._grow(cached_rdds[0], range(1), 1.0)
            for round_no in range(1, self.n_trees):
                latest_trees = [
                    (trees[-1].routes, trees[-1].values) for trees in trees_by_target
                ]
                blocks = (
                    cached_rdds[0]
                    .map(partial(histograms.with_round, latest_trees))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                cached_rdds.append(blocks)
                if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                new_trees = self._grow(
                    blocks, range(round_no, round_no + 1), self.estimator.getStepSize()
                )
                trees_by_target = list(map(operator.add, trees_by_target, new_trees))
                cached_rdds.pop(0).unpersist()
            return trees_by_target
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()

    def _class_weights(self) -> np.ndarray:
        if not self.estimator.isSet("weightCol"):
            return np.ones(2)
        class_counts = np.array(
            [self.data.n_rows - self.data.n_positive, self.data.n_positive]
        )
        return self.data.n_rows / (
            np.count_nonzero(class_counts) * class_counts.clip(1)
        )

    def _bins(self, class_weights: np.ndarray | None) -> Bins:
        sample = self.data.sample
        preprocessing = self.data.preprocessing
        n_rows = self.data.n_rows
        inputs = lists_to_columns(
            sample[INPUTS_COL].combine_chunks(), len(preprocessing.compact_columns)
        )
        weights = (
            np.ones(len(sample))
            if class_weights is None
            else class_weights[sample[1].to_numpy().astype(int)]
        )
        expected_weight = min(1, THRESHOLD_ROWS / n_rows) * n_rows
        thresholds = [
            _quantile_thresholds(values, weights, expected_weight)
            for values in inputs[: len(preprocessing.numbers)]
        ]
        return Bins(
            thresholds,
            [
                categories.size
                for categories in preprocessing.vocabulary.columns.values()
            ],
        )

    def _blocks(self) -> RDD[Block]:
        """Build blocks of binned rows with their targets and per-tree sample counts, merging several partitions per block."""
        bins = self.search.bins
        n_trees = self.n_trees
        is_forest = self.is_forest
        subsampling_rate = self.estimator.getSubsamplingRate()
        n_targets = len(self.data.targets)
        n_masks = n_trees if subsampling_rate < 1 else 0
        schema = "part int, arrays binary"

        def serialize_arrays(
            batch: pa.RecordBatch, **arrays: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {"part": batch["part"][:1], "arrays": [pickle.dumps(arrays)]}
            )

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            binned_batches = []
            for batch in batches:
                inputs = lists_to_columns(batch[INPUTS_COL], len(bins.sizes))
                masks = lists_to_columns(batch["drawn"], n_masks)
                binned_batches.append(
                    (
                        bins.of(inputs),
                        lists_to_columns(batch["outcomes"], n_targets),
                        masks,
                    )
                )
            if binned_batches:
                yield serialize_arrays(
                    batch,
                    **dict(
                        zip(
                            ("bins", "outcomes", "draws"),
                            map(np.hstack, zip(*binned_batches)),
                        )
                    ),
                )

        def count_bootstrap_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if partition_batches := list(batches):
                slots = np.concatenate(
                    [batch["slot"].to_numpy() for batch in partition_batches]
                )
                yield serialize_arrays(
                    partition_batches[0], copies=np.bincount(slots).astype(np.int8)
                )

        def assemble_block(records: Iterable[Row]) -> Iterator[Block]:
            arrays_by_partition = {}
            for partition_id, payload in records:
                arrays_by_partition.setdefault(partition_id, {}).update(
                    pickle.loads(payload)
                )
            partitions = [
                arrays_by_partition[partition_id]
                for partition_id in sorted(arrays_by_partition)
            ]
            for arrays in partitions if is_forest else ():
                counts = arrays.get("copies", np.zeros(0, np.int8))
                arrays["draws"] = (
                    np.pad(counts, (0, arrays["bins"].shape[1] * n_trees - len(counts)))
                    .reshape(-1, n_trees)
                    .T
                )
            if partitions:
                names = ("bins", "outcomes", "draws")
                yield {
                    name: np.ascontiguousarray(
                        np.hstack([arrays[name] for arrays in partitions])
                    )
                    for name in names
                }

        arrays_df = self.data.rows.select(
            F.spark_partition_id().alias("part"),
            INPUTS_COL,
            F.array(*self.data.targets).cast("array<double>").alias("outcomes"),
            draws.boosting_sample_mask(n_masks, subsampling_rate, self.seed).alias(
                "drawn"
            ),
        ).mapInArrow(bin_partition, schema)
        if is_forest:
            arrays_df = arrays_df.union(
                draws.bootstrap(self.data.rows, n_trees, self.seed).mapInArrow(
                    count_bootstrap_samples, schema
                )
            )
        row_bytes = (
            len(bins.sizes) * bins.dtype.itemsize
            + 16 * n_targets
            + (n_trees if is_forest else n_masks)
        )
        n_blocks = math.ceil(
            self.data.n_rows / min(MAX_BLOCK_ROWS, MAX_BLOCK_BYTES / row_bytes)
        )
        return arrays_df.repartitionById(
            n_blocks, F.col("part") % n_blocks
        ).rdd.mapPartitions(assemble_block)

    def _grow(
        self, blocks: RDD[Block], numbers: range, weight: float
    ) -> list[list[GrownTree]]:
        """Grow the trees whose IDs are in ``numbers`` for each target, one level at a time."""
        max_depth = self.estimator.getMaxDepth()
        n_inputs = self.data.preprocessing.size
        targets = range(len(self.data.targets))
        trees = {
            (target, tree_id): GrownTree(self.search, max_depth, weight)
            for target in targets
            for tree_id in numbers
        }
        subset_size = _subset_size(self.estimator.getFeatureSubsetStrategy(), n_inputs)
        sampler = (
            _cached_feature_subsets(
                self.spark, n_inputs, subset_size, self.seed + numbers[0]
            )
            if subset_size < n_inputs
            else None
        )
        tree_order = [numbers[::-1] for _ in targets]
        offsets = [0 for _ in targets]
        for _ in range(max_depth):
            active_trees, subsets = {
                key: tree for key, tree in trees.items() if len(tree.open)
            }, {}
            for target in targets if sampler else ():
                active_ids = [
                    tree_id
                    for tree_id in tree_order[target]
                    if (target, tree_id) in active_trees
                ]
                for tree_id in active_ids:
                    start, offsets[target] = offsets[target], offsets[target] + len(
                        trees[target, tree_id].open
                    )
                    subsets[target, tree_id] = sampler.between(start, offsets[target])
                tree_order[target] = draws.tree_processing_order(self.spark, active_ids)
            for key, splits in self._best_splits(blocks, active_trees, subsets):
                trees[key].split(*splits)
        return [[trees[target, tree_id] for tree_id in numbers] for target in targets]

    def _best_splits(
        self,
        blocks: RDD[Block],
        trees: Mapping[tuple, GrownTree],
        subsets: Mapping[tuple, np.ndarray],
    ) -> Iterator[tuple[tuple, Sequence[np.ndarray]]]:
        """Yield the best splits for each tree's open nodes. With fewer blocks than cores, also parallelize across trees."""
        split_finder = self.search
        sc = self.spark.sparkContext
        n_blocks = blocks.getNumPartitions()
        levels = [(key, tree.routes, tree.open) for key, tree in trees.items()]
        n_cells = sum(len(tree.open) for tree in trees.values()) * sum(
            split_finder.bins.sizes
        )
        n_jobs = min(len(levels), math.ceil(n_cells * n_blocks / _CELLS_PER_JOB))
        n_cores = sc.defaultParallelism

        def compute_histograms(
            pair: tuple[Block, list],
        ) -> Iterator[tuple[int, np.ndarray]]:
            block, tree_group = pair
            for index, (key, routes, nodes) in tree_group:
                yield index, split_finder.histogram(block, *key, routes, nodes)

        def select_splits(
            feature_subsets: list, block_histograms: Iterable[tuple[int, np.ndarray]]
        ) -> Iterator[tuple]:
            totals = {}
            for index, histogram in block_histograms:
                totals[index] = totals.get(index, 0) + histogram
            return (
                (index, split_finder.best_splits(total, feature_subsets[index]))
                for index, total in totals.items()
            )

        for job in (levels[offset::n_jobs] for offset in range(n_jobs)):
            n_groups = max(1, min(len(job) // _MIN_TREES_PER_TASK, n_cores // n_blocks))
            n_groups = min(
                len(job), max(n_groups, math.ceil(n_cells / n_jobs / _CELLS_PER_TASK))
            )
            n_reducers = min(
                len(job), math.ceil(n_cells * n_blocks / n_jobs / _CELLS_PER_TASK)
            )
            indexed_levels = list(enumerate(job))
            tree_groups = sc.parallelize(
                [indexed_levels[offset::n_groups] for offset in range(n_groups)],
                n_groups,
            )
            histograms_by_tree = (
                blocks.cartesian(tree_groups)
                .flatMap(compute_histograms)
                .partitionBy(n_reducers, int)
            )
            best_splits = histograms_by_tree.mapPartitions(
                partial(select_splits, [subsets.get(key) for key, *_ in job])
            ).collect()
            histograms_by_tree.cleanShuffleDependencies()
            yield from ((job[index][0], splits) for index, splits in best_splits)
