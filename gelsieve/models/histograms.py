"""Task-level tree training: build histograms from blocks of binned rows, and find the best splits from them.

A categorical feature is stored as one column with a bin per category. Each bin represents the split on that
category's one-hot indicator, so a row costs one addition per feature regardless of cardinality.

Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. The statistics of a node or bin
are the per-label counts for a forest classifier, and otherwise the count, sum and sum of squares of the target.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Keys: ``bins``, ``outcomes``, ``draws`` and, after a boosting round, ``predictions``. Each has a column per sample.
Block = dict[str, np.ndarray]

# Relative tolerance for treating gains as tied, so that block aggregation order cannot affect the chosen split.
_TIE = 1e-10


class Bins(NamedTuple):
    """Numeric feature thresholds and categorical cardinalities. A histogram concatenates all features' bins."""

    thresholds: list[np.ndarray]
    n_categories: list[int]

    @property
    def sizes(self) -> list[int]:
        return [*(len(edges) + 1 for edges in self.thresholds), *self.n_categories]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum([0, *self.sizes])

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes))

    @property
    def places(self) -> np.ndarray:
        """The input vector index of each bin's numeric feature or one-hot indicator."""
        widths = [*self.sizes[: len(self.thresholds)], *[1] * sum(self.n_categories)]
        return np.repeat(np.arange(len(widths)), widths)

    def of(self, inputs: np.ndarray) -> np.ndarray:
        """Convert compact inputs to bin indices."""
        numeric_bins = (
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, inputs)
        )
        return np.array([*numeric_bins, *inputs[len(self.thresholds) :]], self.dtype)

    def routes(
        self, split_bins: np.ndarray, is_set_left: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's split column, and the start and length of the wraparound bin range routed right."""
        starts = self.starts
        column = np.searchsorted(starts, split_bins.clip(0), "right") - 1
        local_bin = split_bins - starts[column]
        is_numeric = column < len(self.thresholds)
        max_bin = np.iinfo(self.dtype).max
        count = np.select(
            [split_bins < 0, is_numeric, is_set_left],
            [0, max_bin - local_bin, max_bin],
            1,
        )
        return (
            column,
            (local_bin + (is_numeric | is_set_left)).astype(self.dtype),
            count.astype(self.dtype),
        )


def _route_to_nodes(bins: np.ndarray, routes: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's node ID one level below those in ``routes``. Rows that reach a leaf keep going left."""
    column, first_bin, count = routes
    starts = column * bins.shape[1]
    rows = np.arange(bins.shape[1])
    node_ids = np.ones(1, np.intp)
    for _ in range(len(column).bit_length() - 1):
        node_ids = 2 * node_ids + (
            bins.take(starts.take(node_ids) + rows) - first_bin.take(node_ids)
            < count.take(node_ids)
        )
    return np.broadcast_to(node_ids, rows.shape)


def _tree_targets(block: Block, target: int, is_log_loss: bool) -> np.ndarray:
    """Return the next tree's targets: the labels at first, then the negative loss gradient (pseudo-residuals)."""
    labels = (
        2 * block["outcomes"][target] - 1 if is_log_loss else block["outcomes"][target]
    )
    if "predictions" not in block:
        return labels
    predictions = block["predictions"][target]
    return (
        4 * labels / (1 + np.exp(2 * labels * predictions))
        if is_log_loss
        else 2 * (labels - predictions)
    )


def with_round(
    trees: Sequence[tuple[Sequence[np.ndarray], np.ndarray]], block: Block
) -> Block:
    """Add a boosting round to the predictions. ``trees`` holds one (routes, node values) pair per target."""
    updates = np.array(
        [
            values.take(_route_to_nodes(block["bins"], routes))
            for routes, values in trees
        ]
    )
    return block | {"predictions": block.get("predictions", 0) + updates}


class Search(NamedTuple):
    """Histogram-based split finder. ``class_weights`` is set only for forest classifiers."""

    bins: Bins
    leaf_rows: int
    is_log_loss: bool
    class_weights: np.ndarray | None

    def histogram(
        self,
        block: Block,
        target: int,
        draw: int,
        routes: Sequence[np.ndarray],
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Aggregate one tree's sampled rows into a (statistic, node, bin) array. Class weights are applied later."""
        bins = block["bins"]
        targets = _tree_targets(block, target, self.is_log_loss)
        counts = np.ones(len(targets))
        if len(block["draws"]):
            in_bag = np.flatnonzero(block["draws"][draw])
            bins = bins.take(in_bag, 1)
            targets = targets[in_bag]
            counts = block["draws"][draw][in_bag].astype(float)
        # Rows that have already reached a leaf accumulate in an extra slot, which is discarded.
        n_slots = len(nodes) + 1
        slot_by_node = np.full(2 * len(routes[0]), len(nodes))
        slot_by_node[nodes] = np.arange(len(nodes))
        slots = slot_by_node.take(_route_to_nodes(bins, routes))
        if self.class_weights is None:
            n_labels, terms = 1, [counts, counts * targets, counts * targets * targets]
        else:
            n_labels, terms, slots = (
                2,
                [counts],
                slots + n_slots * targets.astype(np.intp),
            )
        histograms = []
        flat_indices = np.empty_like(slots)
        for column, size in zip(bins, self.bins.sizes):
            np.add(np.multiply(slots, size, out=flat_indices), column, out=flat_indices)
            stats = [
                np.bincount(flat_indices, term, n_labels * n_slots * size)
                for term in terms
            ]
            histograms.append(np.reshape(stats, (-1, n_slots, size))[:, :-1])
        return np.concatenate(histograms, axis=2, dtype=float)

    def best_splits(
        self, histogram: np.ndarray, feature_subsets: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return each node's split bin (-1 if none), whether a set indicator goes left, and its child statistics.

        Each node considers only the inputs in its row of ``feature_subsets``. Ties go to the first one listed.
        """
        starts = self.bins.starts
        input_ids = self.bins.places
        n_numeric = len(self.bins.thresholds)
        stats_in = histogram.copy()
        for start, end in zip(starts[:n_numeric], starts[1:]):
            np.cumsum(histogram[..., start:end], axis=2, out=stats_in[..., start:end])
        stats_out = histogram[..., : starts[1]].sum(axis=2, keepdims=True) - stats_in
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            (n_in, weight_in, mean_in), (n_out, weight_out, mean_out) = self._moments(
                stats_in
            ), self._moments(stats_out)
            gains = weight_in * weight_out * (mean_in - mean_out) ** 2
        ranks = np.broadcast_to(input_ids, gains.shape)
        if feature_subsets is not None:
            ranks = np.full((len(feature_subsets), input_ids[-1] + 1), len(input_ids))
            np.put_along_axis(
                ranks, feature_subsets, np.arange(feature_subsets.shape[1]), axis=1
            )
            ranks = ranks[:, input_ids]
        gains[
            (np.minimum(n_in, n_out) < self.leaf_rows) | (ranks == len(input_ids))
        ] = 0
        max_gain = gains.max(axis=1)
        split_bins = np.where(
            gains >= max_gain[:, None] * (1 - _TIE), ranks, len(input_ids)
        ).argmin(axis=1)

        best = np.arange(len(split_bins)), split_bins
        stats_in = stats_in[:, *best]
        stats_out = stats_out[:, *best]
        is_lower = (
            mean_in[best] < mean_out[best]
            if self.class_weights is None
            else stats_in[1] < stats_out[1]
        )
        is_numeric = input_ids[split_bins] < n_numeric
        child_stats = np.where(
            is_numeric | is_lower, [stats_in, stats_out], [stats_out, stats_in]
        )
        return (
            np.where(max_gain > 0, split_bins, -1),
            is_lower & ~is_numeric,
            *child_stats,
        )

    def _moments(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row count, total weight and mean target."""
        if self.class_weights is None:
            return stats[0], stats[0], stats[1] / stats[0]
        neg_weight, pos_weight = (
            count * weight for count, weight in zip(stats, self.class_weights)
        )
        return (
            stats[0] + stats[1],
            neg_weight + pos_weight,
            pos_weight / (neg_weight + pos_weight),
        )

    def describe(self, stats: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's row count, weight, prediction and impurity (Gini or variance)."""
        with np.errstate(divide="ignore", invalid="ignore"):
            n_rows, weight, mean = self._moments(stats)
            if self.class_weights is None:
                return (
                    n_rows,
                    weight,
                    mean,
                    (stats[2] - stats[1] * stats[1] / weight) / weight,
                )
        return n_rows, weight, (mean > 0.5).astype(float), 2 * mean * (1 - mean)
