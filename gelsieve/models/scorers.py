"""Vectorised scoring inside a Python task, using fitted models stored as NumPy arrays.

A scorer takes the columns of `Preprocessing.with_compact_inputs`. They only need to be broadcastable,
so a Cartesian product of materials can be scored without duplicating each material per combination.
All operations are elementwise, so identical inputs give identical outputs regardless of batch position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Inputs = Sequence[np.ndarray]

# Traverse trees in blocks of rows that fit in the CPU cache.
_ROWS_PER_BLOCK = 16_384

# Maximum number of leaves that a uint8 can index.
_BYTE_LEAVES = 256


class Tree(NamedTuple):
    """A decision tree as arrays indexed by node, root first. ``values`` has shape (outputs, leaves).

    A row goes to a node's second child if ``low < inputs[column] <= high``, otherwise to the first.
    A leaf is its own child, and ``leaf_no`` is -1 for internal nodes.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    leaf_no: np.ndarray
    values: np.ndarray
    depth: int


def lists_to_columns(lists: pa.ListArray, count: int) -> np.ndarray:
    """Transpose Arrow lists of length ``count`` into one array per list position."""
    return lists.flatten().to_numpy().reshape(len(lists), count).T.copy()


def _leaves_for_rows(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, traversing the tree one level at a time."""
    n_rows = matrix.shape[1]
    offsets = tree.column * n_rows
    leaves = np.empty(n_rows, np.intp)
    for start in range(0, n_rows, _ROWS_PER_BLOCK):
        rows = np.arange(start, min(start + _ROWS_PER_BLOCK, n_rows))
        nodes = np.zeros(1, np.intp)
        for _ in range(tree.depth):
            value = matrix.take(offsets.take(nodes) + rows)
            nodes = tree.children.take(
                2 * nodes
                + ((tree.low.take(nodes) < value) & (value <= tree.high.take(nodes)))
            )
        leaves[start : start + len(rows)] = tree.leaf_no.take(nodes)
    return leaves


def _leaves_for_grid(tree: Tree, inputs: Inputs, node: int = 0) -> np.ndarray:
    """Return each grid cell's leaf index. A split is evaluated only along the axes on which its input varies."""
    if tree.leaf_no[node] >= 0:
        return np.uint8(tree.leaf_no[node])
    first_leaves, second_leaves = (
        _leaves_for_grid(tree, inputs, child) for child in tree.children[node]
    )
    value = inputs[tree.column[node]]
    takes_second = (tree.low[node] < value) & (value <= tree.high[node])
    leaves = (first_leaves ^ second_leaves) * takes_second.view(np.uint8)
    leaves ^= first_leaves
    return leaves


def _broadcast_shape(inputs: Inputs) -> tuple[int, ...]:
    return np.broadcast_shapes(*{column.shape for column in inputs})


def _iter_tree_outputs(
    trees: Sequence[Tree], inputs: Inputs
) -> Iterator[list[np.ndarray]]:
    """Yield the outputs of each tree in order."""
    shape, matrix = _broadcast_shape(inputs), None
    for tree in trees:
        if len(shape) > 1 and tree.values.shape[1] <= _BYTE_LEAVES:
            leaves = _leaves_for_grid(tree, inputs).astype(np.intp)
        else:
            if matrix is None:
                matrix = np.stack([np.broadcast_to(column, shape) for column in inputs])
            leaves = _leaves_for_rows(
                tree, matrix.reshape(len(inputs), math.prod(shape))
            ).reshape(shape)
        yield [values.take(leaves) for values in tree.values]


def _sum_tree_outputs(trees: Sequence[Tree], inputs: Inputs) -> np.ndarray:
    totals = np.zeros((len(trees[0].values), *_broadcast_shape(inputs)))
    for outputs in _iter_tree_outputs(trees, inputs):
        for total, output in zip(totals, outputs):
            total += output
    return totals


def _chance(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 - 1 / (1 + np.exp(log_odds))


def forest_mean(trees: Sequence[Tree], inputs: Inputs) -> np.ndarray:
    return _sum_tree_outputs(trees, inputs)[0] / len(trees)


def forest_chance(trees: Sequence[Tree], inputs: Inputs) -> np.ndarray:
    """Return the positive-class probability by soft voting. Each leaf contributes its class proportions."""
    neg_votes, pos_votes = _sum_tree_outputs(trees, inputs)
    return pos_votes / (neg_votes + pos_votes)


def boosted_sum(trees: Sequence[Tree], inputs: Inputs) -> np.ndarray:
    return _sum_tree_outputs(trees, inputs)[0]


def boosted_chance(trees: Sequence[Tree], inputs: Inputs) -> np.ndarray:
    """Return the positive-class probability. MLlib's boosting margin is half the log odds."""
    return _chance(2 * boosted_sum(trees, inputs))


def log_odds_by_round(trees: Sequence[Tree], inputs: Inputs) -> list[np.ndarray]:
    """Return the cumulative positive-class log odds after each boosting round."""
    return list(
        accumulate(2 * output for (output,) in _iter_tree_outputs(trees, inputs))
    )


def logistic_chance(
    intercept: float,
    terms: Sequence[tuple[float, float]],
    by_slot: Sequence[np.ndarray],
    inputs: Inputs,
) -> np.ndarray:
    """Return the positive-class probability from per-term (scale, coefficient) pairs and category coefficients."""
    n_numeric = len(inputs) - len(by_slot)
    numeric_inputs = inputs[:n_numeric]
    slots = inputs[n_numeric:]
    factors = [
        *((column, 1.0) for column in numeric_inputs),
        *combinations_with_replacement(numeric_inputs, 2),
    ]
    log_odds = np.zeros(_broadcast_shape(inputs))
    for (first, second), (scale, coefficient) in zip(factors, terms, strict=True):
        log_odds += first * second * scale * coefficient
    for slot, coefficients in zip(slots, by_slot):
        log_odds += coefficients.take(slot.astype(np.intp))
    return _chance(log_odds + intercept)


def each(scorers: Sequence, inputs: Inputs) -> list[np.ndarray]:
    """Apply each scorer to the same inputs and return their outputs."""
    return [scorer(inputs) for scorer in scorers]
