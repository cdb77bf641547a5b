"""Degree-2 polynomial expansion: the original features, followed by their squares and pairwise interactions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PolynomialExpansion, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expand rows in small batches so that wide feature sets do not exhaust task memory.
_TERMS_PER_BLOCK = 2**22


class TermStats(NamedTuple):
    """The mean and population standard deviation of each polynomial term."""

    means: list[float]
    stds: list[float]

    @property
    def divisors(self) -> list[float]:
        return [std or 1.0 for std in self.stds]


def term_factors(names: Sequence[str]) -> list[tuple[str, str | None]]:
    """Return the factors of each term in order: x, y, xx, xy, yy. There is no constant term."""
    return [*((name, None) for name in names), *combinations_with_replacement(names, 2)]


def with_terms(
    df: DataFrame, feature_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the polynomial terms as one vector column. Separate columns would be too wide for codegen."""

    def mllib_index(last: int, first: int = -1) -> int:
        # MLlib orders terms by their last factor: x, xx, y, xy, yy.
        return last * (last + 3) // 2 + first + 1

    indices = [
        mllib_index(first) if second is None else mllib_index(second, first)
        for first, second in term_factors(range(len(feature_cols)))
    ]
    linear_df = df.withColumn("_linear", array_to_vector(F.array(*feature_cols)))
    expansion = PolynomialExpansion(degree=2, inputCol="_linear", outputCol="_expanded")
    slicer = VectorSlicer(inputCol="_expanded", outputCol=output_col, indices=indices)
    return slicer.transform(expansion.transform(linear_df)).drop("_linear", "_expanded")


def term_expander(n_features: int) -> Callable[..., np.ndarray]:
    """Return a NumPy equivalent of `with_terms` for use in Python workers.

    The function maps lists of ``n_features`` values to a matrix with one row per term. It writes
    the terms in place, into ``out`` if given.
    """

    def expand(
        feature_lists: pa.ListArray, out: np.ndarray | None = None
    ) -> np.ndarray:
        terms = (
            np.empty((n_features * (n_features + 3) // 2, len(feature_lists)))
            if out is None
            else out
        )
        terms[:n_features] = (
            feature_lists.flatten().to_numpy().reshape(len(feature_lists), n_features).T
        )
        end = n_features
        for first in range(n_features):
            start, end = end, end + n_features - first
            np.multiply(terms[first], terms[first:n_features], out=terms[start:end])
        return terms

    return expand


def fit_term_stats(
    df: DataFrame, feature_cols: Sequence[Column], reference_row: Sequence[float]
) -> TermStats:
    """Compute each term's mean and standard deviation in one pass. Features must have no missing values.

    Terms are centered on those of a typical ``reference_row`` to avoid catastrophic cancellation.
    """
    if not feature_cols:
        return TermStats([], [])
    expand = term_expander(len(feature_cols))
    reference_terms = expand(pa.array([reference_row], pa.list_(pa.float64())))
    batch_size = max(1, _TERMS_PER_BLOCK // len(reference_terms))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            b.slice(offset, batch_size)
            for b in batches
            for offset in range(0, len(b), batch_size)
        ):
            deviations = expand(batch["values"])
            deviations -= reference_terms
            yield pa.record_batch(
                {
                    "term": np.arange(len(deviations)),
                    "n": np.full(len(deviations), len(batch)),
                    "total": deviations.sum(axis=1),
                    "squares": np.einsum("ij,ij->i", deviations, deviations),
                    "lowest": deviations.min(axis=1),
                    "highest": deviations.max(axis=1),
                }
            )

    schema = (
        "term long, n long, total double, squares double, lowest double, highest double"
    )
    mean_offset = F.sum("total") / F.sum("n")
    variance = F.greatest(
        F.sum("squares") / F.sum("n") - mean_offset * mean_offset, F.lit(0.0)
    )
    std = F.when(F.min("lowest") == F.max("highest"), 0.0).otherwise(F.sqrt(variance))
    partial_aggs = df.select(F.array(*feature_cols).alias("values")).mapInArrow(
        aggregate_batches, schema
    )
    _, mean_offsets, stds = zip(
        *sorted(partial_aggs.groupBy("term").agg(mean_offset, std).collect())
    )
    return TermStats((reference_terms[:, 0] + mean_offsets).tolist(), list(stds))
