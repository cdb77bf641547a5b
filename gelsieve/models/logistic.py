"""Ridge logistic regression that needs only a few passes over the data.

Degree-two terms are so strongly correlated that MLlib's L-BFGS needs many hundreds of passes.
Newton's method needs fewer than ten: each pass computes the gradient and Hessian per partition,
and Spark aggregates them. The Hessian grows quadratically with the input count, so high-dimensional
inputs fall back to L-BFGS. Both solvers return a standard MLlib model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.errors import NotConvergedError
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing
from gelsieve.sources.scratch import checkpointed

# With this many inputs the Hessian takes 18 MB.
MAX_NEWTON_INPUTS = 1_500

# Stop after a Newton step whose predicted loss reduction per row is below this threshold.
TOLERANCE = 1e-6

# L-BFGS converges slowly on ill-conditioned problems, so it needs a much tighter relative tolerance.
LBFGS_TOLERANCE = 1e-7

# Expand rows in blocks that fit in the CPU cache.
ROWS_PER_BLOCK = 1_024
_INPUTS_PER_STRIP = 24

ROWS_PER_TASK = 250_000

# Above this cardinality, summing rows by category is cheaper than multiplying by dense one-hot indicators.
MAX_MULTIPLIED_CATEGORIES = 16


def fit_ridge_logistic(
    rows: DataFrame,
    preprocessing: Preprocessing,
    n_rows: int,
    max_iterations: int,
    max_newton_inputs: int = MAX_NEWTON_INPUTS,
) -> LogisticRegressionModel:
    """Minimise total log loss plus half the squared L2 norm of the coefficients. The intercept is not penalised.

    Either solver runs to convergence, and raises `NotConvergedError` if ``max_iterations`` is exhausted.
    """
    n_inputs = preprocessing.size
    convergence_error = NotConvergedError(
        f"The logistic model needs over {max_iterations} iterations"
    )
    if n_inputs > max_newton_inputs:
        solver = LogisticRegression(
            featuresCol=INPUTS_COL, regParam=1 / n_rows, standardization=False
        )
        model = (
            solver.setMaxIter(max_iterations)
            .setTol(LBFGS_TOLERANCE)
            .fit(preprocessing.with_inputs(rows))
        )
        if model.summary.totalIterations >= max_iterations:
            raise convergence_error
        return model

    design, expand = preprocessing.for_numpy(rows, "label")
    cardinalities = np.array(
        [categories.size for categories in preprocessing.vocabulary.columns.values()],
        int,
    )
    is_dense_indicator = np.repeat(
        cardinalities <= MAX_MULTIPLIED_CATEGORIES, cardinalities
    )
    is_dense = np.concatenate(
        [np.ones(preprocessing.numeric_size, bool), is_dense_indicator, [True]]
    )

    # Centring only shifts the intercept, and keeps near-constant terms from numerically swamping the penalty.
    term_means = np.divide(preprocessing.terms.means, preprocessing.terms.divisors)
    offsets = np.append(term_means, np.zeros(preprocessing.vocabulary.size))

    def expand_and_centre(batch: pa.RecordBatch, out: np.ndarray) -> None:
        expand(batch, out, is_dense_indicator)
        out[: len(term_means)] -= term_means[:, None]

    design = _materialize_design_matrix(design, n_rows)
    penalty_mask = np.append(np.ones(n_inputs), 0.0)
    weights = np.zeros(n_inputs + 1)
    step = np.zeros(n_inputs + 1)
    best_loss = np.inf
    for _ in range(max_iterations):
        trial_weights = weights + step
        loss, gradient, hessian = _loss_and_slopes(
            design, expand_and_centre, is_dense, trial_weights
        )
        loss += trial_weights @ (penalty_mask * trial_weights) / 2
        if not loss <= best_loss:
            step = step / 2
            continue
        weights = trial_weights
        best_loss = loss
        gradient = gradient + penalty_mask * trial_weights
        step = -np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
        if -gradient @ step < TOLERANCE * n_rows:
            break
    else:
        raise convergence_error
    *coefficients, intercept = weights + step
    return _as_mllib_model(coefficients, intercept - offsets @ coefficients)


def _materialize_design_matrix(design: DataFrame, n_rows: int) -> DataFrame:
    """Checkpoint the encoded rows and coalesce them, since each partition emits a full Hessian on every pass."""
    cores = design.sparkSession.sparkContext.defaultParallelism
    return checkpointed(design).coalesce(
        cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK)))
    )


def _loss_and_slopes(
    design: DataFrame,
    expand: Callable[[pa.RecordBatch, np.ndarray], None],
    is_dense: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, gradient and Hessian at ``weights``. The intercept is the last weight.

    Only inputs marked ``is_dense`` are expanded. The rest are sparse indicators, summed over their non-zero rows.
    """
    n_weights = len(weights)
    dense_idx = np.flatnonzero(is_dense)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights + 2, n_weights))
        buffer = np.empty(len(dense_idx) * ROWS_PER_BLOCK)
        hessian = sums[2:]
        dense_hess = np.zeros((len(dense_idx), len(dense_idx)))
        cross_hess = np.zeros((n_weights, len(dense_idx)))
        blocks = (
            batch.slice(i, ROWS_PER_BLOCK)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BLOCK)
        )
        for block in blocks:
            inputs = buffer[: len(dense_idx) * len(block)].reshape(
                len(dense_idx), len(block)
            )
            expand(block, inputs[:-1])
            inputs[-1] = 1
            hot_idx = block["hot"].flatten().to_numpy()
            row_idx = np.repeat(np.arange(len(block)), block["hot"].value_lengths())
            hot_idx, row_idx = hot_idx[~is_dense[hot_idx]], row_idx[~is_dense[hot_idx]]

            labels = block["label"].to_numpy()
            log_odds = weights[dense_idx] @ inputs + np.bincount(
                row_idx, weights[hot_idx], len(block)
            )
            log_normaliser = np.logaddexp(0, log_odds)
            residuals = np.exp(log_odds - log_normaliser) - labels
            stds = np.exp(log_odds / 2 - log_normaliser)
            sums[0, 0] += np.sum(log_normaliser - labels * log_odds)
            sums[1] += np.bincount(hot_idx, residuals[row_idx], n_weights)
            sums[1, dense_idx] += inputs @ residuals
            inputs *= stds
            dense_hess += inputs @ inputs.T

            inputs *= stds
            order = np.argsort(hot_idx, kind="stable")
            active, starts = np.unique(hot_idx[order], return_index=True)
            for offset in range(0, len(dense_idx), _INPUTS_PER_STRIP):
                strip = slice(offset, offset + _INPUTS_PER_STRIP)
                cross_hess[active, strip] += np.add.reduceat(
                    inputs[strip].take(row_idx[order], 1, mode="clip"), starts, 1
                ).T
            for lag in range(np.bincount(row_idx, minlength=1).max()):
                pairs = np.flatnonzero(row_idx[lag:] == row_idx[: len(row_idx) - lag])
                np.add.at(
                    hessian,
                    (hot_idx[pairs], hot_idx[pairs + lag]),
                    stds[row_idx[pairs]] ** 2,
                )

        hessian += np.triu(hessian, 1).T
        cross_hess[dense_idx] = dense_hess
        hessian[:, dense_idx], hessian[dense_idx] = cross_hess, cross_hess.T
        matrix_rows = pa.ListArray.from_arrays(
            np.arange(n_weights + 3) * n_weights, sums.ravel()
        )
        yield pa.record_batch(
            [pa.array(range(n_weights + 2)), matrix_rows], ["line", "sums"]
        )

    # Grouping by matrix row distributes the reduction, so only the final matrix is collected to the driver.
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    partials_df = design.mapInArrow(
        aggregate_partition, "line long, sums array<double>"
    )
    totals = partials_df.groupBy("line").agg(sum_expr).toArrow().sort_by("line")
    sums = (
        totals["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_weights + 2, n_weights)
    )
    if not np.isfinite(sums).all():
        raise OverflowError("The inputs are too large for a logistic model")
    return sums[0, 0], sums[1], sums[2:]


def _as_mllib_model(
    coefficients: Sequence[float], intercept: float
) -> LogisticRegressionModel:
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        "ridge_logistic",
        Vectors.dense(coefficients),
        float(intercept),
    )
    return model.setFeaturesCol(INPUTS_COL)
