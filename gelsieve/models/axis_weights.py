"""Estimate the effect of each solubility axis on gelation, with one logistic regression per polymer family.

Each Newton iteration updates all families at once using a join and an aggregation, so the fit
handles skewed family sizes and any number of families.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.solubility import has_coordinates, squared_differences
from gelsieve.functions.statistics import class_counts, sigmoid, softplus, sums
from gelsieve.operators.frames import lookup_join, alias_columns
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import labelled, with_materials
from gelsieve.schema import POLYMER, SOLVENT
from gelsieve.sources.scratch import checkpointed

COEFFICIENTS = ("intercept", "weight_dd", "weight_dp", "weight_dh")

# Squared coordinate differences are divided by this to scale them to roughly 1.
GAP_SCALE = 100.0

# A family has converged when no coefficient would change by more than TOLERANCE * (its magnitude + its
# unit), where the unit is the change that shifts some row's log odds by 1. A purely absolute tolerance
# would stop too early, because a single extreme outlier keeps the first steps tiny.
TOLERANCE = 1e-5
MAX_STEPS = 200

# Broadcast the coefficients for up to this many families, provided their names total at most 8 MB.
BROADCAST_FAMILIES = 100_000
BROADCAST_NAME_BYTES = 8 * 2**20

_WIDTH = len(COEFFICIENTS)


def fit_axis_weights(samples_df: DataFrame, libraries: Libraries) -> DataFrame:
    """Fit a ridge logistic regression on polymer-solvent differences for each ``b_name`` with both labels."""
    pairs_df = checkpointed(_aggregate_pair_labels(samples_df, libraries))
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    zeros = [F.lit(0.0)] * (_WIDTH - 1)
    units = (
        1 / F.greatest(F.max(F.col("inputs")[index]), F.lit(1.0))
        for index in range(_WIDTH)
    )
    families_df = checkpointed(
        pairs_df.groupBy("b_name")
        .agg(*sums("n_positive", "n_negative"), F.array(*units).alias("units"))
        .filter((positives > 0) & (negatives > 0))
        .select(
            "b_name",
            F.struct((positives + negatives).alias("n_rows"), positives).alias("sizes"),
            "units",
            F.array(F.log(positives / negatives), *zeros).alias("weights"),
            F.array(F.lit(0.0), *zeros).alias("step"),
            F.lit(float("inf")).alias("loss"),
        )
    )
    n_families, name_bytes = families_df.agg(
        F.count("*"), F.sum(F.octet_length("b_name"))
    ).first()
    can_broadcast = (
        n_families <= BROADCAST_FAMILIES and (name_bytes or 0) <= BROADCAST_NAME_BYTES
    )
    trial_aggs = _trial_loss_and_derivatives()
    tolerances = F.zip_with(
        "weights", "units", lambda weight, unit: TOLERANCE * (F.abs(weight) + unit)
    )
    is_unconverged = F.array_max(
        F.zip_with(
            "step", tolerances, lambda delta, tolerance: F.abs(delta) > tolerance
        )
    )
    for _ in range(MAX_STEPS):
        state_df = F.broadcast(families_df) if can_broadcast else families_df
        by_family = lookup_join(pairs_df, state_df, "b_name", "inner").groupBy(
            *families_df.columns
        )
        families_df = checkpointed(
            _apply_newton_steps(by_family.agg(*trial_aggs), families_df)
        )
        if families_df.filter(is_unconverged).isEmpty():
            coefficients = dict(zip(COEFFICIENTS, _trial_weights()))
            return families_df.select("b_name", "sizes.*", *alias_columns(coefficients))
    raise ArithmeticError(f"Some families did not converge in {MAX_STEPS} steps")


def _aggregate_pair_labels(samples_df: DataFrame, libraries: Libraries) -> DataFrame:
    """Aggregate label counts per polymer-solvent pair, since all samples of a pair have the same features."""
    pairs_df = labelled(samples_df).groupBy("b_id", "c_id").agg(*class_counts())
    enriched_df = with_materials(
        pairs_df, {m: libraries[m] for m in (POLYMER, SOLVENT)}
    )
    is_usable = (
        F.col("b_name").isNotNull()
        & has_coordinates(POLYMER)
        & has_coordinates(SOLVENT)
    )
    inputs = F.array(
        F.lit(1.0),
        *(sq_diff / GAP_SCALE for sq_diff in squared_differences(POLYMER, SOLVENT)),
    )
    return enriched_df.filter(is_usable).select(
        "b_name", "n_positive", "n_negative", inputs.alias("inputs")
    )


def _trial_weights() -> list[Column]:
    return [F.col("weights")[index] + F.col("step")[index] for index in range(_WIDTH)]


def _trial_loss_and_derivatives() -> list[Column]:
    """Build aggregate expressions for a family's unregularized loss, gradient and Hessian at its trial weights."""
    inputs = [F.col("inputs")[index] for index in range(_WIDTH)]
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    log_odds = reduce(
        add, (weight * value for weight, value in zip(_trial_weights(), inputs))
    )
    probability = sigmoid(log_odds)
    error = (positives + negatives) * probability - positives
    variance = (positives + negatives) * probability * (1 - probability)
    return [
        F.sum(positives * softplus(-log_odds) + negatives * softplus(log_odds)).alias(
            "trial_loss"
        ),
        F.array(*(F.sum(error * value) for value in inputs)).alias("gradient"),
        F.array(*(F.sum(variance * (a * b)) for a, b in product(inputs, inputs))).alias(
            "curvature"
        ),
    ]


def _apply_newton_steps(measured: DataFrame, families_df: DataFrame) -> DataFrame:
    """Accept each step that did not increase its family's loss and compute the next one; otherwise halve it."""
    columns, width = families_df.columns, _WIDTH

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        penalty_mask = np.append(0.0, np.ones(width - 1))
        for batch in batches:
            weights, step, gradient, hessian = (
                batch[name].flatten().to_numpy().reshape(-1, width)
                for name in ("weights", "step", "gradient", "curvature")
            )
            trial_weights = weights + step
            loss = batch["loss"].to_numpy()
            trial_loss = (
                batch["trial_loss"].to_numpy()
                + (penalty_mask * trial_weights**2).sum(axis=1) / 2
            )
            is_accepted = trial_loss <= loss
            regularized_gradient = (gradient + penalty_mask * trial_weights)[
                is_accepted
            ]
            regularized_hessian = hessian.reshape(-1, width, width)[
                is_accepted
            ] + np.diag(penalty_mask)
            step = step / 2
            step[is_accepted] = -np.linalg.solve(
                regularized_hessian, regularized_gradient[..., None]
            )[..., 0]
            updated = {
                "weights": list(np.where(is_accepted[:, None], trial_weights, weights)),
                "step": list(step),
                "loss": np.where(is_accepted, trial_loss, loss),
            }
            yield pa.record_batch(
                {name: updated.get(name, batch[name]) for name in columns}
            )

    return measured.mapInArrow(update_batches, families_df.schema)
