"""Statistical expressions and aggregates with explicit edge-case handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two doubles, avoiding overflow."""
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = F.size(values)
    return midpoint(values[F.shiftright(size - 1, 1)], values[F.shiftright(size, 1)])


def variance(column: str) -> Column:
    """Return a population variance aggregate that is exactly 0 for constant values.

    ``var_pop`` alone introduces rounding error when it merges partial aggregates across tasks.
    """
    value = quoted(column)
    return F.expr(f"if(min({value}) = max({value}), 0, var_pop({value}))")


def array_mean(values: Column) -> Column:
    """Return the mean of a non-empty array of non-null doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(
        values
    )


def array_variance(values: Column) -> Column:
    """Return the population variance of a non-empty array of non-null doubles.

    Uses Welford's algorithm, so the result is exactly 0 for constant values.
    """

    def build_moments(count: Column, mean: Column, m2: Column) -> Column:
        return F.struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))

    def update_moments(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        return build_moments(
            count,
            acc["mean"] + delta / count,
            acc["squares"] + delta * (delta - delta / count),
        )

    zero = F.lit(0.0)
    return F.aggregate(
        values,
        build_moments(zero, zero, zero),
        update_moments,
        lambda acc: acc["squares"] / acc["count"],
    )


def label_counts() -> list[Column]:
    """Return the ``n_samples``, ``n_labelled`` and ``n_formed`` aggregates over samples."""
    return [
        F.count("*").alias("n_samples"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_formed"),
    ]


def class_counts() -> list[Column]:
    """Return the ``n_positive`` and ``n_negative`` aggregates over labelled rows."""
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow. Given log odds, this is the log loss for label 0."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
