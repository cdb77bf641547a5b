"""Column helpers shared by the corpus operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))


def without(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df``, excluding ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Iterable[str]
) -> DataFrame:
    """Add the fields of an expensive struct as columns. Filtering on them does not re-evaluate it."""
    return df.select(*without(df, names), F.inline(F.array(struct_col)))


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, even inside higher-order array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array element by element is quadratic, so this doubles the stride on each pass.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            F.lit([2**power for power in range(31)]),
            lambda stride: stride < F.size(array),
        )
        return F.aggregate(strides, array, scan_step)

    return bound(values, scan)
