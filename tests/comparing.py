"""Compare Spark results with DuckDB results or with plain Python rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gelsieve.queries.sql import WITH_SAMPLES

TABLES = (
    "monomers",
    "polymers",
    "solvents",
    "experiments",
    "candidates",
    "log_edits",
    "sheet_rows",
    "workbooks",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_sql_table(table: str, data_dir: str | Path) -> pd.DataFrame:
    """Read one of the CTEs shared by all SQL statements, such as "labelled"."""
    return run_sql(f"{WITH_SAMPLES} SELECT * FROM {table}", data_dir).to_pandas()


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Rows are aligned on non-float, non-nested columns."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert is_close(
                *pair
            ), f"{name} is {pair} in {expected.slice(index, 1).to_pylist()}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as plain tuples, sorted in Spark by those columns."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def pairwise_auc(labels, scores) -> float | None:
    """Compute AUC by brute force, comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression to a near-zero gradient and return the weights, intercept first."""
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(features)), features - means])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty @ weights
        if np.abs(gradient).max() < 1e-8:
            return np.append(weights[0] - means @ weights[1:], weights[1:])
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + penalty, gradient
        )
    raise AssertionError("The brute-force fit did not converge")
