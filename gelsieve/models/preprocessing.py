"""Transform features into model inputs, using statistics fitted on the training data only.

Missing numeric values are imputed with the exact median, and missing categorical values with the mode.
Numeric features are then standardised (degree one), or expanded to polynomial terms and scaled without
centring (degree two). A one-hot indicator is appended for each category seen in training. Features with
no non-null training values are dropped.

MLlib's Imputer and StandardScaler are not used: Imputer approximates the median and fails on an all-null
column, and StandardScaler divides by the sample standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.functions.literals import double, quoted
from gelsieve.models.features import STANDARD_FEATURES, Features
from gelsieve.models.profiles import number_profile, value_counts
from gelsieve.models.terms import TermStats, fit_term_stats, term_expander, with_terms
from gelsieve.models.vocabulary import (
    Categories,
    Vocabulary,
    fit_vocabularies,
    slot_column,
)
from gelsieve.operators.frames import codegen_boundary
from gelsieve.sources import files
from gelsieve.sources.scratch import checkpointed

INPUTS_COL = "_inputs"
_TERMS_COL = "_terms"


@dataclass(frozen=True)
class NumericStats:
    """A feature's median, plus its mean and population standard deviation after median imputation."""

    median: float
    mean: float
    std: float


def fit_numbers(
    rows: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[dict[str, NumericStats]]:
    """Compute numeric column statistics for each training subset, skipping columns that are all null in it."""
    profile_df = number_profile(value_counts(rows, columns, "double", subsets))
    stats_by_subset = [{} for _ in subsets]
    for row in sorted(profile_df.filter(F.col("median").isNotNull()).collect()):
        stats = NumericStats(row.median, row.mean, row.std)
        stats_by_subset[row.subset][columns[row.feature_no]] = stats
    return stats_by_subset


def _impute_median(name: str, stats: NumericStats) -> str:
    return f"coalesce({quoted(name)}, {double(stats.median)})"


def filled_numbers(numbers: dict[str, NumericStats]) -> dict[str, Column]:
    """Return expressions that impute each column's nulls with its training median."""
    return {
        name: F.expr(_impute_median(name, stats)) for name, stats in numbers.items()
    }


def standardised_numbers(numbers: dict[str, NumericStats]) -> dict[str, Column]:
    """Return expressions that impute and standardise with training statistics. Constant columns are only centred."""
    return {
        name: F.expr(
            f"({_impute_median(name, s)} - {double(s.mean)}) / {double(_scaling_divisor(s.std))}"
        )
        for name, s in numbers.items()
    }


def _double_array(numbers: Iterable[Column | str]) -> Column:
    return F.array(*numbers).cast("array<double>")


def _scaling_divisor(std: float) -> float:
    """Return ``std``, or 1 if it is zero. An overflowed ``std`` becomes infinity, scaling inputs to 0, not NaN."""
    return math.inf if math.isnan(std) else std or 1.0


@dataclass(frozen=True)
class Preprocessing:
    """A fitted preprocessor. Its methods expect the output of `Features.extract`."""

    features: Features
    numbers: dict[str, NumericStats]
    vocabulary: Vocabulary
    terms: TermStats | None = None

    @property
    def numeric_size(self) -> int:
        return len(self.numbers if self.terms is None else self.terms.stds)

    @property
    def size(self) -> int:
        return self.numeric_size + self.vocabulary.size

    @property
    def term_divisors(self) -> list[float]:
        return [_scaling_divisor(std) for std in self.terms.stds]

    @property
    def compact_columns(self) -> list[str]:
        """The extracted feature columns, in the array order used by `with_compact_inputs`."""
        return [*self.numbers, *self.vocabulary.columns]

    def at_degree_two(self, train_df: DataFrame) -> Preprocessing:
        """Return a degree-two copy, with each polynomial term's scale fitted on the training data."""
        imputed_cols = list(filled_numbers(self.numbers).values())
        medians = [stats.median for stats in self.numbers.values()]
        return replace(self, terms=fit_term_stats(train_df, imputed_cols, medians))

    def with_inputs(self, rows: DataFrame) -> DataFrame:
        """Replace the extracted feature columns with one MLlib vector, sparse when that is smaller."""
        encoded_df, numeric_cols = self._with_numbers(self._with_slots(rows))
        cardinalities = {
            slot_column(name): c.size for name, c in self.vocabulary.columns.items()
        }
        one_hot_cols = [f"{slot}_indicators" for slot in cardinalities]
        if cardinalities:
            # The encoder drops the last slot, which is reserved for unseen values. Declaring the slot count
            # in the column metadata avoids a scan during fit, so this also works on streaming DataFrames.
            nominal_cols = (
                F.expr(slot).alias(
                    f"{slot}_of_n",
                    metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
                )
                for slot, size in cardinalities.items()
            )
            encoded_df = encoded_df.select("*", *nominal_cols).drop(*cardinalities)
            encoder = OneHotEncoder(
                inputCols=[f"{s}_of_n" for s in cardinalities], outputCols=one_hot_cols
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol=INPUTS_COL
        )
        feature_cols = set(self.features.columns)
        passthrough_cols = [
            quoted(name) for name in rows.columns if name not in feature_cols
        ]
        return codegen_boundary(
            assembler.transform(encoded_df).selectExpr(*passthrough_cols, INPUTS_COL)
        )

    def with_compact_inputs(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Replace the extracted feature columns with one array: numeric values, then category slot indices.

        At degree two, numeric values are only imputed; polynomial expansion is left to the consumer.
        """
        numeric_cols = (standardised_numbers if self.terms is None else filled_numbers)(
            self.numbers
        )
        slots = [slot_column(column) for column in self.vocabulary.columns]
        df = self._with_slots(rows).withColumns(numeric_cols)
        return df.withColumn(output_col, _double_array([*numeric_cols, *slots])).drop(
            *self.features.columns, *slots
        )

    def number_encoder(self, column: str) -> Callable[[np.ndarray], np.ndarray]:
        """Return the NumPy equivalent of `with_compact_inputs` for a numeric feature computed in a Python task."""
        stats = self.numbers[column]
        median = stats.median
        mean, divisor = (
            (stats.mean, _scaling_divisor(stats.std))
            if self.terms is None
            else (0.0, 1.0)
        )
        return (
            lambda values: (np.where(np.isfinite(values), values, median) - mean)
            / divisor
        )

    def describe(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the input vectors as plain columns: ``vector_size``, ``numeric_values``, ``hot_positions``."""
        encoded_df, numeric_cols = self._with_numbers(self._with_slots(rows))
        values = (
            vector_to_array(F.col(_TERMS_COL))
            if numeric_cols == [_TERMS_COL]
            else _double_array(numeric_cols)
        )
        return encoded_df.select(
            *passthrough_cols,
            F.lit(self.size).alias("vector_size"),
            values.alias("numeric_values"),
            self.vocabulary.hot_positions(self.numeric_size).alias("hot_positions"),
        )

    def for_numpy(
        self, rows: DataFrame, *passthrough_cols: str
    ) -> tuple[DataFrame, Callable[..., np.ndarray]]:
        """Return a compact DataFrame and a function that expands its batches to degree-two vectors.

        Expanding inside the Python task cuts the data transferred to it by a factor of twenty. If ``out`` is
        given, the function fills its columns instead of allocating a matrix. ``indicator_mask`` selects which
        one-hot indicators to include.
        """
        compact_df = self._with_slots(rows).select(
            *passthrough_cols,
            _double_array(filled_numbers(self.numbers).values()).alias("numbers"),
            self.vocabulary.hot_positions(self.numeric_size).alias("hot"),
        )
        divisors = np.array(self.term_divisors)
        full_mask = np.ones(self.vocabulary.size, bool)
        expand_terms = term_expander(len(self.numbers))

        def expand(
            batch: pa.RecordBatch,
            out: np.ndarray | None = None,
            indicator_mask: np.ndarray = full_mask,
        ) -> np.ndarray:
            vectors = (
                np.empty((len(divisors) + indicator_mask.sum(), len(batch)))
                if out is None
                else out
            )
            terms = expand_terms(batch["numbers"], vectors[: len(divisors)])
            indicators = vectors[len(divisors) :]
            terms /= divisors[:, None]
            indicators[:] = 0
            hot_idx = batch["hot"].flatten().to_numpy() - len(divisors)
            row_idx = np.repeat(np.arange(len(batch)), batch["hot"].value_lengths())
            indicators[
                np.cumsum(indicator_mask)[hot_idx[indicator_mask[hot_idx]]] - 1,
                row_idx[indicator_mask[hot_idx]],
            ] = 1
            return vectors.T

        return compact_df, expand

    def _with_slots(self, rows: DataFrame) -> DataFrame:
        return self.vocabulary.with_slots(rows.withColumns(self.vocabulary.filled()))

    def _with_numbers(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Transform the numeric features, returning the DataFrame and the output column names."""
        if self.terms is None or not self.numbers:
            return rows.withColumns(standardised_numbers(self.numbers)), list(
                self.numbers
            )
        expanded_df = with_terms(
            rows, list(filled_numbers(self.numbers).values()), "_raw_terms"
        )
        scales = Vectors.dense([1 / divisor for divisor in self.term_divisors])
        scaler = ElementwiseProduct(
            scalingVec=scales, inputCol="_raw_terms", outputCol=_TERMS_COL
        )
        return scaler.transform(expanded_df), [_TERMS_COL]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state so it can be reapplied without the training data."""
        if self.vocabulary.table is not None:
            self.vocabulary.table.write.parquet(files.join(path, "categories"))
        metadata = {
            "features": asdict(self.features),
            "numbers": {name: asdict(stats) for name, stats in self.numbers.items()},
            "categories": {
                name: asdict(c) for name, c in self.vocabulary.columns.items()
            },
            "terms": self.terms and self.terms._asdict(),
        }
        files.write_json(spark, files.join(path, "preprocessing.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessing:
        metadata = files.read_json(spark, files.join(path, "preprocessing.json"))
        categories = {
            name: Categories(**c) for name, c in metadata["categories"].items()
        }
        categories_df = None
        if any(c.listed is None for c in categories.values()):
            categories_df = spark.read.parquet(
                files.escape_glob(files.join(path, "categories"))
            )
        return cls(
            Features(
                **{kind: tuple(names) for kind, names in metadata["features"].items()}
            ),
            {
                name: NumericStats(**stats)
                for name, stats in metadata["numbers"].items()
            },
            Vocabulary(categories, categories_df),
            metadata["terms"] and TermStats(**metadata["terms"]),
        )


def fit_on_subsets(
    rows: DataFrame, features: Features, subsets: Sequence[Column]
) -> list[Preprocessing]:
    """Fit degree-one preprocessing on each training subset of the extracted rows."""
    numeric_stats, vocabularies = run_concurrently(
        rows.sparkSession,
        [
            partial(fit_numbers, rows, list(features.number_columns.values()), subsets),
            partial(
                fit_vocabularies,
                rows,
                list(features.category_columns.values()),
                subsets,
            ),
        ],
    )
    return [
        Preprocessing(features, *fitted) for fitted in zip(numeric_stats, vocabularies)
    ]


def fit_preprocessing(
    df: DataFrame, features: Features = STANDARD_FEATURES, degree: int = 1
) -> Preprocessing:
    """Fit degree-one or degree-two preprocessing on all rows of an ML table."""
    features_df = checkpointed(features.extract(df).select(*features.columns))
    (preprocessing,) = fit_on_subsets(features_df, features, [F.lit(True)])
    return preprocessing.at_degree_two(features_df) if degree == 2 else preprocessing
