"""Select a model's feature columns and extract them from a table for training or scoring."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from gelsieve.errors import InputError
from gelsieve.functions.cells import finite, to_number
from gelsieve.functions.literals import quoted
from gelsieve.operators.extras import EXTRA_CELLS, with_extra_columns
from gelsieve.operators.frames import require_columns
from gelsieve.operators.samples import labelled
from gelsieve.schema import (
    METADATA_COLUMNS,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    STRUCTURE_SUFFIX,
)
from gelsieve.settings import DEFAULTS, Settings

_STANDARD_NAMES = frozenset((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
_SUPPORTED_TYPES = NumericType | BooleanType | StringType


@dataclass(frozen=True)
class Features:
    """The ordered names of a model's numeric and categorical features."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def number_columns(self) -> dict[str, str]:
        """The internal column name for each numeric feature. Source headers are not safe to use as column names."""
        return {name: f"_number{index}" for index, name in enumerate(self.numeric)}

    @property
    def category_columns(self) -> dict[str, str]:
        """The internal column name for each categorical feature."""
        return {
            name: f"_category{index}" for index, name in enumerate(self.categorical)
        }

    @property
    def columns(self) -> list[str]:
        return [*self.number_columns.values(), *self.category_columns.values()]

    def extract(self, df: DataFrame) -> DataFrame:
        """Add the internal feature columns, cast to finite doubles or strings. Features absent from the input are null."""
        input_cols = set(df.columns)
        column_map = self.number_columns | self.category_columns
        extra_cols = {
            n: column
            for n, column in column_map.items()
            if n not in _STANDARD_NAMES and EXTRA_CELLS in input_cols
        }
        direct_exprs = {
            c: F.expr(quoted(n) if n in input_cols else "NULL")
            for n, c in column_map.items()
            if n not in extra_cols
        }
        features_df = with_extra_columns(df, extra_cols).withColumns(direct_exprs)
        types = dict(features_df.dtypes)
        cast_exprs = {
            column: F.expr(f"string({column})")
            for column in self.category_columns.values()
        }
        for column in self.number_columns.values():
            cast_exprs[column] = (
                to_number(column) if types[column] == "string" else finite(column)
            )
        return features_df.withColumns(cast_exprs)


STANDARD_FEATURES = Features()


def choose_features(
    extras: Mapping[str, bool], settings: Settings = DEFAULTS
) -> Features:
    """Return the standard and extra features, minus exclusions. ``extras`` maps each name to whether it is numeric."""
    extra_features = {
        name: is_numeric
        for name, is_numeric in sorted(extras.items())
        if name not in _STANDARD_NAMES and not name.endswith(STRUCTURE_SUFFIX)
    }
    numeric = (
        *NUMERIC_FEATURES,
        *(name for name in extra_features if extra_features[name]),
    )
    categorical = (
        *CATEGORICAL_FEATURES,
        *(name for name in extra_features if not extra_features[name]),
    )
    return Features(
        tuple(name for name in numeric if name not in settings.excluded_features),
        tuple(name for name in categorical if name not in settings.excluded_features),
    )


def table_features(df: DataFrame, settings: Settings = DEFAULTS) -> Features:
    """Return the features of a typed ML table, inferring from the schema whether additional ones are numeric.

    Additional features are the ``extra_features`` and, if ``open_table`` is set, the `unknown_columns`.
    """
    require_columns(df, settings.extra_features, "training")
    leaked_targets = sorted({"label", *settings.targets} & set(settings.extra_features))
    if leaked_targets:
        raise InputError(
            f"What a model predicts cannot be one of its features: {leaked_targets}"
        )
    names = (
        *settings.extra_features,
        *(unknown_columns(df, settings) if settings.open_table else ()),
    )
    types = {name: df.schema[name].dataType for name in names}
    for name, data_type in types.items():
        if not isinstance(data_type, _SUPPORTED_TYPES):
            raise InputError(
                f"Feature {name} is neither a number nor text: {data_type}"
            )
    return choose_features(
        {n: not isinstance(t, StringType) for n, t in types.items()}, settings
    )


def unknown_columns(df: DataFrame, settings: Settings = DEFAULTS) -> list[str]:
    """Return a lab log's custom numeric, boolean and string columns that are non-null in at least one labelled row."""
    known_cols = {
        *_STANDARD_NAMES,
        *METADATA_COLUMNS,
        "label",
        *settings.targets,
        *DEFAULTS.targets,
    }
    supported_fields = (
        field for field in df.schema if isinstance(field.dataType, _SUPPORTED_TYPES)
    )
    names = [field.name for field in supported_fields if field.name not in known_cols]
    not_null_flags = F.expr(
        f"cast(array({', '.join(f'{quoted(n)} IS NOT NULL' for n in names)}) AS ARRAY<BOOLEAN>)"
    )
    populated_df = (
        labelled(df)
        .select(F.posexplode(not_null_flags))
        .filter("col")
        .select("pos")
        .distinct()
    )
    return [names[index] for (index,) in sorted(populated_df.collect())]
