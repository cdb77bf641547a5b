"""Lab-specific extra columns, stored as name-value pairs in ``extra_cells``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.cells import to_number
from gelsieve.functions.literals import quoted, text
from gelsieve.operators.frames import unique_column_name, with_columns_evaluated_once
from gelsieve.settings import DEFAULTS, Settings

EXTRA_CELLS = "extra_cells"


def infer_extra_column_types(cells: DataFrame) -> dict[str, bool]:
    """Map each ``column_name`` to whether all of its non-null ``cell`` values are numeric.

    Only one row per name is collected; the driver needs the names to build columns or features.
    """
    is_numeric = F.count("cell") == F.count(to_number("cell"))
    return dict(sorted(cells.groupBy("column_name").agg(is_numeric).collect()))


def assign_unique_headers(
    names: Iterable[str], existing_cols: Iterable[str]
) -> dict[str, str]:
    """Map each extra name to a unique header, numbering collisions. Like Spark, ignores case."""
    used = {name.lower() for name in existing_cols}
    headers = {}
    for name in sorted(names):
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        headers[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used
        )
        used.add(headers[name].lower())
    return headers


def with_extra_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Extract extra cells into the columns named by ``headers``, using null for missing cells."""
    if not headers:
        return df
    map_col = unique_column_name(df, "_cells_by_name")
    lookup_exprs = (
        f"try_element_at({map_col}, {text(name)}) {quoted(header)}"
        for name, header in headers.items()
    )
    with_map = with_columns_evaluated_once(
        df, {map_col: F.map_from_entries(EXTRA_CELLS)}
    )
    return with_map.selectExpr(*map(quoted, df.columns), *lookup_exprs)


def flatten_extra_cells(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flatten ``extra_cells`` for CSV using ``settings.extra_layout``, regardless of column count."""
    if EXTRA_CELLS not in df.columns:
        return df
    if settings.extra_layout == "json":
        return df.withColumn(EXTRA_CELLS, F.to_json(F.map_from_entries(EXTRA_CELLS)))
    names = df.select(F.explode(f"{EXTRA_CELLS}.column_name")).distinct().collect()
    headers = assign_unique_headers((name for (name,) in names), df.columns)
    return with_extra_columns(df, headers).drop(EXTRA_CELLS)
