"""Generic DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gelsieve.errors import MissingColumnError
from gelsieve.functions.literals import quoted

# Minimum input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 400_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to a lower-case temporary column name until it is unique in ``rows``."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local relation (e.g. one row per model) that needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise `MissingColumnError` listing all missing required columns, if there are any."""
    existing = set(rows.columns)
    missing = [name for name in required if name not in existing]
    if missing:
        raise MissingColumnError(f"The {table} table lacks the columns {missing}")


def with_missing_columns(
    rows: DataFrame, names: Iterable[str], data_type: str
) -> DataFrame:
    """Add any of the named columns that are missing, filled with nulls."""
    existing = set(rows.columns)
    missing = {
        name: F.lit(None).cast(data_type) for name in names if name not in existing
    }
    return rows.withColumns(missing) if missing else rows


def with_canonical_names(rows: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Normalize whitespace in column names and rename known headers to their canonical names."""
    normalized = [" ".join(name.split()) for name in rows.columns]
    canonical = {
        header: name for name, header in headers.items() if name not in normalized
    }
    names = [canonical.get(name, name) for name in normalized]
    return rows if names == rows.columns else rows.toDF(*names)


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every pushed filter.
    It does not inline generator output, and a single-row generator stays in whole-stage codegen.
    """
    return rows.select("*", explode_records([columns]))


def codegen_boundary(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling.

    Spark fuses a whole stage into one method, and HotSpot never JIT-compiles a method over 8,000
    bytes. Parsing and merging a sample together exceed that and would run interpreted. Coalescing
    to more than the current number of partitions is a no-op, but cannot be fused.
    """
    return rows.coalesce(2**31 - 1)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join a DataFrame with potentially skewed keys to a lookup table of unknown size.

    No join hint is set, so Spark broadcasts the lookup only if it is under the broadcast threshold.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions.
    AQE skips this when the join shares its shuffle with an upstream or downstream aggregation, so
    the join also matches on a hash of the keys to force separate shuffles.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    # Equal values produce the same hash only if they have the same type.
    lookup_types = dict(lookup.dtypes)
    typed_keys = ", ".join(
        f"try_cast({quoted(key)} AS {lookup_types[key]})" for key in join_keys
    )
    hash_col = unique_column_name(rows, "_hash")
    left, right = (
        side.selectExpr("*", f"xxhash64({typed_keys}) {hash_col}")
        for side in (rows, lookup)
    )
    return left.join(right, [hash_col, *join_keys], how).drop(hash_col)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``, plus any named aggregates.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _select_row_per_key(F.min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row per key."""
    return _select_row_per_key(F.max_by, rows, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    payload = F.struct(*(quoted(name) for name in rows.columns if name not in keys))
    selected_row = agg_func(payload, F.struct(*order_by)).alias("picked")
    grouped = rows.groupBy(*keys).agg(selected_row, *alias_columns(aggregates))
    return grouped.select(*keys, "picked.*", *aggregates)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column for ``select`` that explodes each row into one row per record."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work if it would otherwise leave cores idle.

    Spark reads a few megabytes in one or two tasks, regardless of the per-row cost. An input
    that already has a partition per core, as any large one does, is not shuffled.
    """
    estimated_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(parallelism, int(estimated_bytes) // MIN_BYTES_PER_TASK)
    needs_repartition = (
        target_partitions > 1 and scan.rdd.getNumPartitions() < target_partitions
    )
    return scan.repartition(target_partitions, *keys) if needs_repartition else scan
