"""Apply vectorized functions to Arrow batches of text and aggregate per-task counts."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import gelsieve
from gelsieve.llm.expressions import sanitized_text, with_struct_fields
from gelsieve.llm.words import iter_text_slices
from gelsieve.sources import files
from gelsieve.sources.scratch import get_shared_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE_ZIP_NAME = "gelsieve-tasks.zip"
_ship_lock = threading.Lock()

_BLOCK_LENGTH = 2**14
_BLOCK_SCHEMA = pa.schema(
    {"name": pa.string(), "start": pa.int64(), "values": pa.binary()}
)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    root = Path(gelsieve.__file__).parent
    with _ship_lock:
        is_shipped = any(
            name.endswith(_PACKAGE_ZIP_NAME) for name in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if is_shipped or not root.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        temp_dir = files.make_temporary_folder(spark, get_shared_dir(spark), "code")
        path = files.qualify_path(spark, files.join(temp_dir, _PACKAGE_ZIP_NAME))
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def with_text_fields(
    docs: DataFrame,
    compute_fields: Callable[[pa.Array], Mapping[str, Any]],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns that ``compute_fields`` returns per slice of texts. Only ``text`` is sent to Python."""

    def compute_batch_fields(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(compute_fields(text_slice), schema)
            for text_slice in iter_text_slices(texts)
        )
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    ship_package(docs.sparkSession)
    fields_udf = F.arrow_udf(compute_batch_fields, from_arrow_schema(schema))
    return with_struct_fields(docs, fields_udf(sanitized_text()), schema.names)


def map_batches(
    df: DataFrame, transform_fn: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow batches through ``transform_fn``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform_fn, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    transform_fn: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``transform_fn`` to each group as a single Arrow table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: transform_fn(group), from_arrow_schema(schema)
    )


def sum_vectors(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]],
) -> dict[str, np.ndarray]:
    """Sum the fixed-length integer vectors that ``count_fn`` produces for each batch, grouped by name.

    Each task emits one partial sum per name. These are merged block by block on the executors, so the
    collected result does not grow with the row count. Integer sums are independent of row order.
    """

    def sum_partition(batches: Batches) -> Batches:
        for name, total in _sum_by_key(
            pair for batch in batches for pair in count_fn(batch)
        ).items():
            for start in range(0, len(total), _BLOCK_LENGTH):
                yield _encode_block(name, start, total[start : start + _BLOCK_LENGTH])

    def merge_partial_sums(batches: Batches) -> Batches:
        for (name, start), total in _sum_by_key(_read_blocks(batches)).items():
            yield _encode_block(name, start, total)

    partial_sums = map_batches(df, sum_partition, _BLOCK_SCHEMA).repartition(
        "name", "start"
    )
    merged = (
        map_batches(partial_sums, merge_partial_sums, _BLOCK_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    blocks: dict[str, list[np.ndarray]] = {}
    for (name, _), values in _read_blocks(merged.to_batches()):
        blocks.setdefault(name, []).append(values)
    return {name: np.concatenate(blocks[name]) for name in sorted(blocks)}


def _sum_by_key(vectors: Iterable[tuple[Any, np.ndarray]]) -> dict[Any, np.ndarray]:
    totals: dict[Any, np.ndarray] = {}
    for key, vector in vectors:
        if key in totals:
            totals[key] += vector
        else:
            totals[key] = vector.astype(np.int64)
    return totals


def _encode_block(name: str, start: int, values: np.ndarray) -> pa.RecordBatch:
    compressed = zstandard.compress(values.astype("<i8").tobytes(), 1)
    return pa.record_batch([[name], [start], [compressed]], _BLOCK_SCHEMA)


def _read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["name"], row["start"]), np.frombuffer(
                zstandard.decompress(row["values"]), "<i8"
            )
