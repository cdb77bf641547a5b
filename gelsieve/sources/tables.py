"""Readers for the raw input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gelsieve.schema import PROPERTY_NAMES
from gelsieve.sources import files


def _ddl_fields(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_RECIPE_DDL = _ddl_fields(
    ("sample_id", "monomer", "polymer", "solvent", "ratio", "crosslink_min", "solids"),
    "string",
)
_LOG_ROW_DDL = (
    f"source_file string, made_at timestamp, {_RECIPE_DDL}, formable string, type_pn string, "
    f"{_ddl_fields(PROPERTY_NAMES, 'double')}, notes string"
)

# Explicit schemas for the tables that can be read as streams.
STREAM_SCHEMAS = {
    "experiments": f"row_id bigint, {_LOG_ROW_DDL}",
    "candidates": (
        f"row_id bigint, source_file string, proposed_at timestamp, {_RECIPE_DDL}, "
        "type_pn string, notes string"
    ),
    "log_edits": (
        f"edit_id bigint, row_id bigint, edited_at timestamp, is_deleted boolean, {_LOG_ROW_DDL}"
    ),
    "workbooks": "file_path string, modified_at timestamp, file_bytes binary",
}

# Split a large backlog into micro-batches to limit reprocessing after a failure.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}

# By default Spark skips files with a timestamp more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from the data directory as a stream that picks up new part files."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).options(
        maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))
