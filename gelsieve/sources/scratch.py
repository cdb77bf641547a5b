"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gelsieve.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current = sc.getCheckpointDir()
        if (
            current is None
            or configured_dir
            and not current.startswith(files.qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return files.make_temporary_folder(
        spark, f"file:{tempfile.gettempdir()}", "gelsieve"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage, deleted when its `scratch_scope` or the application exits."""
    if scope_dir := _current_scope.get():
        return files.make_unique_folder(spark, scope_dir, purpose)
    return files.make_temporary_folder(spark, get_shared_dir(spark), purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories and staged tables created within this context."""
    with files.temporary_folder(spark, get_shared_dir(spark), "scope") as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to truncate its lineage, preserving partitions and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark uses
    to decide whether to broadcast it in a join.
    """
    return materialize_in(
        rows, create_scratch_dir(rows.sparkSession, purpose), partition_by
    )


def materialize_in(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Like `staged`, but write to an existing scratch directory so the table can outlive the current scope."""
    path = files.join(folder, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
