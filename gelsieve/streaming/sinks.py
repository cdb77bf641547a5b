"""Exactly-once sinks on plain Parquet."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gelsieve.operators.frames import last_per_key
from gelsieve.sources import files, outputs

CHECKPOINTS_DIR = "checkpoints"

# Number of micro-batches between table compactions.
SNAPSHOT_INTERVAL_BATCHES = 50

_BATCH_ID_COLUMN = "_batch"


def _start_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = files.join(output, CHECKPOINTS_DIR, name)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_append_sink(
    df: DataFrame, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the table ``name`` with Spark's transactional file sink."""
    writer = df.writeStream.format("parquet").option("path", files.join(output, name))
    return _start_query(writer, output, name, interval)


def read_append_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the committed rows of a table written by `start_append_sink`."""
    return spark.read.parquet(files.join(output, name))


def start_foreach_batch_sink(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows and its ID to ``process_batch``, which must be idempotent."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        name,
        interval,
    )


def start_upsert_sink(
    updates_df: DataFrame,
    keys: Sequence[str],
    output: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the `BatchTable` ``name``."""
    table = BatchTable(updates_df.sparkSession, files.join(output, name), keys)
    return start_foreach_batch_sink(updates_df, table.write, output, name, interval)


def wait_for(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class BatchTable:
    """A table stored as one versioned output per micro-batch.

    Writes are idempotent: a batch replayed after a restart publishes a new version that replaces
    the earlier one, so no rows are duplicated. With ``keys``, rows are upserted: writes store only
    the changed rows, reads return the latest row per key, and periodic snapshots keep reads fast.
    Without keys, consecutive batches are compacted into segments instead, so no row is rewritten twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        snapshot_every: int = SNAPSHOT_INTERVAL_BATCHES,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))
        outputs.publish_table(batch_df, files.join(self.path, f"{batch_id:012d}-batch"))
        if (batch_id + 1) % self.snapshot_every == 0:
            first_id = 0 if self.keys else batch_id + 1 - self.snapshot_every
            compacted_df = self._rows(since=first_id).hint("rebalance")
            outputs.publish_table(
                compacted_df,
                files.join(self.path, f"{batch_id:012d}-since-{first_id:012d}"),
            )

    def read(self) -> DataFrame:
        return self._rows().drop(_BATCH_ID_COLUMN)

    def _rows(self, since: int = 0) -> DataFrame:
        folders = self._live_folders(since)
        if not folders:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        df = self.spark.read.parquet(*map(files.escape_glob, folders)).filter(
            F.col(_BATCH_ID_COLUMN) >= since
        )
        return (
            last_per_key(df, self.keys, [_BATCH_ID_COLUMN])
            if self.keys and folders[1:]
            else df
        )

    def _live_folders(self, since: int) -> list[str]:
        """Return the latest versions of the fewest parts that cover each batch from ``since`` on exactly once."""
        folders, min_covered_id = [], math.inf
        for part in reversed(
            files.glob_paths(self.spark, self.path, "*-{batch,since-*}")
        ):
            last_id, _, *first_id = part.split("-")
            if since <= int(last_id) < min_covered_id:
                if versions := outputs.list_versions(
                    self.spark, files.join(self.path, part)
                ):
                    folders.append(versions[-1])
                    min_covered_id = int(first_id[0] if first_id else last_id)
        return folders
