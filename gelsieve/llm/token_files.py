"""Store token IDs as a Parquet list column that supports selective reads.

A store is a directory containing ``tokens``, with one Parquet file per shard sorted by ``doc_id``,
and a manifest of each shard's offset in the global token stream. Row groups and pages are small
and indexed. Because rows are sorted, a range query on documents or stream offsets reads only the
relevant pages, and metadata-only queries skip the token IDs entirely.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gelsieve.llm.batches import Batches, map_batches
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.tokenizing import Encoder
from gelsieve.llm.words import iter_text_slices
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.sources import files

# Bounds the size of the manifest, which is collected on write and broadcast on read.
MAX_SHARDS = 1_000_000

_TOKENS, _MANIFEST = "tokens", "manifest.json"
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "shard_start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding, compression, row group and page settings."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # The v2 writer uses bit-packed delta encoding for integer columns without a dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check the size limits frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. ``shards`` lists each shard's ID, stream offset and token count."""

    spark: SparkSession
    path: str
    shards: list[list[int]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        return cls(
            spark, path, files.read_json(spark, files.join(path, _MANIFEST))["shards"]
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids`` for every document.

        Supports column pruning, and predicate pushdown on ``doc_id`` and ``n_tokens``.
        """
        return self._with_start(_read_token_rows(self.spark, self.path))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the rows of `documents`, clipped to the stream offset range ``[start, stop)``."""
        shard_ids = [
            shard
            for shard, offset, size in self.shards
            if offset < stop and start < offset + size
        ]
        df = _read_token_rows(self.spark, self.path)
        df = df.where(
            F.col("shard").between(
                min(shard_ids, default=0), max(shard_ids, default=-1)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start

        # Find the doc_id range from the metadata columns first, then filter on it to enable page skipping.
        min_id, max_id = (
            self._with_start(df)
            .where(length > 0)
            .agg(F.min("doc_id"), F.max("doc_id"))
            .first()
        )
        candidates = df.where(
            F.col("doc_id").between(min_id, max_id) | F.col("doc_id").isNull()
        )
        token_slice = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return (
            self._with_start(candidates)
            .where(length > 0)
            .select(
                "doc_id",
                slice_start.alias("start"),
                length.alias("n_tokens"),
                token_slice.alias("token_ids"),
            )
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        shards = create_local_dataframe(
            self.spark, self.shards, "shard int, first long, size long"
        )
        start = (F.col("first") + F.col("shard_start")).alias("start")
        return df.join(F.broadcast(shards), "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    shards: int | None = None,
    layout: ParquetLayout = ParquetLayout(),
) -> TokenStore:
    """Tokenise each text without truncation and write a new store. An existing store is never overwritten.

    Texts are sorted before encoding because they are smaller than their token IDs. ``shards`` is
    the number of files and defaults to the session's shuffle partition count. The manifest is
    written last, so a partially written store cannot be opened.

    Only ``doc_id`` and ``text`` are read. Null or empty text encodes to just the end token. Rows with
    the same ``doc_id`` are all stored, ordered by text hash, and null IDs sort last. Empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shards > MAX_SHARDS:
        raise ValueError(f"A store has at most {MAX_SHARDS} shards")

    def encode_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_slices(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                columns = {
                    "doc_id": doc_ids[: len(texts)],
                    "shard": np.full(len(texts), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), token_ids
                    ),
                }
                yield pa.record_batch(columns, _SCHEMA)
                doc_ids = doc_ids[len(texts) :]
                tokens_written = tokens_written + len(token_ids)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encoded = map_batches(sorted_texts, encode_shard, _SCHEMA)
    encoded.write.options(**layout.writer_options()).parquet(files.join(path, _TOKENS))

    shard_sizes = sorted(
        _read_token_rows(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_offsets = accumulate((size for _, size in shard_sizes), initial=0)
    manifest = {
        "end_id": encoder.end_id,
        "layout": asdict(layout),
        "shards": [
            [shard, offset, size]
            for (shard, size), offset in zip(shard_sizes, shard_offsets)
        ],
    }
    files.write_json(spark, files.join(path, _MANIFEST), manifest)
    return TokenStore.open(spark, path)


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SCHEMA)).parquet(
        files.escape_glob(files.join(path, _TOKENS))
    )
