"""Read and write WARC (ISO 28500) files, and build and parse record headers as column expressions."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.errors import InputError
from gelsieve.llm.batches import Batches, map_batches
from gelsieve.sources import files

LINE_END = "\r\n"
RECORD_END = LINE_END * 2

RECORD_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "position": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)

_RECORDS_PER_BATCH = 256
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_BLOCK = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(RECORD_END))


def header_field(record: Column | str, name: str) -> Column:
    """Extract a field from the WARC header at the start of ``record``, or null if it is missing or empty."""
    record = F.col(record) if isinstance(record, str) else record
    header = F.make_valid_utf8(F.substring_index(record.cast("string"), RECORD_END, 1))
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all plain or gzipped WARC files under a path. Each file is read by one task.

    ``origin`` and ``position`` are a record's source file and index in it. ``header`` holds the raw bytes
    before ``payload``, including any HTTP header. A malformed file fails the job with an error naming it.
    """

    def parse_files(batches: Batches) -> Batches:
        for batch in batches:
            for source_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                records = enumerate(
                    _parse_records(_open_stream(content.as_py()), source_path)
                )
                for chunk in batched(records, _RECORDS_PER_BATCH):
                    rows = [
                        (source_path, position, *parts) for position, parts in chunk
                    ]
                    yield pa.record_batch(list(zip(*rows)), RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True)
        .load(files.escape_glob(path))
    )
    return map_batches(files_df.select("path", "content"), parse_files, RECORD_SCHEMA)


def write_warc_files(
    records_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write records to a new directory, sorted by ``origin`` and ``position`` across files in name order."""
    # The text writer passes bytes through unchanged, and its line separator terminates each record.
    content = F.concat("header", "payload").cast("string")
    records_df.orderBy("origin", "position").select(content).write.text(
        path, compression, RECORD_END
    )


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream


def _parse_records(stream: BinaryIO, source_path: str) -> Iterator[tuple[bytes, bytes]]:
    blank_line = RECORD_END.encode()
    while header := stream.readline():
        while (
            not header.endswith(blank_line)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise InputError(f"{source_path} is not a whole WARC file")
        has_http_header = _HTTP_BLOCK.search(header) and blank_line in block
        payload_start = (
            block.index(blank_line) + len(blank_line) if has_http_header else 0
        )
        yield header + block[:payload_start], block[payload_start:]
