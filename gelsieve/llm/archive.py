"""A content-addressed web archive.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated, compressed
payloads keyed by SHA-256. ``headers`` stores each record's raw header bytes and payload digest.
Reading joins the two tables, verifies every payload against its digest and reconstructs the
original records byte for byte.

Payloads are shuffled once on write and at most once on read, always compressed. A payload shared by
many records is deduplicated map-side before the shuffle, and adaptive query execution handles the
resulting join skew.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.errors import InputError
from gelsieve.llm.batches import Batches, map_batches, ship_package
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.warc import RECORD_END, header_block
from gelsieve.operators.frames import lookup_join
from gelsieve.sources import files
from gelsieve.sources.scratch import scratch_scope, staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "WARC-Page-ID"
REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_HEADER_COLUMNS = (
    "origin string, position long, header binary, digest binary, holds_payload boolean"
)
_PAYLOAD_COLUMNS = "digest binary, compressed binary"
_PAYLOAD_SCHEMA = pa.schema({"digest": pa.binary(), "compressed": pa.binary()})


def archive_records(records: DataFrame, path: str) -> None:
    """Write records from `warc.read_warc_files` to a new archive, treating null payloads as empty."""
    payload = F.coalesce("payload", F.lit(b""))
    passthrough_cols = ("origin", "position", "header")
    headers = records.select(
        *passthrough_cols,
        _digest(payload).alias("digest"),
        F.lit(True).alias("holds_payload"),
    )
    _write_tables(headers, records.select(payload), path)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime = UNKNOWN_TIME,
) -> None:
    """Write a new archive with one WARC record per row, built from ``page_id``, ``url`` and ``html``.

    The payload is the full HTML encoded as UTF-8. When pages share a payload of at least
    ``min_revisit_bytes``, the one with the smallest ``page_id`` becomes a response record and the
    others become revisit records that refer to it. Smaller payloads always produce response records.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and control
    characters and spaces in URLs are percent-encoded. A null ``page_id`` sorts last. Duplicate rows
    each produce a record; if they tie for the response, exactly one is selected. Other columns are
    ignored. Empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_metadata = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        _escaped_url().alias("url"),
        _digest(payload).alias("digest"),
        F.length(payload).alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    with scratch_scope(pages.sparkSession):
        page = F.struct(
            F.isnull("page_id").alias("is_unnumbered"), "page_id", "url", "row_no"
        )
        captures = staged(page_metadata, "captures").select(
            "digest", "size", page.alias("page")
        )
        originals = (
            captures.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        is_revisit = F.coalesce(
            F.col("original.row_no") != F.col("page.row_no"), F.lit(False)
        )
        headers = lookup_join(captures, originals, "digest").select(
            F.lit(None).cast("string").alias("origin"),
            F.col("page.page_id").alias("position"),
            _page_header(is_revisit, captured_at).cast("binary").alias("header"),
            "digest",
            (~is_revisit).alias("holds_payload"),
        )
        _write_tables(headers, pages.select(payload), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from an archive.

    Returns ``origin``, ``position``, ``header``, ``payload``, ``content`` and the full ``record``.
    ``payload`` is the record's own payload. ``content`` is identical, except for revisit records from
    `archive_pages`, where it is the referenced response's payload. The job fails if a payload is
    missing or does not match its digest.
    """

    def decompress_and_verify(
        digests: pa.Array, compressed_payloads: pa.Array
    ) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        contents = []
        for digest, compressed in zip(
            digests.to_pylist(), compressed_payloads.to_pylist()
        ):
            content = None if compressed is None else decompress(compressed)
            if content is None or hashlib.sha256(content).digest() != digest:
                raise InputError(f"The payload {digest.hex()} is missing or damaged")
            contents.append(content)
        return pa.array(contents, pa.binary())

    ship_package(spark)
    headers, payloads = (
        spark.read.schema(schema).parquet(files.escape_glob(files.join(path, table)))
        for table, schema in (
            ("headers", _HEADER_COLUMNS),
            ("payloads", _PAYLOAD_COLUMNS),
        )
    )
    content = F.arrow_udf(decompress_and_verify, "binary")("digest", "compressed")
    records = lookup_join(headers, payloads, "digest").withColumn("content", content)
    payload = F.when(F.col("holds_payload"), F.col("content")).otherwise(F.lit(b""))
    record = F.concat("header", payload, F.lit(RECORD_END.encode()))
    return records.select(
        "origin",
        "position",
        "header",
        payload.alias("payload"),
        "content",
        record.alias("record"),
    )


def _write_tables(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    def compress(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            by_digest = {
                hashlib.sha256(content).digest(): content
                for content in batch[0].to_pylist()
            }
            compressed = [
                compressor.compress(content) for content in by_digest.values()
            ]
            yield pa.record_batch([list(by_digest), compressed], _PAYLOAD_SCHEMA)

    distinct_payloads = map_batches(payloads, compress, _PAYLOAD_SCHEMA).dropDuplicates(
        ["digest"]
    )
    distinct_payloads.write.parquet(files.join(path, "payloads"), compression="none")
    # Write headers last so that an interrupted write never leaves a header without its payload.
    headers.write.parquet(files.join(path, "headers"), compression="zstd")


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _escaped_url() -> Column:
    def percent_encode(character: Column) -> Column:
        encoded = F.concat(F.lit("%"), F.hex(character))
        return F.when(character.rlike(unsafe_pattern), encoded).otherwise(character)

    url = sanitized_text("url")
    unsafe_pattern = r"[\x00-\x20\x7F]"
    escaped = F.array_join(F.transform(F.split(url, ""), percent_encode), "")
    return (
        F.when(url == "", "about:blank")
        .when(url.rlike(unsafe_pattern), escaped)
        .otherwise(url)
    )


def _record_id(page: Column) -> Column:
    """Build a name-based UUID from the page struct and payload digest."""
    md5_hex = F.md5(F.concat(F.to_json(page), F.hex("digest")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header(is_revisit: Column, captured_at: datetime) -> Column:
    page = F.col("page")
    original = F.when(is_revisit, F.col("original"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("size"),
    }
    http_header = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": page["url"],
        PAGE_FIELD: page["page_id"],
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        REFERRED_PAGE_FIELD: original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(header_block("WARC/1.1", warc_fields), http_header)
