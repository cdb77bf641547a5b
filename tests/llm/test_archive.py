from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from gelsieve.llm.archive import (
    PAGE_FIELD,
    REFERRED_PAGE_FIELD,
    archive_pages,
    archive_records,
    read_archive,
)
from gelsieve.llm.warc import header_field, read_warc_files, write_warc_files
from gelsieve.operators.frames import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns

# Synthetic pages. Some deliberately imitate WARC headers.
SHARED, SHORT = "é" * 50, "x" * 99
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To-Page-ID: 1\r\n\r\n\x00"
)
PAGES = [
    (9, "http://a.example/9", SHARED),
    *[(4, "http://a.example/4", SHARED)] * 2,
    (None, "http://a.example/none", SHARED),
    (5, None, SHORT),
    (6, "", SHORT),
    (7, "http://a.example/a b\r\nWARC-Type: revisit", None),
    (8, "http://a.example/8", FORGED_WARC_RECORD),
    (10, "http://a.example/long", "<p>long</p>" * 300_000),
]


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string"),
        "digest",
        "size",
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    archive_pages(pages(spark, PAGES).coalesce(3), str(archive_dir))
    return archive_dir


def test_payloads_are_deduplicated_and_revisits_reference_lowest_page_id(
    spark, archive
):
    fields = (
        header_field("record", name)
        for name in (PAGE_FIELD, "WARC-Type", REFERRED_PAGE_FIELD)
    )
    rows = (
        read_archive(spark, str(archive))
        .select(*fields, "content", "payload")
        .collect()
    )
    revisits = [
        (page_id, "revisit", "4", SHARED.encode(), b"") for page_id in ("9", "4", None)
    ]
    originals = {
        str(page_id): (html or "").encode()
        for page_id, _, html in [PAGES[1], *PAGES[4:]]
    }
    responses = [
        (page_id, "response", None, payload, payload)
        for page_id, payload in originals.items()
    ]
    assert Counter(map(tuple, rows)) == Counter(revisits + responses)
    assert len(pq.read_table(archive / "payloads")) == 5


def test_records_are_well_formed_and_revisits_reference_their_response(spark, archive):
    headers = []
    for row in read_archive(spark, str(archive)).collect():
        raw_header, block = row.record.split(b"\r\n\r\n", 1)
        version, *lines = raw_header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        assert version == "WARC/1.1" and len(headers[-1]) == len(lines)
        assert block[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
    by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(by_id) == len(PAGES) and all(
        re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", key) for key in by_id
    )
    referenced = [
        by_id[header["WARC-Refers-To"]]
        for header in headers
        if "WARC-Refers-To" in header
    ]
    assert [(header["WARC-Type"], header[PAGE_FIELD]) for header in referenced] == [
        ("response", "4")
    ] * 3
    target_uris = {header["WARC-Target-URI"] for header in headers}
    assert {
        "about:blank",
        "http://a.example/a%20b%0D%0AWARC-Type:%20revisit",
    } <= target_uris


def test_warc_files_round_trip_byte_for_byte(spark, archive, tmp_path):
    archived_records = b"".join(
        row.record for row in read_archive(spark, str(archive)).collect()
    )
    external_record = (
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length:256\r\n\r\n"
        + bytes(range(256))
        + b"\r\n\r\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(archived_records)
    (tmp_path / "in/b.warc.gz").write_bytes(gzip.compress(external_record) * 3)

    archive_records(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    write_warc_files(
        read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob("out/part-*"))
    )
    assert written == archived_records + external_record * 3
    assert len(pq.read_table(tmp_path / "archive/payloads")) == 6


def test_corrupt_payload_or_truncated_file_raises(spark, archive, tmp_path):
    # Both the payloads and the file are corrupted on purpose.
    payloads = pq.read_table(archive / "payloads")
    corrupted = pa.array([zstandard.compress(b"forged")] * len(payloads))
    pq.write_to_dataset(
        payloads.set_column(1, "compressed", corrupted), tmp_path / "payloads"
    )
    pq.write_to_dataset(pq.read_table(archive / "headers"), tmp_path / "headers")
    with pytest.raises(PythonException, match="missing or damaged"):
        read_archive(spark, str(tmp_path)).collect()

    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(PythonException, match="not a whole WARC file"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
