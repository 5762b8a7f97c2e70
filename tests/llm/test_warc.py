"""Tests for WARC round trips, gzip compatibility and corrupt record isolation. All test data is synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, prose, sha256, table
from wipeledger.llm.queries import archive_pages
from wipeledger.llm.warc import read_archives, write_archives
from wipeledger.llm.warc_format import read_records, serialize_record

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(payload: bytes, **headers: str) -> bytes:
    return serialize_record({"WARC-Type": "resource"} | headers, payload)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.get("error") or record["payload"]
        for record in read_records(io.BytesIO(archive))
    ]


def test_pages_round_trip_through_standard_gzip_members(spark, tmp_path):
    fake_record_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08"
    htmls = [*EDGE_CASE_TEXTS, fake_record_boundary, prose(1, 50_000), "x" * 2**24]
    rows = [
        (page_id, "https://example.org/ä b\r\nWARC-Type: forged", html)
        for page_id, html in enumerate(htmls)
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    write_archives(
        pages_df,
        folder := str(tmp_path / "web pages"),
        datetime(2024, 5, 1, tzinfo=UTC),
    )

    records = sorted(
        read_archives(spark, folder).collect(),
        key=lambda record: int(record.headers["page-id"]),
    )
    assert [(record.payload.decode(), record.error) for record in records] == [
        (html or "", None) for html in htmls
    ]
    header_values = {
        tuple(record.headers[f"warc-{name}"] for name in ("type", "date", "target-uri"))
        for record in records
    }
    escaped_url = "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20forged"
    assert header_values == {("response", "2024-05-01T00:00:00Z", escaped_url)}
    for file in Path(folder).glob("*.warc.gz"):
        offsets = sorted(
            record.offset for record in records if record.archive.endswith(file.name)
        )
        members = [
            zlib.decompressobj(31).decompress(file.read_bytes()[offset:])
            for offset in offsets
        ]
        assert b"".join(members) == gzip.decompress(file.read_bytes())
    streamed_records = read_archives(spark, folder, handed_over_bytes=0).collect()
    assert (
        sorted(streamed_records, key=lambda record: int(record.headers["page-id"]))
        == records
    )


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, tmp_path
):
    large_html = "é" * 50
    small_html = "e" * 99
    unique_html = "o" * 100
    rows = [
        (5, "u", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "u", large_html),
        (7, "u", small_html),
        (8, "u", small_html),
    ]
    table(
        spark, PAGES_SCHEMA, [*rows, (9, "u", None), (None, None, unique_html)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = archive_pages(spark, str(tmp_path), f"{tmp_path}/archives").orderBy(
        "page_id", "record_type"
    )
    assert result_df.drop("error").collect() == [
        (None, 100, sha256(unique_html), "response", None),
        (None, 100, sha256(large_html), "revisit", 3),
        (3, 100, sha256(large_html), "response", None),
        (3, 100, sha256(large_html), "revisit", 3),
        (5, 100, sha256(large_html), "revisit", 3),
        (7, 99, sha256(small_html), "response", None),
        (8, 99, sha256(small_html), "response", None),
        (9, 0, sha256(""), "response", None),
    ]
    records = read_archives(spark, f"{tmp_path}/archives").collect()
    assert len({record.headers["warc-record-id"] for record in records}) == 8
    assert {
        record.payload for record in records if record.headers["warc-type"] == "revisit"
    } == {b""}


@pytest.mark.parametrize(
    "member, error",
    [
        (
            gzip.compress(make_resource_record(b"abc").replace(b"\nabc", b"\nabd")),
            "bad_block_digest",
        ),
        (
            gzip.compress(
                make_resource_record(b"abc", **{"WARC-Payload-Digest": "sha1:AAAA"})
            ),
            "bad_payload_digest",
        ),
        (
            gzip.compress(
                make_resource_record(b"abc").replace(b"Length: 3", b"Length: 2")
            ),
            "bad_length",
        ),
        (
            gzip.compress(
                make_resource_record(b"abc").replace(b"Length: 3", b"Length: 30")
            ),
            "bad_length",
        ),
        (
            gzip.compress(
                make_resource_record(b"abc").replace(b"Length: 3", b"Length: x")
            ),
            "bad_header",
        ),
        (gzip.compress(b"no record"), "bad_header"),
        (gzip.compress(make_resource_record(b"abc"))[:-8] + bytes(8), "bad_gzip"),
        (gzip.compress(make_resource_record(b"abc"))[:40], "bad_gzip"),
        (b"\x1f\x8b\x08 noise " * 5 + random.Random(1).randbytes(50_000), "bad_gzip"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_without_affecting_adjacent_records(
    member, error
):
    before = gzip.compress(make_resource_record(b"before"))
    after = gzip.compress(make_resource_record(b"after"))
    assert read_payloads_or_errors(before + member + after) == [
        b"before",
        error,
        b"after",
    ]
    assert read_payloads_or_errors(before + member) == [b"before", error]


def test_reads_crawler_record_with_base32_digest_and_folded_header():
    payload = random.Random(2).randbytes(100_000)
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header_template = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\nWARC-Payload-Digest: sha1:%b\r\n"
    header = header_template % base64.b32encode(
        hashlib.sha1(payload).digest()
    ) + b"Content-Length: %d\r\n\r\n" % len(block)
    assert read_payloads_or_errors(gzip.compress(header + block + b"\r\n\r\n") * 2) == [
        payload,
        payload,
    ]


def test_empty_input_writes_no_records_and_existing_folder_is_not_overwritten(
    spark, output
):
    write_archives(table(spark, PAGES_SCHEMA, []), output)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, [(1, "u", "html")]), output)
    assert read_archives(spark, output).collect() == []
