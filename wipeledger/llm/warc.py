"""Read and write web pages as WARC archives. One task reads a whole archive, so parallelism requires many archives."""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeledger.llm.batches import make_batch_udf, map_rows, to_utf8_bytes
from wipeledger.llm.columns import whole_text
from wipeledger.llm.warc_format import gzip_member, read_records, serialize_record
from wipeledger.operators.salting import SALT, with_group_totals
from wipeledger.sinks.files import HadoopFileSystem

# Smaller payloads take less space than the revisit headers needed to reference them.
MIN_REVISIT_BYTES = 100
# Spark loads archives up to this size into memory; tasks open and stream larger ones directly.
MAX_IN_MEMORY_ARCHIVE_BYTES = 64 * 2**20
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = "archive string, offset bigint, headers map<string, string>, payload binary, error string"


def write_archives(
    pages_df: DataFrame, output_dir: str, captured_at: datetime | None = None
) -> None:
    """Write one record per row of `pages_df` (page_id, url, html) to `.warc.gz` files in a new `output_dir`.

    Identical payloads of at least MIN_REVISIT_BYTES are deduplicated: the row with the smallest page id becomes a
    `response`, and the rest become `revisit` records that reference it. Null ids sort last, ties go to the smallest
    URL, and duplicate rows yield only one response. Null html becomes an empty payload, and a null URL becomes
    `about:blank`. Other columns are ignored. The directory appears only once the write is complete.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batch(payloads: pa.Array, metadata: pa.Array) -> list[bytes]:
        records = (
            _build_page_record(payload, date, **row)
            for payload, row in zip(to_utf8_bytes(payloads), metadata.to_pylist())
        )
        return [_strip_trailing_zero_byte(gzip_member(record)) for record in records]

    gzip_members = make_batch_udf(serialize_batch, "binary")(
        "payload", F.struct("digest", "page", "copy", "original")
    )
    lines_df = _with_originals(pages_df).select(gzip_members.cast("string"))
    fs = HadoopFileSystem(
        pages_df.sparkSession, output_dir.rstrip("/").rpartition("/")[0] or "."
    )
    with fs.staging_folder() as staging_dir:
        lines_df.write.text(
            archives_dir := f"{staging_dir}/archives", compression="none", lineSep="\0"
        )
        for index, name in enumerate(
            name for name in fs.names_in(archives_dir) if name.startswith("part-")
        ):
            fs.move(
                f"{archives_dir}/{name}", f"{archives_dir}/pages-{index:05d}.warc.gz"
            )
        fs.move(archives_dir, output_dir)


def read_archives(
    spark: SparkSession, path: str, handed_over_bytes: int = MAX_IN_MEMORY_ARCHIVE_BYTES
) -> DataFrame:
    """Read the `.warc.gz` files at `path` as one row per record: archive, offset, headers, payload and error.

    `offset` is the byte offset of the record's gzip member, header names are lowercased, and the payload of an HTTP
    record is its body. An invalid record has a null payload and an `error`: bad_gzip, bad_header, bad_length,
    bad_block_digest or bad_payload_digest. It never affects other records. Empty archives produce no rows.
    Archives larger than `handed_over_bytes` are streamed and must be on a filesystem that PyArrow can open.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    is_small = F.col("length") <= handed_over_bytes
    small_df = files_df.filter(is_small).select("path", "content")
    large_df = files_df.filter(~is_small).select("path")

    def parse_archives(archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            with (
                _open(archive["path"])
                if archive["content"] is None
                else io.BytesIO(archive["content"])
            ) as stream:
                yield from (
                    {"archive": archive["path"]} | record
                    for record in read_records(stream)
                )

    return map_rows(
        small_df.unionByName(large_df, allowMissingColumns=True),
        parse_archives,
        _RECORD_SCHEMA,
    )


def _open(archive_uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(
        quote(archive_uri, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(fs.open_input_file(path), 8 * 2**20)


def _with_originals(pages_df: DataFrame) -> DataFrame:
    """Return `payload`, `digest`, `page`, `copy` (row number among duplicate rows) and, for revisits, `original`."""
    page = F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", whole_text("url").alias("url")
    )
    captures_df = pages_df.select(
        page.alias("page"), whole_text("html").alias("payload")
    )
    hashed_df = captures_df.withColumn("digest", F.sha2("payload", 256))
    grouped_df = with_group_totals(
        hashed_df, "digest", F.min("page").alias("first"), spread_by=["page"]
    )
    copy_number = F.row_number().over(
        Window.partitionBy("digest", SALT, "page").orderBy("page")
    )
    is_duplicate = (F.col("page") != F.col("first")) | (F.col("copy") > 1)
    original = F.when(
        is_duplicate & (F.octet_length("payload") >= MIN_REVISIT_BYTES), F.col("first")
    )
    return grouped_df.withColumn("copy", copy_number).withColumn("original", original)


def _build_page_record(
    payload: bytes, date: str, digest: str, page: dict, copy: int, original: dict | None
) -> bytes:
    def make_record_id(page_info: dict, copy_number: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_info["page_id"]} {copy_number} {page_info["url"]}').urn}>"

    def make_target_uri(page_info: dict) -> str:
        return quote(page_info["url"], safe=string.punctuation) or "about:blank"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page, copy),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original, 1),
        "WARC-Refers-To-Target-URI": make_target_uri(original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return serialize_record(headers | revisit_headers, http_headers)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    This lets Spark write the archives to any filesystem and handle task retries safely. A member ends with the most
    significant byte of its uncompressed size, so only content of 16 MB or more needs an empty member appended to
    supply the zero.
    """
    return (member + gzip_member(b"") if member[-1] else member)[:-1]
