"""Serialize and parse WARC archives (ISO 28500) that store each record as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

READ_CHUNK_BYTES = 2**14
COMPRESSION_LEVEL = 4

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding the block's digest and length."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (headers | block_headers).items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record's `offset`, lowercased `headers`, `payload` and `error`, buffering one record at a time.

    A corrupt byte range that cannot be decompressed is reported once, and reading resumes at the next gzip member.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or stream.read(READ_CHUNK_BYTES):
        try:
            content, buffer = _inflate_member(buffer, stream)
        except (zlib.error, EOFError):
            if not in_corrupt_range:
                yield {"offset": offset, "error": "bad_gzip"}
            stream.seek(offset + 1)
            buffer, in_corrupt_range = _skip_to_member(stream), True
        else:
            if content:
                yield {"offset": offset} | _parse(content)
            in_corrupt_range = False
        offset = stream.tell() - len(buffer)


def _inflate_member(first_chunk: bytes, stream: BinaryIO) -> tuple[bytes, bytes]:
    """Decompress the member starting with `first_chunk`; return its content and unused bytes. zlib checks the CRC."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = [decompressor.decompress(first_chunk)]
    while not decompressor.eof:
        if not (chunk := stream.read(READ_CHUNK_BYTES)):
            raise EOFError
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _skip_to_member(stream: BinaryIO) -> bytes:
    """Scan to the next possible gzip header and return the buffered bytes from there, or empty bytes at EOF."""
    buffer = b""
    while chunk := stream.read(READ_CHUNK_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_offset:]
    return b""


def _parse(record: bytes) -> dict:
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        return {"error": "bad_header"}
    block = rest[: int(length)]
    trailer = rest[int(length) :]
    if trailer != _BLANK_LINE:
        return {"headers": headers, "error": "bad_length"}
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _is_digest_valid(block, headers.get("warc-block-digest")):
        return {"headers": headers, "error": "bad_block_digest"}
    # A revisit record's digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit" and not _is_digest_valid(
        payload, headers.get("warc-payload-digest")
    ):
        return {"headers": headers, "error": "bad_payload_digest"}
    return {"headers": headers, "payload": payload}


def _is_digest_valid(content: bytes, declared_digest: str | None) -> bool:
    """Return True if no digest is declared, or if the declared hex or base32 digest matches `content`."""
    if declared_digest is None:
        return True
    name, _, value = declared_digest.lower().partition(":")
    if not (algorithm := _DIGEST_ALGORITHMS.get(name.replace("-", ""))):
        return False
    digest = algorithm(content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
