"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BUFFER_BYTES = 2**14
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's byte range in its file, header fields keyed by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the encoding used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([start_line, *header_lines]).encode() + _HEADER_TERMINATOR + body


def parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a message into its start line, headers keyed by lowercase name, and body."""
    header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    start_line, *header_lines = unfolded.split("\r\n")
    header_parts = (line.partition(":") for line in header_lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in header_parts},
        body,
    )


def build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    integrity_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    record = build_message(
        "WARC/1.1", {**headers, **integrity_headers}, block + _HEADER_TERMINATOR
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records, holding one in memory at a time. Raises ValueError on a corrupt record."""
    for offset, length, data in _iter_gzip_members(stream):
        version, headers, body = parse_message(data)
        content_length = int(headers.get("content-length", len(body)))
        if (
            not version.startswith("WARC/")
            or body[content_length:] != _HEADER_TERMINATOR
        ):
            raise ValueError(
                f"The gzip member at byte {offset} is not one whole WARC record"
            )
        yield WarcRecord(offset, length, headers, body[:content_length])


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = buffer or stream.read(_READ_BUFFER_BYTES)
            if not chunk:
                raise ValueError(f"The record at byte {offset} is cut short")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"The record at byte {offset} is damaged: {error}"
                ) from error
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, b"".join(parts)
        offset += length
