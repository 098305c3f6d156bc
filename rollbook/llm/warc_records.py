"""Read and write individual WARC records (ISO 28500) on binary streams."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION = b"WARC/1.1"
RECORD_END = b"\r\n\r\n"
READ_BYTES = 1 << 20

_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class MalformedArchiveError(ValueError):
    """Raised when a stream contains invalid or truncated WARC records."""


@dataclass(frozen=True)
class Record:
    """A WARC record whose content block is read lazily.

    Attributes:
        head: The raw header bytes that precede the content block.
        fields: The header fields, keyed by lowercase name.
        block: The content in chunks. Consume it before advancing to the next record.
    """

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is ``None``."""
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in non_null_fields.items()
    ).encode()
    header = b"%b\r\n%bContent-Length: %d\r\n\r\n" % (VERSION, lines, len(block))
    return header + block + RECORD_END


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, using only ``Content-Length`` to find boundaries.

    Raises:
        MalformedArchiveError: A record is missing its version or length, or is truncated.
    """
    while line := stream.readline(READ_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"expected a record, not {line[:40]!r}")
        lines = [line]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        fields = _parse_fields(lines[1:-1])
        length = fields.get("content-length", "")
        if not lines[-1] or not length.isdecimal():
            raise MalformedArchiveError(
                "a record's header is cut off or gives no length"
            )
        record = Record(b"".join(lines), fields, _read_exactly(stream, int(length)))
        yield record
        for _ in record.block:
            pass


def write_gzip_member(stream: BinaryIO, chunks: Iterable[bytes], level: int) -> int:
    """Write ``chunks`` as one gzip member with no timestamp and return its compressed size."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    size = sum(stream.write(compressor.compress(chunk)) for chunk in chunks)
    return size + stream.write(compressor.flush())


def decompress_gzip_member(member: bytes) -> bytes:
    """Decompress a single gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_FORMAT)


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (raw_line.decode(errors="replace") for raw_line in lines):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, READ_BYTES))
        if not chunk:
            raise MalformedArchiveError(f"a record lacks its last {size} bytes")
        size -= len(chunk)
        yield chunk
