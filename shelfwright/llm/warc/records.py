"""Encode and decode WARC records, either uncompressed or as individual gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

from shelfwright.llm.warc.storage import ByteRange

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a truncated or malformed record."""


def encode(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = BLANK_LINE.join([header.encode(), block, b""])
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def sha1_base32(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def next_record_offset(source: ByteRange, offset: int) -> int | None:
    """Return the offset just past the record at `offset`, or None if no valid record starts there."""
    if source[offset : offset + len(GZIP_MAGIC)] == GZIP_MAGIC:
        return _inflate(source, offset, None)
    block_bounds = _find_block_bounds(source, offset)
    return block_bounds and block_bounds[1] + len(BLANK_LINE)


def decode(
    source: ByteRange, start: int, stop: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (keyed by lowercase name) and content block of each record between two boundaries."""
    if source[start : start + len(GZIP_MAGIC)] == GZIP_MAGIC:
        _inflate(source, start, chunks := [])
        source = b"".join(chunks)
        start, stop = 0, len(source)
    while start < stop:
        block_bounds = _find_block_bounds(source, start)
        if not block_bounds:
            raise CorruptArchiveError("a gzip member ends inside a record")
        header = re.sub(
            r"\r\n[ \t]+", " ", source[start : block_bounds[0]].decode(errors="replace")
        )
        fields = (line.partition(":") for line in header.split("\r\n")[1:-2])
        yield {name.lower(): value.strip(" \t") for name, _, value in fields}, source[
            slice(*block_bounds)
        ]
        start = block_bounds[1] + len(BLANK_LINE)


def _find_block_bounds(
    source: ByteRange | bytes, offset: int
) -> tuple[int, int] | None:
    """Return the (start, stop) offsets of an uncompressed record's content block, or None if malformed."""
    read_size = 1 << 10
    while True:
        buffer = source[offset : offset + read_size]
        header = _HEADER_PATTERN.match(buffer)
        if (
            not header
            or len(buffer) < read_size
            or buffer.find(b"\n", header.end()) >= 0
        ):
            break
        read_size *= 8
    length_match = (
        header
        and buffer.startswith(b"\r\n", header.end())
        and _CONTENT_LENGTH_PATTERN.search(buffer, 0, header.end())
    )
    if not length_match:
        return None
    start = offset + header.end() + 2
    stop = start + int(length_match[1])
    return (
        (start, stop) if source[stop : stop + len(BLANK_LINE)] == BLANK_LINE else None
    )


def _inflate(
    source: ByteRange, offset: int, output_chunks: list[bytes] | None
) -> int | None:
    """Decompress a gzip member and return its end offset, appending the data to `output_chunks` if given.

    Returns None if the member is corrupt or truncated, or its leading bytes do not match `RECORD_MAGIC`.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        chunk = source[offset : offset + _READ_CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        prefix += decompressed[: len(RECORD_MAGIC) - len(prefix)]
        if not chunk or not RECORD_MAGIC.startswith(prefix):
            return None
        if output_chunks is not None:
            output_chunks.append(decompressed)
        offset += len(chunk)
    return offset - len(decompressor.unused_data)
