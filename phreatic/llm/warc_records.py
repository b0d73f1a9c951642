"""Serialize and parse single WARC records (ISO 28500), uncompressed or as individual gzip members."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 14
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)\r$", re.MULTILINE)


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


class BufferedFileRange:
    """An in-memory buffer of a byte range that falls back to file reads for records extending past it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self.size = file.size()
        self._held = file.read_at(
            min(end + _READ_CHUNK_BYTES, self.size) - start, start
        )

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes from ``offset``, or fewer at the end of the file."""
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if offset + length <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + length]
        return self._file.read_at(length, offset)


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding line breaks in field values."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[line.replace("\r", "%0D").replace("\n", "%0A") for line in lines],
        ]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def parse_record(
    reader: BufferedFileRange, offset: int, compressed: bool
) -> WarcRecord | None:
    """Parse the record at ``offset``, or return None if the bytes there are not a single complete record."""
    if not compressed:
        return _parse_uncompressed_record(reader, offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    position = offset
    while not decompressor.eof and (chunk := reader.read(position, _READ_CHUNK_BYTES)):
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        position += len(chunk)
    member = b"".join(parts)
    record = decompressor.eof and _parse_uncompressed_record(
        BufferedFileRange(pa.BufferReader(member), 0, len(member)), 0
    )
    if not record or record.successor != len(member):
        return None
    return record._replace(successor=position - len(decompressor.unused_data))


def extract_payload(record: WarcRecord) -> bytes:
    """Return the record's content block with any HTTP header removed."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(BLANK_LINE)[2] if is_http else record.block


def _parse_uncompressed_record(
    reader: BufferedFileRange, offset: int
) -> WarcRecord | None:
    length = 1024
    while (
        BLANK_LINE not in (prefix := reader.read(offset, length))
        and len(prefix) == length
    ):
        if not _HEADER_PATTERN.match(prefix.rstrip(b"\r\n") + BLANK_LINE):
            return None
        length *= 8
    if not (header := _HEADER_PATTERN.match(prefix)):
        return None
    fields = {
        name.lower(): value
        for name, value in _FIELD_PATTERN.findall(header[1].decode(errors="replace"))
    }
    if not (
        length_match := re.fullmatch(
            r"[0-9]{1,18}", fields.get("content-length", "").strip()
        )
    ):
        return None
    start = offset + header.end()
    end = offset + header.end() + int(length_match[0])
    if reader.read(end, len(BLANK_LINE)) != BLANK_LINE:
        return None
    return WarcRecord(fields, reader.read(start, end - start), end + len(BLANK_LINE))
