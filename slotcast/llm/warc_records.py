"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

# Magic bytes at the start of a record in uncompressed and compressed archives.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# Spark's row size limit. The writer rejects larger records and the reader treats them as corrupt.
MAX_RECORD_BYTES = 1 << 31

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_STEP = 4096


class Record(NamedTuple):
    """A WARC record: header fields keyed by lower-case name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Record":
        """Parse the bytes of exactly one record."""
        header, _, body = raw.partition(_BLANK_LINE)
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        return cls(
            {name.lower(): value.strip(" \t") for name, _, value in lines}, body[:-4]
        )

    @property
    def payload(self) -> bytes:
        """The block without the HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    raw = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    if len(raw) > MAX_RECORD_BYTES:
        raise ValueError(f"a record of {len(raw)} bytes could not be read back")
    return zlib.compress(raw, level=1, wbits=_GZIP_FORMAT) if compress else raw


class ArchiveRange:
    """A byte range of an archive, buffered in memory. Bytes past the buffer are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        self._held = file.read_at(min(end + _STEP, self._size) - start, start)

    def candidates(self) -> dict[int, int]:
        """Map each candidate record's offset to its end, including candidates inside payloads."""
        magic = re.escape(GZIP_MAGIC if self._compressed else PLAIN_MAGIC)
        offsets = (
            self._start + match.start() for match in re.finditer(magic, self._held)
        )
        links = (
            (offset, self._successor(offset))
            for offset in offsets
            if offset < self._end
        )
        return {offset: next_offset for offset, next_offset in links if next_offset}

    def record(self, offset: int) -> tuple[Record, int]:
        """Return the record at a validated offset, and the offset of the next record."""
        if self._compressed:
            raw, next_offset = self._inflate(offset)
        else:
            next_offset = self._successor(offset)
            raw = self._read(offset, next_offset - offset)
        return Record.parse(raw), next_offset

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._start
        if size <= 0:
            return b""
        if buffer_offset + size <= len(self._held):
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)

    def _successor(self, offset: int) -> int | None:
        """Return the end of the record at ``offset``, or None if no valid record starts there."""
        if self._compressed:
            raw, next_offset = self._inflate(offset)
            is_complete = _parse_record_size(raw) == len(raw) and raw.endswith(
                _BLANK_LINE
            )
            return next_offset if is_complete else None
        prefix = self._read(offset, _STEP)
        max_size = min(self._size - offset, MAX_RECORD_BYTES)
        while (
            _VERSION.match(prefix)
            and _BLANK_LINE not in prefix
            and len(prefix) < max_size
        ):
            prefix = self._read(offset, 2 * len(prefix))
        size = _parse_record_size(prefix)
        return (
            offset + size
            if size and self._read(offset + size - 4, 4) == _BLANK_LINE
            else None
        )

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        """Return a gzip member's content and end offset, or ``(b"", None)`` if it has no record."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        raw = bytearray()
        chunk_size = _STEP
        while not decompressor.eof:
            chunk = self._read(offset, chunk_size)
            try:
                raw += decompressor.decompress(chunk)
            except zlib.error:
                return b"", None
            has_valid_prefix = PLAIN_MAGIC.startswith(raw[: len(PLAIN_MAGIC)])
            if not chunk or not has_valid_prefix or len(raw) > MAX_RECORD_BYTES:
                return b"", None
            offset = offset + len(chunk)
            chunk_size = min(4 * chunk_size, 1 << 16)
        return bytes(raw), offset - len(decompressor.unused_data)


def _parse_record_size(prefix: bytes) -> int | None:
    """Return the total record size from the header in ``prefix``, or None if it is invalid."""
    header_end = prefix.find(_BLANK_LINE) if _VERSION.match(prefix) else -1
    length_match = _LENGTH.search(prefix, 0, header_end + 2)
    if not length_match or int(length_match[1]) > MAX_RECORD_BYTES:
        return None
    return header_end + int(length_match[1]) + 2 * len(_BLANK_LINE)
