"""Encode WARC records (ISO 28500) as gzip members and locate them from any file offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 4096

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of a complete record."""


def base32_sha1(payload: bytes) -> str:
    """Return the base32 SHA-1 digest used by WARC, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, lowercasing their names."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def compress_record(
    fields: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


@dataclass(frozen=True)
class Record:
    """A WARC record and its byte range ``offset:end`` in the file."""

    offset: int
    end: int
    fields: Mapping[str, str]
    block: bytes

    @cached_property
    def http(self) -> tuple[Mapping[str, str], bytes]:
        """The HTTP headers (empty if the block is not an HTTP message) and the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_fields(header), payload


class Archive:
    """A reader for an open WARC file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_at = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start in ``start:stop``; the last may extend past ``stop``.

        Ranges that partition a file yield each record exactly once. Corrupt data raises
        ``CorruptArchiveError`` in the range leading up to it, so no record is silently skipped.
        """
        offset = self._first_boundary(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if (corrupt_offset := self._first_break(offset)) is not None:
            raise CorruptArchiveError(
                f"no whole record at byte {corrupt_offset} of {self._name}"
            )

    def _first_boundary(self, start: int, stop: int) -> int | None:
        for chunk_start in range(start, stop, _FEED_BYTES):
            chunk = self._read(
                chunk_start, min(_FEED_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, chunk):
                if self._first_break(chunk_start + match.start()) is None:
                    return chunk_start + match.start()
        return None

    def _first_break(self, offset: int) -> int | None:
        """Read ahead and return the first unparseable offset; None if ``offset`` is a true boundary.

        A payload can be a nested archive, stored verbatim, whose records also decode successfully.
        Those records cannot continue past the enclosing deflate block or reach the end of the file.
        """
        lookahead_end = min(self._size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < lookahead_end:
            if not (record := self._record_at(offset)):
                return offset
            offset = record.end
        return None

    def _record_at(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, _FEED_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            end += len(chunk) - len(decompressor.unused_data)

        header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = _parse_fields(header)
        length = fields.get("content-length", "")
        if not (
            _VERSION.match(header) and "warc-type" in fields and length.isdecimal()
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        return Record(offset, end, fields, block) if trailer == _BLANK_LINE else None

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        pos = offset - self._buffered_at
        if pos < 0 or pos + size > len(self._buffer):
            self._buffer, self._buffered_at, pos = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
                0,
            )
        return self._buffer[pos : pos + size]
