"""Encode WARC records as gzip members (ISO 28500), and read them from any byte range of a file."""

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"

_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24

# A stored (uncompressed) deflate block holds at most 65,535 bytes, so an archive nested in a payload
# cannot appear verbatim for longer than that.
_VALIDATION_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not part of any valid record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record stored in the byte range `[start, end)` of a file. Header names are lowercased."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. A non-HTTP block is returned entirely as payload."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header, payload


def build_gzip_member(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize one record as a gzip member. Null headers are omitted; the others must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    raw_headers = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        _BLANK_LINE.join([raw_headers, block, b""]), level, _GZIP_WBITS
    )


class ArchiveReader:
    """Buffered reader for a file of WARC records stored as gzip members."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records_starting_in(
        self, start: int, end: int, skip_corrupt: bool = False
    ) -> Iterator[WarcRecord]:
        """Yield the records that start in `[start, end)`. Ranges that partition a file yield each record exactly once.

        A candidate boundary is an occurrence of the gzip magic bytes at which a complete record decodes. Records of an
        archive nested in a payload also qualify, so the first candidate is accepted only if contiguous records extend
        from it for `_VALIDATION_BYTES`, or to the end of the file. Otherwise the reader falls back to scanning from the
        start of the file, where boundaries are unambiguous.
        """
        candidate = self._first_record(start, end) if start else None
        if start and not candidate:
            return
        validated_records = self._proof(candidate) if candidate else []
        resume_offset = validated_records[-1].end if validated_records else 0
        for record in chain(
            validated_records, self._records_from(resume_offset, end, skip_corrupt)
        ):
            if start <= record.start < end:
                yield record

    def _proof(self, candidate: WarcRecord) -> list[WarcRecord]:
        records = [candidate]
        while records[-1].end < min(candidate.start + _VALIDATION_BYTES, self._size):
            if not (next_record := self._record_at(records[-1].end)):
                return []
            records.append(next_record)
        return records

    def _records_from(
        self, offset: int, end: int, skip_corrupt: bool
    ) -> Iterator[WarcRecord]:
        """Yield records from a known boundary. The first one at or after `end` is validated but not yielded."""
        while offset < self._size:
            record = self._record_at(offset)
            if not record and not skip_corrupt:
                raise CorruptArchiveError(
                    f"no valid WARC record starts at byte {offset}"
                )
            if (
                not (record := record or self._first_record(offset + 1, end))
                or record.start >= end
            ):
                return
            yield record
            offset = record.end

    def _first_record(self, offset: int, end: int) -> WarcRecord | None:
        while offset < min(end, self._size):
            magic_index = self._read(
                offset, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if 0 <= magic_index < end - offset and (
                record := self._record_at(offset + magic_index)
            ):
                return record
            offset += _INFLATE_BYTES if magic_index < 0 else magic_index + 1
        return None

    def _record_at(self, start: int) -> WarcRecord | None:
        """Decode the record at `start`, or return None if its header, declared length or checksum is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        expected_size = None
        try:
            while not decompressor.eof:
                if not (compressed := self._read(offset, _INFLATE_BYTES)):
                    return None
                offset += len(compressed)
                content += decompressor.decompress(compressed)
                if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
                    return None
                if (
                    expected_size is None
                    and (header_size := content.find(_BLANK_LINE)) >= 0
                ):
                    headers = _parse_headers(content[:header_size])
                    expected_size = (
                        header_size
                        + int(headers["content-length"])
                        + 2 * len(_BLANK_LINE)
                    )
                if len(content) > (expected_size or _MAX_HEADER_BYTES):
                    return None
        except (zlib.error, KeyError, ValueError):
            return None
        if len(content) != expected_size or not content.endswith(_BLANK_LINE):
            return None
        block = bytes(content[header_size + len(_BLANK_LINE) : -len(_BLANK_LINE)])
        return WarcRecord(start, offset - len(decompressor.unused_data), headers, block)

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if (
            not self._buffer_start
            <= offset
            <= offset + size
            <= self._buffer_start + len(self._buffer)
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(min(_READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and keeping the last value of a duplicate header."""
    lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    fields = (line.split(":", 1) for line in lines)
    return {name.lower(): value.strip(" \t") for name, value in fields}
