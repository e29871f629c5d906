"""Task-level reader for one byte range of a plain or gzipped WARC archive and the candidate records starting in it."""

from __future__ import annotations

import re
import zlib
from abc import ABC, abstractmethod
from typing import NamedTuple

from cardiomill.llm.range_files import ObjectStoreConfig

# Defined by the WARC standard (ISO 28500) and the gzip format (RFC 1952).
HEADER_TERMINATOR = b"\r\n\r\n"
RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)

READ_AHEAD_BYTES = 1 << 16
DECOMPRESS_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    header: bytes
    block: bytes
    successor: int


def _parse_header(content: bytes, pos: int) -> tuple[re.Match, int] | None:
    """Return the header at `pos` and the declared end of its record, or None if there is no well-formed header."""
    header = HEADER_PATTERN.match(content, pos)
    length = header and CONTENT_LENGTH_PATTERN.search(header[1])
    return (
        (header, header.end() + int(length[1]) + len(HEADER_TERMINATOR))
        if length
        else None
    )


def _build_record(
    content: bytes, header: re.Match, end: int, successor: int
) -> Record | None:
    block_end = end - len(HEADER_TERMINATOR)
    is_terminated = content.startswith(HEADER_TERMINATOR, block_end)
    return (
        Record(header[1], content[header.end() : block_end], successor)
        if is_terminated
        else None
    )


class ArchiveRange(ABC):
    """Buffers `size` bytes of a file from `start`, plus any more its records need. Positions are relative to `start`."""

    magic: re.Pattern

    def __init__(self, file: str, start: int, size: int, access: ObjectStoreConfig):
        self._system, self._path = access.locate(file)
        self._start, self._size = start, size
        self._content = b""
        self._extend(size + READ_AHEAD_BYTES)

    def _extend(self, size: int) -> bool:
        """Grow the buffer to `size` bytes, or to the end of the file. Return whether any bytes were added."""
        buffered = len(self._content)
        if size > buffered:
            with self._system.open_input_file(self._path) as stream:
                bytes_to_read = min(size, stream.size() - self._start) - buffered
                self._content += stream.read_at(bytes_to_read, self._start + buffered)
        return len(self._content) > buffered

    def hops(self) -> list[tuple[int, int]]:
        """Return the position of each candidate record in the range, paired with the position of its successor."""
        positions = (
            match.start()
            for match in self.magic.finditer(self._content)
            if match.start() < self._size
        )
        return [
            (pos, successor) for pos in positions if (successor := self._successor(pos))
        ]

    @abstractmethod
    def _successor(self, pos: int) -> int | None:
        """Return where the next record would start, or None if no candidate record starts at `pos`."""

    @abstractmethod
    def record_at(self, pos: int) -> Record | None:
        """Return the record at `pos`, or None if no complete record starts there."""


class _PlainRange(ArchiveRange):
    magic = RECORD_MAGIC

    def __init__(self, file: str, start: int, size: int, access: ObjectStoreConfig):
        super().__init__(file, start, size, access)
        # A header that starts within the first `size` bytes ends no later than the first blank line after them.
        while self._content.find(HEADER_TERMINATOR, size) < 0 and self._extend(
            2 * len(self._content) - size
        ):
            continue

    def _successor(self, pos: int) -> int | None:
        frame = _parse_header(self._content, pos)
        return frame and frame[1]

    def record_at(self, pos: int) -> Record | None:
        header, end = _parse_header(self._content, pos) or (None, 0)
        self._extend(end)
        return header and _build_record(self._content, header, end, successor=end)


class _GzipRange(ArchiveRange):
    """A range with one gzip member per record, as crawlers write them. A member must be decompressed to find its end."""

    magic = GZIP_MAGIC

    def _successor(self, pos: int) -> int | None:
        record = self.record_at(pos)
        return record and record.successor

    def record_at(self, pos: int) -> Record | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        decompressed = bytearray()
        frame = None
        while not decompressor.eof:
            if pos == len(self._content) and not self._extend(
                pos + max(READ_AHEAD_BYTES, len(decompressed))
            ):
                return None
            chunk = self._content[pos : pos + DECOMPRESS_CHUNK_BYTES]
            try:
                decompressed += decompressor.decompress(chunk)
            except zlib.error:
                return None
            pos += len(chunk) - len(decompressor.unused_data)
            frame = frame or _parse_header(bytes(decompressed), 0)
            # Stop early if the member is not a record, or is a whole archive, so that it cannot exhaust memory.
            overrun = (
                len(decompressed) > frame[1]
                if frame
                else HEADER_TERMINATOR in decompressed
            )
            if overrun or not b"WARC/".startswith(decompressed[:5]):
                return None
        return frame and _build_record(bytes(decompressed), *frame, successor=pos)


def open_range(
    file: str, start: int, end: int, access: ObjectStoreConfig = ObjectStoreConfig()
) -> ArchiveRange:
    """Open bytes `start` to `end` of an archive, treating it as gzipped if its name ends in `.gz`."""
    return (_GzipRange if file.endswith(".gz") else _PlainRange)(
        file, start, end - start, access
    )
