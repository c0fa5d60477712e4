"""Locate ZIP members through the central directory and read byte ranges from them."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS
READ_CHUNK_BYTES = 2**22
INFLATE_CHUNK_BYTES = 2**14


class RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


# ZIP record formats. The struct layouts skip unused fields.
END_OF_CENTRAL_DIR = RecordFormat(b"PK\x05\x06", "<10xHLLH")
ZIP64_LOCATOR = RecordFormat(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_OF_CENTRAL_DIR = RecordFormat(b"PK\x06\x06", "<32xQQQ")
CENTRAL_DIR_ENTRY = RecordFormat(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
LOCAL_HEADER = RecordFormat(b"PK\x03\x04", "<26xHH")
ZIP64_EXTRA, SEE_ZIP64 = 0x0001, 0xFFFFFFFF
ENCRYPTED, UTF8_NAME = 0x0001, 0x0800
MAX_COMMENT_BYTES = 0xFFFF


class CorruptArchiveError(ValueError):
    """Raised when archive data does not match the expected format."""


class Member(NamedTuple):
    """A ZIP member whose data is `stored_bytes` long and starts at `offset` in the ZIP file."""

    name: str
    method: int
    offset: int
    stored_bytes: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the ZIP members, reading only the central directory and their local headers."""
    count, size, offset = _read_directory_bounds(file)
    directory = as_stream(read_range(file, offset, size))
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = _parse(
            CENTRAL_DIR_ENTRY, directory.read(CENTRAL_DIR_ENTRY.size)
        )
        name, extra, _comment = map(directory.read, lengths)
        name = name.decode("utf-8" if flags & UTF8_NAME else "cp437", errors="replace")
        if flags & ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header has its own extra field, whose length often differs from the directory's.
        header_size = LOCAL_HEADER.size + sum(
            _parse_at(LOCAL_HEADER, file, header_offset)
        )
        yield Member(name, method, header_offset + header_size, compressed_size)


def read_range(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    if not 0 <= offset <= offset + length <= file.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    for start in range(offset, offset + length, READ_CHUNK_BYTES):
        yield file.read_at(min(READ_CHUNK_BYTES, offset + length - start), start)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated streams in small chunks to bound memory at any compression ratio."""
    inflater = None
    for chunk in chunks:
        for start in range(0, len(chunk), INFLATE_CHUNK_BYTES):
            remaining = chunk[start : start + INFLATE_CHUNK_BYTES]
            while remaining:
                inflater = inflater or zlib.decompressobj(wbits)
                try:
                    yield inflater.decompress(remaining)
                except zlib.error as exc:
                    raise CorruptArchiveError(str(exc)) from exc
                remaining = inflater.unused_data
                inflater = None if inflater.eof else inflater
    if inflater:
        raise CorruptArchiveError("a compressed stream is cut short")


def as_stream(chunks: Iterable[bytes]) -> BinaryIO:
    return io.BufferedReader(_ChunkReader(chunks))


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(self._rest))
        buffer[:count], self._rest = self._rest[:count], self._rest[count:]
        return count


def _read_directory_bounds(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(), ZIP64_LOCATOR.size + END_OF_CENTRAL_DIR.size + MAX_COMMENT_BYTES
    )
    tail = b"".join(read_range(file, file.size() - length, length))
    # The signature can also appear in a comment, so require the record's comment to end at EOF.
    pos = len(tail) - END_OF_CENTRAL_DIR.size + 1
    while (
        pos > 0
        and (
            pos := tail.rfind(
                END_OF_CENTRAL_DIR.signature,
                0,
                pos + len(END_OF_CENTRAL_DIR.signature) - 1,
            )
        )
        >= 0
    ):
        *bounds, comment_length = _parse(
            END_OF_CENTRAL_DIR, tail[pos : pos + END_OF_CENTRAL_DIR.size]
        )
        if pos + END_OF_CENTRAL_DIR.size + comment_length == len(tail):
            locator = tail[max(pos - ZIP64_LOCATOR.size, 0) : pos]
            if locator.startswith(ZIP64_LOCATOR.signature):
                return _parse_at(
                    ZIP64_END_OF_CENTRAL_DIR, file, *_parse(ZIP64_LOCATOR, locator)
                )
            return tuple(bounds)
    raise CorruptArchiveError("no ZIP directory found")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(SEE_ZIP64)
    if not overflow_count:
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == ZIP64_EXTRA and len(field) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", field))
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
    raise CorruptArchiveError("a directory entry lacks its ZIP64 sizes")


def _parse_at(record_format: RecordFormat, file: pa.NativeFile, offset: int) -> tuple:
    return _parse(record_format, b"".join(read_range(file, offset, record_format.size)))


def _parse(record_format: RecordFormat, data: bytes) -> tuple:
    if len(data) != record_format.size or not data.startswith(record_format.signature):
        raise CorruptArchiveError(
            f"expected the ZIP record {record_format.signature.hex()}"
        )
    return struct.unpack(record_format.layout, data)
