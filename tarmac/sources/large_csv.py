"""Split a CSV file of any size into chunks that each fit in a single column value.

Quoted fields may contain line breaks, so finding record boundaries requires a sequential read. One
task does that, holding one chunk in memory at a time. The chunks are then parsed in parallel.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.types import BinaryType, LongType

from tarmac.schemas import schema
from tarmac.sources.folders import open_content
from tarmac.tasks import flat_map

CHUNK_BYTES = 8 * 2**20
# A file with a longer record (e.g. due to an unclosed quote) is reported as unreadable.
MAX_RECORD_BYTES = 256 * 2**20
CHUNKS_SCHEMA = schema(
    records_before=LongType(), record_count=LongType(), file_bytes=BinaryType()
)

# A quoted field may still be unterminated at the end of the buffer.
_FIELD = rb'(?:"(?:[^"]++|"")*+(?:"|\Z))?+[^,\r\n]*+'
_LINE = re.compile(_FIELD + rb"(?:," + _FIELD + rb")*+[\r\n]?+")


def split_large_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split large files (null `file_bytes`) into `CHUNKS_SCHEMA` rows and pass the others through."""

    def read_chunks(path: str) -> Iterator[tuple]:
        return iter_csv_chunks(partial(open_content, None, path), chunk_bytes)

    is_large = isnull("file_bytes")
    passthrough_cols = files.drop("file_bytes").columns
    chunks = flat_map(
        files.filter(is_large),
        passthrough_cols,
        read_chunks,
        ["file_path"],
        CHUNKS_SCHEMA,
    )
    return files.filter(~is_large).unionByName(chunks, allowMissingColumns=True)


def iter_csv_chunks(
    open_file: Callable[[], BinaryIO], chunk_bytes: int
) -> Iterator[tuple]:
    """Yield a file as `CHUNKS_SCHEMA` rows, each with the header and a batch of complete records.

    An unreadable file yields one row with null `file_bytes`. The file is read twice, because it
    must be fully validated as UTF-8 before any of its records are published.
    """
    try:
        record_count = (
            sum(len(lines) for lines in _iter_line_batches(open_file, chunk_bytes)) - 1
        )
    except (UnicodeDecodeError, OverflowError):
        yield 0, 0, None
        return
    header, records_before = None, 0
    for lines in _iter_line_batches(open_file, chunk_bytes):
        if header is None:
            header, *lines = lines
        if lines or not record_count:
            yield records_before, record_count, b"".join(
                [codecs.BOM_UTF8, header, *lines]
            )
            records_before += len(lines)


def _iter_line_batches(
    open_file: Callable[[], BinaryIO], chunk_bytes: int
) -> Iterator[list[bytes]]:
    """Yield the header line and all subsequent records in batches, keeping line terminators."""
    validate_utf8 = codecs.getincrementaldecoder("utf-8")().decode
    with open_file() as file:
        validate_utf8(
            remainder := file.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        )
        header_lines, chunk = 1, True
        while chunk:
            if len(remainder) > MAX_RECORD_BYTES:
                raise OverflowError("a record is too long to be held")
            chunk = file.read(max(chunk_bytes, len(remainder)))
            validate_utf8(chunk, not chunk)
            *lines, _ = _LINE.findall(remainder + chunk)
            remainder = lines.pop() if chunk else b""
            records = (
                line for line in lines[header_lines:] if line not in (b"\n", b"\r")
            )
            if batch := [*lines[:header_lines], *records] or [b""] * header_lines * (
                not chunk
            ):
                header_lines = 0
                yield batch
