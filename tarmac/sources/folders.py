"""Read a folder's files as rows of `fetched_at`, `file_path`, `size_bytes` and `file_bytes`.

Files larger than `WHOLE_FILE_BYTES` have null `file_bytes`. Tasks stream them by path instead.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType

from tarmac.schemas import schema
from tarmac.session import resolve
from tarmac.sources.streams import file_stream_reader
from tarmac.tasks import flat_map, resolve_filesystem

# The columns that identify a folder's files and order them by arrival.
FOLDER_ORIGIN_COLUMNS = ("fetched_at", "file_path")
WHOLE_FILE_BYTES = 32 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILES_SCHEMA = schema(
    fetched_at=TimestampType(),
    file_path=StringType(),
    size_bytes=LongType(),
    file_bytes=BinaryType(),
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under `folder`, except those whose name starts with '.' or '_'.

    Spark's scan skips zero-byte files, so a separate task lists them to allow them to be
    reported.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    root_df = spark.range(0, 1, 1, 1).select(
        lit(resolve(spark, folder)[1]).alias("folder")
    )
    return _as_files(binary_files).unionByName(
        flat_map(root_df, [], _find_empty_files, ["folder"], _FILES_SCHEMA)
    )


def watch_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream files as they arrive under `folder`. Move files in only after they are fully written."""
    reader = file_stream_reader(spark, recursiveFileLookup="true", **options)
    return _as_files(
        reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    )


def open_content(data: bytes | None, path: str | None) -> BinaryIO:
    """Open a file on an executor from its `file_bytes`, falling back to `file_path` if null."""
    if data is not None or path is None:
        return io.BytesIO(data)
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path))


def _as_files(binary_files: DataFrame) -> DataFrame:
    def select_file_columns(files: DataFrame, content: Column) -> DataFrame:
        columns = "modificationTime", "file_path", "length", content
        return files.select(*columns).toDF(*_FILES_SCHEMA.names)

    # The length filter is pushed down to the scan, so it applies before a file is read.
    is_small = col("length") <= WHOLE_FILE_BYTES
    with_path = binary_files.withColumn(
        "file_path", _normalize_path(col("_metadata.file_path"))
    )
    small_files = select_file_columns(
        with_path.filter(is_small), coalesce("content", lit(b""))
    )
    return small_files.unionByName(
        select_file_columns(with_path.filter(~is_small), lit(None).cast("binary"))
    )


def _find_empty_files(folder: str) -> Iterator[tuple]:
    filesystem, fs_path = resolve_filesystem(folder)
    if filesystem.get_file_info(fs_path).type != fs.FileType.Directory:
        return
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        if entry.base_name.startswith((".", "_")):
            continue
        if entry.type == fs.FileType.Directory:
            yield from _find_empty_files(f"{folder}/{entry.base_name}")
        elif entry.size == 0:
            yield entry.mtime, f"{folder}/{entry.base_name}", 0, b""


def _normalize_path(uri: Column) -> Column:
    """Percent-decode a URI, preserving '+', and normalize an empty authority (':///' to ':/')."""
    normalized_uri = regexp_replace(uri, r"\A(\w+):///", "$1:/")
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B")))
