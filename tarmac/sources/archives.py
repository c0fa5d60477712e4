"""Extract downloads, which are usually ZIP archives, on the executors.

The format is detected from the content, never the file name. Each download gets one of four statuses:

    extracted  a ZIP archive; produces one row per member file
    plain      not an archive; treated as a single member named ''
    empty      an archive that contains no files
    damaged    an archive that can't be fully extracted; all of its members are discarded
"""

from __future__ import annotations

import hashlib
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructType

from tarmac.schemas import schema
from tarmac.session import resolve
from tarmac.sinks.files import sanitize_paths, write_file
from tarmac.sources.folders import open_content
from tarmac.sources.large_csv import CHUNK_BYTES, CHUNKS_SCHEMA, iter_csv_chunks
from tarmac.tasks import flat_map

# At most one signature of this length may precede an archive's first entry.
SIGNATURE_BYTES = 4
READ_CHUNK_BYTES = 2**20
# Exceptions that zipfile and its codecs raise on unreadable input.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CONTENT_COLUMNS = ("file_bytes", "file_path")


class _ArchiveMember(NamedTuple):
    name: str
    size: int
    sha256: str | None
    open: Callable[[], BinaryIO]


def unpack_to_folder(downloads: DataFrame, id_column: str, folder: str) -> DataFrame:
    """Extract each download's members to `folder`/<id>-<digest> and return a manifest.

    Files are written lazily, when the result is evaluated. Task retries and reruns are idempotent,
    and a download whose content has changed gets a new folder.

    Returns:
        `id_column`, `member_name`, `status`, `size_bytes`, `sha256` and `path` relative to `folder`.
        An empty or damaged archive produces one row with the last three columns null.
    """
    manifest_schema = schema(
        member_name=StringType(),
        status=StringType(),
        size_bytes=LongType(),
        sha256=StringType(),
        path=StringType(),
    )
    _, folder = resolve(downloads.sparkSession, folder)
    write = partial(_write_members, folder)
    return flat_map(
        _with_path(downloads),
        [id_column],
        write,
        [id_column, *_CONTENT_COLUMNS],
        manifest_schema,
    )


def extract_csv_members(
    downloads: DataFrame, origin_cols: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract CSV files as rows of `origin_cols`, `member_name`, `download_status` and `CHUNKS_SCHEMA`.

    Files larger than `chunk_bytes` are split across rows, so they are never fully loaded in memory.
    A download with no CSV files still produces one row, with null `file_bytes`, for reporting.
    """
    members_schema = StructType(
        [
            *schema(member_name=StringType(), download_status=StringType()),
            *CHUNKS_SCHEMA,
        ]
    )
    read = partial(_read_csv_members, chunk_bytes)
    return flat_map(
        _with_path(downloads), origin_cols, read, _CONTENT_COLUMNS, members_schema
    )


def _with_path(downloads: DataFrame) -> DataFrame:
    if "file_path" in downloads.columns:
        return downloads
    return downloads.withColumn("file_path", lit(None).cast("string"))


def _write_members(
    folder: str, download_id: object, data: bytes | None, path: str | None
) -> Iterator[tuple]:
    open_download = partial(open_content, data, path)
    status, members = _inspect_download(open_download, with_digests=True)
    if not members:
        yield "", status, None, None, None
    subfolder = _folder_name(str(download_id), open_download)
    for member, member_path in zip(
        members, sanitize_paths([m.name or "download" for m in members])
    ):
        with member.open() as content:
            write_file(folder, f"{subfolder}/{member_path}", content)
        yield member.name, status, member.size, member.sha256, f"{subfolder}/{member_path}"


def _folder_name(download_id: str, open_download: Callable[[], BinaryIO]) -> str:
    with open_download() as content:
        digest = hashlib.file_digest(content, "sha256")
    digest.update(download_id.encode())
    slug = re.sub(r"[^A-Za-z0-9]+", "-", download_id.rpartition("/")[2])[:100]
    return f"{slug}-{digest.hexdigest()[:16]}"


def _read_csv_members(
    chunk_bytes: int, data: bytes | None, path: str | None
) -> Iterator[tuple]:
    status, members = _inspect_download(
        partial(open_content, data, path), with_digests=False
    )
    csv_members = [
        m for m in members if status == "plain" or m.name.lower().endswith(".csv")
    ]
    if not csv_members:
        yield "", status, None, None, None
    for member in csv_members:
        if member.size > chunk_bytes:
            for chunk in iter_csv_chunks(member.open, chunk_bytes):
                yield member.name, status, *chunk
        else:
            with member.open() as content:
                yield member.name, status, None, None, content.read()


def _inspect_download(
    open_download: Callable[[], BinaryIO], with_digests: bool
) -> tuple[str, list[_ArchiveMember]]:
    """Return a download's status and members, reading each member once to verify its integrity."""

    def scan_member(name: str, open_member: Callable[[], BinaryIO]) -> _ArchiveMember:
        size, digest = 0, hashlib.sha256()
        with open_member() as content:
            while chunk := content.read(READ_CHUNK_BYTES):
                size += len(chunk)
                if with_digests:
                    digest.update(chunk)
        return _ArchiveMember(
            name, size, digest.hexdigest() if with_digests else None, open_member
        )

    download = open_download()
    if download.read(2) != b"PK":
        return "plain", [scan_member("", open_download)]
    try:
        archive = zipfile.ZipFile(download)
        # Check the offsets, since a truncated archive can be misread as an archive nested inside it.
        offsets = [
            archive.start_dir,
            *(entry.header_offset for entry in archive.infolist()),
        ]
        if min(offsets) > SIGNATURE_BYTES:
            return "damaged", []
        last_by_name = {
            entry.filename: entry for entry in archive.infolist() if not entry.is_dir()
        }
        members = [
            scan_member(name, partial(archive.open, e))
            for name, e in last_by_name.items()
        ]
    except _ARCHIVE_READ_ERRORS:
        return "damaged", []
    return "extracted" if members else "empty", members
