"""Write raw files from the executors, which Spark's built-in writers don't support."""

from __future__ import annotations

import hashlib
import io
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tarmac.schemas import schema
from tarmac.session import resolve
from tarmac.tasks import flat_map, resolve_filesystem

RENAMED_FOLDER = "_renamed"
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 768


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's `file_bytes` to `folder`/`file_name` and return the number of files."""
    _, folder = resolve(files_df.sparkSession, folder)

    def write_row(name: str, data: bytes) -> Iterator[tuple]:
        (path,) = sanitize_paths([name])
        write_file(folder, path, io.BytesIO(data))
        yield (path,)

    paths_df = flat_map(
        files_df, [], write_row, ["file_name", "file_bytes"], schema(path=StringType())
    )
    return paths_df.count()


def write_file(folder: str, path: str, content: BinaryIO) -> None:
    """Atomically write `content` to `folder`/`path`, unless the file already exists."""
    fs, target_path = resolve_filesystem(f"{folder}/{path}")
    if fs.get_file_info(target_path).is_file:
        return
    parent = target_path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as output:
        shutil.copyfileobj(content, output)
    fs.move(temp_path, target_path)


def sanitize_paths(names: Sequence[str]) -> list[str]:
    """Map untrusted file names to non-conflicting relative paths, preventing path traversal.

    Safe names are unchanged. A name is replaced by its hash if it is unsafe (e.g. absolute, too
    long or with a `..` segment) or is also a parent folder of another name.
    """
    parent_folders = {
        name[: slash.start()] for name in names for slash in re.finditer("/", name)
    }
    return [
        (
            name
            if _is_safe_path(name) and name not in parent_folders
            else f"{RENAMED_FOLDER}/{hashlib.sha256(name.encode()).hexdigest()}"
        )
        for name in names
    ]


def _is_safe_path(name: str) -> bool:
    segments = name.split("/")
    return (
        segments[0] != RENAMED_FOLDER
        and len(name.encode()) <= MAX_PATH_BYTES
        and not re.search(r"[\x00-\x1f\\:]", name)
        and all(
            segment.strip(".") and len(segment.encode()) <= MAX_NAME_BYTES
            for segment in segments
        )
    )
