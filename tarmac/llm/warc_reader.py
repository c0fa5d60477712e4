"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

One task per package reads only its ZIP directories and indexes to compute byte ranges. The ranges
are distributed across all tasks, so a package of any size is read in parallel. Records are never
shuffled, and the package list is never collected into the application process.
"""

import json
import posixpath
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, floor, struct, when
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from tarmac.llm import zip_ranges
from tarmac.llm.spans import merge_spans
from tarmac.llm.zip_ranges import CorruptArchiveError, Member
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.schemas import schema, unique_column_name
from tarmac.session import materialize_as_parquet, get_shuffle_partitions
from tarmac.tasks import flat_map, resolve_filesystem

# Indexed records that start in the same byte range of this size are read together.
RANGE_BYTES = 2**22
MAX_LINE_BYTES = 2**24

ARCHIVE_NAME = re.compile(r"\.warc(\.gz)?$", re.IGNORECASE)
INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$", re.IGNORECASE)

# Maps output columns to WARC header fields.
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
}
RECORDS_SCHEMA = schema(
    **dict.fromkeys(HEADER_FIELDS, StringType()),
    payload=BinaryType(),
    error=StringType(),
)
_LOCATIONS_SCHEMA = schema(
    member=StringType(),
    method=IntegerType(),
    start=LongType(),
    end=LongType(),
    error=StringType(),
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.wacz` and `.zip` file paths under a folder, as column `package`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("package"))


def read_records(packages: DataFrame) -> DataFrame:
    """Read each distinct package's records as `package`, `member` and the `RECORDS_SCHEMA` columns.

    For a member with a CDXJ index, only the indexed records are read. A member that is unindexed
    or ZIP-compressed is streamed in full by a single task. `payload` is the raw body for an HTTP
    message, and the whole content block for any other record.

    Corrupt data aborts only the affected package or range and produces one row with `error` set.
    Missing header fields are null. Null paths, empty packages and empty input produce no rows.
    """
    paths = repartition_small_input(packages.select("package").dropna().distinct())
    locations = flat_map(
        paths, ["package"], _locate_records, ["package"], _LOCATIONS_SCHEMA
    )
    group_columns = ["package", "member", "method", "error", "range"]
    ranges = (
        locations.withColumn("range", floor(col("start") / RANGE_BYTES))
        # These rows are small but expensive to process, so stop AQE from coalescing partitions.
        .repartition(get_shuffle_partitions(packages.sparkSession), *group_columns)
        .groupBy(*group_columns)
        .agg(collect_set(array("start", "end")).alias("spans"))
    )
    input_columns = ["package", "member", "method", "spans", "error"]
    return flat_map(
        ranges, ["package", "member"], _read_spans, input_columns, RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the response that each revisit refers to.

    `original` is null for other record types and when the response is not in `records`. The input
    is materialized once, so drop the payloads first if they aren't needed.
    """
    materialized = materialize_as_parquet(records.drop("original"))
    join_key = unique_column_name("_original_id", materialized)
    responses = (
        materialized.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias(join_key))
        .agg(F.max(struct(*columns)).alias("original"))
    )
    is_revisit = col("record_type") == "revisit"
    keyed = materialized.withColumn(join_key, when(is_revisit, col("refers_to")))
    return salted_join(
        keyed, responses, join_key, spread_by="record_id", how="left"
    ).drop(join_key)


def _locate_records(package: str) -> Iterator[tuple]:
    """Yield a `_LOCATIONS_SCHEMA` row for each indexed record and each unindexed member."""
    filesystem, path = resolve_filesystem(package)
    try:
        with filesystem.open_input_file(path) as file:
            members = list(zip_ranges.iter_members(file))
            archives = [
                member for member in members if ARCHIVE_NAME.search(member.name)
            ]
            # Indexes refer to members by base name, so they are usable only if that name is unique.
            members_by_name = {}
            for name, group in groupby(sorted(archives, key=_base_name), _base_name):
                member, *duplicates = group
                if not duplicates and member.method == zip_ranges.STORED:
                    members_by_name[name] = member
            unindexed = dict.fromkeys(archives)
            for index in (
                member for member in members if INDEX_NAME.search(member.name)
            ):
                for name, offset, length in _parse_index_entries(
                    _open_member(file, index)
                ):
                    if member := members_by_name.get(name):
                        unindexed.pop(member, None)
                        start = member.offset + offset
                        if not 0 <= offset < offset + length <= member.stored_bytes:
                            raise CorruptArchiveError(
                                f"{index.name} points outside {member.name}"
                            )
                        yield member.name, member.method, start, start + length, None
            for name, method, offset, length in unindexed:
                yield name, method, offset, offset + length, None
    except CorruptArchiveError as exc:
        yield None, None, None, None, str(exc)


def _base_name(member: Member) -> str:
    return posixpath.basename(member.name)


def _parse_index_entries(lines: BinaryIO) -> Iterator[tuple[str, int, int]]:
    """Yield (file name, offset, length) for each CDXJ line, skipping lines in other formats."""
    for line in lines:
        if (start := line.find(b" {")) >= 0 and not line.startswith((b"!", b"@")):
            try:
                entry = json.loads(line[start:])
                name = posixpath.basename(entry["filename"])
                yield name, int(entry["offset"]), int(entry["length"])
            except (ValueError, KeyError, TypeError) as exc:
                raise CorruptArchiveError(
                    f"an index line can't be read: {exc!r}"
                ) from exc


def _read_spans(
    package: str, member: str, method: int, spans: list[list[int]], error: str | None
) -> Iterator[tuple]:
    null_fields = [None] * (len(RECORDS_SCHEMA) - 1)
    if error:
        yield *null_fields, error
        return
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        for start, end in merge_spans(map(tuple, spans)):
            try:
                yield from _parse_records(
                    _open_member(file, Member(member, method, start, end - start))
                )
            except CorruptArchiveError as exc:
                yield *null_fields, f"bytes {start} to {end}: {exc}"


def _open_member(file: pa.NativeFile, member: Member) -> BinaryIO:
    chunks = zip_ranges.read_range(file, member.offset, member.stored_bytes)
    if member.method == zip_ranges.DEFLATED:
        chunks = zip_ranges.inflate(chunks, zip_ranges.RAW_DEFLATE)
    elif member.method != zip_ranges.STORED:
        raise CorruptArchiveError(
            f"{member.name} is compressed by the unsupported method {member.method}"
        )
    if member.name.lower().endswith(".gz"):
        chunks = zip_ranges.inflate(chunks, zip_ranges.GZIP)
    return zip_ranges.as_stream(chunks)


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    read_line: Callable[[], bytes] = partial(stream.readline, MAX_LINE_BYTES)
    for line in iter(read_line, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("expected a WARC record")
        header = {}
        while line := read_line().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            header[name.lower()] = value.strip()
        length = header.get("content-length", "")
        if not re.fullmatch("0*1?[0-9]{1,9}", length):
            raise CorruptArchiveError("a record has no length, or one of over 2 GB")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise CorruptArchiveError("a record is cut short")
        if header.get("content-type", "").startswith("application/http"):
            blank_line = re.search(rb"\n\r?\n", block)
            block = block[blank_line.end() :] if blank_line else b""
        yield *map(header.get, HEADER_FIELDS.values()), block, None
