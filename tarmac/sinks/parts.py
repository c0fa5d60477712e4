"""Atomic Parquet writes that never overwrite existing data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.operators.merge import quoted
from tarmac.session import resolve

# Suffix appended to a part's path to locate its commit marker.
SUCCESS_MARKER = "/_SUCCESS"


class Part(NamedTuple):
    """A single write attempt for a part, stored at <folder>/<number>/<label>-<random>."""

    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> Part:
        *_, number, attempt = path.split("/")
        return cls(int(number), attempt.rpartition("-")[0], path)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same part."""


class PartFolder:
    """A folder of numbered Parquet parts, each visible only once committed.

    Each attempt writes to a new subfolder and adds a commit marker when Spark finishes, so readers
    never see partial output, even on object stores. Read the latest part for snapshot semantics,
    or all parts for an append-only log. Streams use the micro-batch ID as the part number, which
    makes replays idempotent. Only one writer per folder is supported at a time.

    Args:
        marker_suffix: Path suffix of a part's commit marker, a file containing the part number.
    """

    def __init__(
        self, spark: SparkSession, path: str, marker_suffix: str = SUCCESS_MARKER
    ) -> None:
        self.spark = spark
        self._marker = marker_suffix
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files, self.path = resolve(spark, str(path))
        self._written: list[Part] = []
        self._written_schema: StructType | None = None

    def parts(self) -> list[Part]:
        """Return the committed parts, oldest first."""
        return sorted(self._complete_in(f"{self.path}/*"))

    def newest_first(self) -> Iterator[Part]:
        """Lazily yield the committed parts, newest first."""
        for folder in self._find_backwards(f"{self.path}/*"):
            yield from self._complete_in(folder)

    def newest(self) -> Part | None:
        return next(self.newest_first(), None)

    def part(self, number: int) -> Part | None:
        """Return part `number`, or None if it hasn't been committed."""
        return next(self._complete_in(self._folder(number)), None)

    def next_number(self) -> int:
        latest_part = self.newest()
        return latest_part.number + 1 if latest_part else 0

    def append(self, df: DataFrame, label: str = "part") -> Part:
        """Write `df` as the next part."""
        return self.write(df, self.next_number(), label)

    def write_once(self, df: DataFrame, number: int) -> Part:
        """Write `df` as part `number`, unless that part is already committed."""
        return self.part(number) or self.write(df, number)

    def write(self, df: DataFrame, number: int, label: str = "part") -> Part:
        """Write `df` as part `number`, which must not already be committed."""
        part = Part.at(f"{self._folder(number)}/{label}-{uuid.uuid4().hex[:12]}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(part.path)
        if set(self._complete_in(self._folder(number))) - {part}:
            raise ConcurrentWriteError(
                f"part {number} of {self.path} was written by someone else"
            )
        self._mark(part)
        self._written.append(part)
        self._written_schema = df.schema
        return part

    def read(
        self, parts: Iterable[Part] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts (all by default). Reading zero parts requires a known schema."""
        paths = [part.path for part in (self.parts() if parts is None else parts)]
        schema = schema or self._written_schema
        if schema is None and not paths:
            raise FileNotFoundError(f"{self.path} has no complete part")
        if paths:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        null_exprs = (
            f"cast(NULL AS {col.dataType.simpleString()}) AS `{col.name}`"
            for col in schema
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def read_newest(self) -> DataFrame:
        return self.read(filter(None, [self.newest()]))

    def sql_source(self, parts: Iterable[Part]) -> str:
        """Return a table reference to the given parts for use in a Spark SQL FROM clause."""
        relative_paths = ",".join(
            part.path.removeprefix(f"{self.path}/") for part in parts
        )
        return quoted(f"{self.path}/{{{relative_paths}}}", prefix="parquet.")

    def marked_at(self, part: Part) -> float:
        """Return the modification time of the part's commit marker, in epoch seconds."""
        marker_status = self._files.getFileStatus(
            self._hadoop_path(part.path + self._marker)
        )
        return marker_status.getModificationTime() / 1000

    def discard_written(self, keep: int, label: str = "part") -> None:
        """Delete all parts this instance wrote before its last `keep` parts with `label`."""
        retained_parts = [part for part in self._written if part.label == label][-keep:]
        while len(retained_parts) == keep and self._written[0] != retained_parts[0]:
            part = self._written.pop(0)
            self._files.delete(self._hadoop_path(part.path + self._marker), False)
            self._files.delete(attempt_path := self._hadoop_path(part.path), True)
            if not len(self._files.listStatus(attempt_path.getParent())):
                self._files.delete(attempt_path.getParent(), False)

    def _mark(self, part: Part) -> None:
        temp_path = self._hadoop_path(f"{part.path}/.marker")
        with closing(self._files.create(temp_path)) as output:
            output.write(b"%d" % part.number)
        if not self._files.rename(
            temp_path, self._hadoop_path(part.path + self._marker)
        ):
            raise OSError(f"{part.path} couldn't be marked as complete")

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:010d}"

    def _complete_in(self, folder: str) -> Iterator[Part]:
        markers = self._find_backwards(f"{folder}/*{self._marker}")
        return (Part.at(marker.removesuffix(self._marker)) for marker in markers)

    def _find_backwards(self, pattern: str) -> Iterator[str]:
        matches = self._files.globStatus(self._hadoop_path(pattern)) or ()
        return (match.getPath().toString() for match in reversed(matches))
