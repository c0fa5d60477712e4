"""A keyed table backed by plain Parquet folders, with an optional catalog view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tarmac.operators import merge
from tarmac.operators.counting import count_by
from tarmac.schemas import POSITION_SCHEMA
from tarmac.sinks.parts import Part, PartFolder

WHOLE, UPDATES = "whole", "updates"
FOLDER_PROPERTY = "tarmac.folder"
# Number of superseded snapshots (and their updates) to retain for in-flight readers.
KEPT_GENERATIONS = 3


class ParquetTable:
    """A merge-on-read table: the latest full snapshot in `folder` plus subsequent updates.

    A batch load writes a full snapshot. A micro-batch only appends its updates, so its cost
    scales with batch size rather than table size. The files store the `order` columns alongside
    the declared ones, which prevents late or replayed updates from overwriting newer ones.

    Args:
        schema: The declared columns.
        key: The primary key column or columns.
        order: The ordering columns that `upsert_newer` compares.
        name: The name of a view in Spark's catalog that always shows the current rows.
        starts_as: A read-only Parquet path that supplies the initial rows until the first
            snapshot is written.
        compact_every: Number of micro-batches after which `compact` runs automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str | Sequence[str],
        *,
        order: StructType = POSITION_SCHEMA,
        name: str | None = None,
        starts_as: str | None = None,
        compact_every: int = 30,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = [key] if isinstance(key, str) else list(key)
        self.order = order.names
        self.name = name
        self.starts_as = starts_as
        self.compact_every = compact_every
        self._file_schema = StructType([*schema, *order])
        self._parts = PartFolder(spark, folder)

    def create_if_absent(self) -> ParquetTable:
        """Ensure the table exists in storage and in the catalog. Existing rows are preserved."""
        if self.name and self.spark.catalog.tableExists(self.name):
            properties = self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(?)", [self.name]
            ).collect()
            if dict(properties).get(FOLDER_PROPERTY) != self._folder_mark():
                raise ValueError(
                    f"{self.name} exists and isn't stored under {self.folder}"
                )
        if self._current_parts()[0] is None:
            self.replace(self._rows())
        else:
            self._define_view()
        return self

    def read(self) -> DataFrame:
        return self.read_with_order().select(*self.schema.names)

    def read_with_order(self) -> DataFrame:
        if self.name and self._parts.newest() is None:
            raise FileNotFoundError(f"{self.name} hasn't been set up in {self.folder}")
        return self._rows()

    def count_by(self, column: str, name: str) -> DataFrame:
        return count_by(self.read(), column, name=name)

    def replace(self, df: DataFrame) -> None:
        missing_order_columns = {
            name: lit(None) for name in self.order if name not in df.columns
        }
        self._parts.append(
            df.withColumns(missing_order_columns).to(self._file_schema), WHOLE
        )
        self._define_view()
        self._parts.discard_written(keep=KEPT_GENERATIONS + 1, label=WHOLE)

    def upsert(self, df: DataFrame) -> None:
        self.replace(
            merge.upsert(self._rows(), df.select(*self.schema.names), self.key)
        )

    def upsert_newer(self, df: DataFrame) -> None:
        self._parts.append(df.to(self._file_schema), UPDATES)
        self._define_view()
        if len(self._current_parts()[1]) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact updates into a new snapshot so readers needn't merge. The data is unchanged."""
        if self._current_parts()[1]:
            self.replace(self._rows())

    def _current_parts(self) -> tuple[Part | None, list[Part]]:
        update_parts = []
        for part in self._parts.newest_first():
            if part.label == WHOLE:
                return part, update_parts
            update_parts.append(part)
        return None, update_parts

    def _rows(self) -> DataFrame:
        snapshot, update_parts = self._current_parts()
        path = snapshot.path if snapshot else self.starts_as
        reader = self.spark.read.schema(self._file_schema)
        snapshot_df = (
            reader.parquet(path) if path else self._parts.read([], self._file_schema)
        )
        if not update_parts:
            return snapshot_df
        query = self._merge("{stored}", "{updates}", len(update_parts))
        updates_df = self._parts.read(update_parts, self._file_schema)
        return self.spark.sql(query, stored=snapshot_df, updates=updates_df)

    def _define_view(self) -> None:
        if self.name is None:
            return
        snapshot, update_parts = self._current_parts()
        source_sql = self._parts.sql_source([snapshot])
        if update_parts:
            source_sql = f"({self._merge(source_sql, self._parts.sql_source(update_parts), len(update_parts))})"
        name = ".".join(map(merge.quoted, self.name.split(".")))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} "
            f"TBLPROPERTIES ('{FOLDER_PROPERTY}' = '{self._folder_mark()}') "
            f"AS SELECT {merge.quoted(*self.schema.names)} FROM {source_sql}"
        )

    def _merge(self, stored: str, updates: str, num_batches: int) -> str:
        columns = self._file_schema.names
        if num_batches > 1:
            updates = (
                f"({merge.latest_per_key_sql(updates, columns, self.key, self.order)})"
            )
        return merge.upsert_newer_sql(stored, updates, self.key, self.order)

    def _folder_mark(self) -> str:
        return self._parts.path.encode().hex()
