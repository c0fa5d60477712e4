"""Storage-agnostic interface for tables with one row per key."""

from typing import Protocol

from pyspark.sql import DataFrame


class KeyedTable(Protocol):
    """A table with a unique key. Every write is atomic and expects one input row per key."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def read_with_order(self) -> DataFrame:
        """Return the current rows with their last applied positions (null if no stream set one)."""

    def count_by(self, column: str, name: str) -> DataFrame:
        """Count rows per exact value of `column`, including null, aliasing the count as `name`."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may include source position columns."""

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys."""

    def upsert_newer(self, df: DataFrame) -> None:
        """Upsert each row unless an equal or higher position was already applied for its key."""
