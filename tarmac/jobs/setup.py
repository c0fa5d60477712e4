"""Create the database and the lookup table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tarmac.airports import AIRPORTS
from tarmac.session import resolve
from tarmac.sinks.jdbc_table import JdbcTable, create_database_if_absent
from tarmac.sinks.keyed_table import KeyedTable
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.spec import RecordSpec

DEFAULT_DATABASE = "airports"
DEFAULT_TABLE = "airport_lookup"


@dataclass(frozen=True)
class SparkDatabase:
    """A database in Spark's catalog, whose tables are views over Parquet folders.

    Attributes:
        location: The path used if the database has to be created. Defaults to a folder in
            Spark's warehouse directory.
    """

    name: str = DEFAULT_DATABASE
    location: str | None = None

    def create_if_absent(self, spark: SparkSession) -> None:
        ddl = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
        spark.sql(ddl, [self.name, self._folder(spark)])

    def table(
        self, spark: SparkSession, name: str, spec: RecordSpec = AIRPORTS
    ) -> ParquetTable:
        """Return a handle to the table without creating it. Reads fail if it doesn't exist."""
        table_path = f"{self._folder(spark)}/{name.lower()}"
        return ParquetTable(
            spark, table_path, spec.schema, spec.key, name=f"{self.name}.{name}"
        )

    def _folder(self, spark: SparkSession) -> str:
        if spark.catalog.databaseExists(self.name):
            return unquote(spark.catalog.getDatabase(self.name).locationUri)
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.name.lower()}.db"
        )
        return resolve(spark, self.location or default_location)[1]


@dataclass(frozen=True)
class SqlDatabase:
    """An SQL database accessed through a JDBC URL.

    Attributes:
        properties: Connection properties, such as `user` and `password`.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create a PostgreSQL database if needed. Others must exist or be created by URL option."""
        if url_match := re.fullmatch(
            r"(jdbc:postgresql://[^/]*/)(\w+)(\?.*|)", self.url
        ):
            server, name, options = url_match.groups()
            create_database_if_absent(
                spark, f"{server}postgres{options}", name, self.properties
            )

    def table(
        self, spark: SparkSession, name: str, spec: RecordSpec = AIRPORTS
    ) -> JdbcTable:
        """Return a handle to the table without creating it. Reads fail if it doesn't exist."""
        return JdbcTable(spark, self.url, name, spec, self.properties)


Database = SparkDatabase | SqlDatabase


def set_up_table(
    spark: SparkSession,
    database: Database,
    name: str = DEFAULT_TABLE,
    spec: RecordSpec = AIRPORTS,
) -> KeyedTable:
    """Create the database and the keyed table if they don't exist, and return the table.

    This is idempotent and safe to run at the start of every job. Existing rows are discovered and
    preserved, even if the table isn't registered in the session's catalog.
    """
    database.create_if_absent(spark)
    return database.table(spark, name, spec).create_if_absent()
