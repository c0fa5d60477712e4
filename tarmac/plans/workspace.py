"""Output tables and directories for a single run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from tarmac.airports import AIRPORTS
from tarmac.jobs.setup import SparkDatabase, SqlDatabase, set_up_table
from tarmac.session import new_folder_path
from tarmac.sinks.accounts import Accounts
from tarmac.sinks.jdbc_table import embedded_database
from tarmac.sinks.keyed_table import KeyedTable
from tarmac.sinks.messages import MessageFolder
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.sinks.parts import PartFolder
from tarmac.sources.tables import Tables
from tarmac.spec import RecordSpec

JDBC_URL_SETTING = "spark.tarmac.jdbc.url"


class Workspace:
    """A new directory under the shared root, with a unique name for its database or table."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.name = f"tarmac_{uuid.uuid4().hex[:16]}"
        self._root = new_folder_path(spark, purpose)
        self.database = SparkDatabase(self.name, self.path("database"))

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def output(self, name: str) -> PartFolder:
        return PartFolder(self.spark, self.path(name))

    def topic(self, max_message_bytes: int | None = None) -> MessageFolder:
        return MessageFolder(
            self.spark, self.path("topic"), max_message_bytes=max_message_bytes
        )

    def accounts(self) -> Accounts:
        return Accounts(self.spark, self.path("accounts"))

    def empty_table(self, spec: RecordSpec = AIRPORTS) -> ParquetTable:
        return ParquetTable(self.spark, self.path("table"), spec.schema, spec.key)

    def lookup_table(self, tables: Tables) -> ParquetTable:
        """Return a table seeded from the data directory's lookup table, which is not modified."""
        seed_path = tables.path("airport_lookup")
        return ParquetTable(
            self.spark,
            self.path("table"),
            AIRPORTS.schema,
            AIRPORTS.key,
            starts_as=seed_path,
        )

    @contextmanager
    def sql_table(self) -> Iterator[KeyedTable]:
        """Yield a new table in the SQL database configured by `spark.tarmac.jdbc.url`.

        If that is unset, a local session uses an embedded database for the duration of the block.
        """
        configured_url = self.spark.conf.get(JDBC_URL_SETTING, None)
        with (
            nullcontext(configured_url)
            if configured_url
            else embedded_database(self.spark)
        ) as url:
            yield set_up_table(self.spark, SqlDatabase(url), self.name)
