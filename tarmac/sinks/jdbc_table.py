"""A keyed table backed by a JDBC database.

Executors write each batch to a staging table in parallel. A single transaction of set-based
statements then merges it into the target table, so no rows pass through the driver. The
statements are standard SQL and require MERGE support (version 15 or later for PostgreSQL).
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, reflect, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tarmac.functions.numbers import is_finite
from tarmac.schemas import POSITION_COLUMNS, POSITION_SCHEMA
from tarmac.session import is_local_mode
from tarmac.spec import RecordSpec

_SQL_TYPES = {
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    FloatType(): "REAL",
    DoubleType(): "DOUBLE PRECISION",
}
_CHUNK_COLUMN = "_lot"


class JdbcTable:
    """A database table whose columns and primary key are defined by a `RecordSpec`.

    A companion table, `<name>_positions`, tracks the last applied position for each key. NaN and
    infinite values are stored as null because not every database supports them. Strings are never
    truncated: a field without a width uses the database's unbounded text type, and a value that
    exceeds its column width fails the write.

    Args:
        name: The table name, optionally schema-qualified.
        properties: JDBC connection properties, such as `user` and `password`.
        max_connections: Maximum number of concurrent connections per read or write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        spec: RecordSpec,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.name = _validate_identifier(name)
        self.spec = spec
        self.properties = dict(properties or {})
        self.connections = max_connections
        self._positions = f"{name}_positions"
        self._key = _quote_identifiers([spec.key])
        self._schema = StructType([*spec.schema, *POSITION_SCHEMA])
        # Widths are in code points, but some databases count UTF-16 units (up to two each).
        self._widths = {
            field.name: 2 * field.width for field in spec.fields if field.width
        }

    def create_if_absent(self) -> JdbcTable:
        """Create the table and its positions table if missing. Existing rows are preserved."""
        tables = {
            self.name: self.spec.columns,
            self._positions: [self.spec.key, *POSITION_COLUMNS],
        }
        for table, columns in tables.items():
            if not self._exists(table):
                columns_ddl = self._declared(columns)
                self._commit(
                    f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({self._key}))"
                )
        return self

    def read(self) -> DataFrame:
        """Read the current rows, in parallel by key range if the key is an integer."""
        return self._fetch(self.name, self.spec.columns)

    def read_with_order(self) -> DataFrame:
        positions_df = self._fetch(self._positions, [self.spec.key, *POSITION_COLUMNS])
        return (
            self.read()
            .join(positions_df, self.spec.key, "left")
            .select(*self._schema.names)
        )

    def count_by(self, column: str, name: str) -> DataFrame:
        """Count rows per value of `column` in a single query pushed down to the database."""
        quoted_column = _quote_identifiers([column])
        data_type = self._schema[column].dataType
        # Some databases ignore trailing spaces when comparing strings, so also group by length.
        group_by = (
            f"{quoted_column}, LENGTH({quoted_column})"
            if data_type == StringType()
            else quoted_column
        )
        query = f"(SELECT {quoted_column}, COUNT(*) AS n FROM {self.name} GROUP BY {group_by}) counts"
        counts_df = self._reader().load(dbtable=query).toDF(column, name)
        return counts_df.select(
            counts_df[column].cast(data_type), counts_df[name].cast("long")
        )

    def replace(self, df: DataFrame) -> None:
        delete_statements = [
            f"DELETE FROM {self.name}",
            f"DELETE FROM {self._positions}",
        ]
        self._write(
            df,
            with_positions=set(POSITION_COLUMNS) <= set(df.columns),
            first=delete_statements,
        )

    def upsert(self, df: DataFrame) -> None:
        self._write(df, with_positions=False)

    def upsert_newer(self, df: DataFrame) -> None:
        self._write(df, with_positions=True)

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.properties}
        return self.spark.read.format("jdbc").options(**options)

    def _fetch(self, table: str, columns: Sequence[str]) -> DataFrame:
        reader = self._reader()
        if self.spec.key_field.kind.is_integer:
            bounds_query = f"(SELECT MIN({self._key}) AS lo, MAX({self._key}) AS hi FROM {table}) e"
            min_key, max_key = reader.load(dbtable=bounds_query).first()
            if min_key is not None:
                partition_options = {
                    "lowerBound": min_key,
                    "upperBound": max_key,
                    "numPartitions": self.connections,
                }
                reader = reader.options(
                    partitionColumn=self.spec.key, **partition_options
                )
        df = reader.load(dbtable=table)
        return df.select(
            *(df[name].cast(self._schema[name].dataType) for name in columns)
        )

    def _write(
        self, df: DataFrame, with_positions: bool, first: Sequence[str] = ()
    ) -> None:
        columns = [*self.spec.columns, *(POSITION_COLUMNS if with_positions else ())]
        with self._staged(df.select(*columns)) as staging_table:
            statements = list(first)
            # Deduplicate: a task retried after executor loss stages its rows twice.
            duplicates_query = f"SELECT {self._key} FROM {staging_table} GROUP BY {self._key} HAVING COUNT(*) > 1"
            if self._finds_rows(duplicates_query):
                statements += [
                    f"CREATE INDEX {staging_table.rpartition('.')[2]}_key ON {staging_table} ({self._key})",
                    f"DELETE FROM {staging_table} s WHERE EXISTS (SELECT 1 FROM {staging_table} o"
                    f' WHERE o.{self._key} = s.{self._key} AND o."{_CHUNK_COLUMN}" > s."{_CHUNK_COLUMN}")',
                ]
            if with_positions:
                statements.append(
                    f"DELETE FROM {staging_table} s WHERE {self._already_reached()}"
                )
                statements.append(
                    self._merge(
                        staging_table,
                        self._positions,
                        [self.spec.key, *POSITION_COLUMNS],
                    )
                )
            self._commit(
                *statements, self._merge(staging_table, self.name, self.spec.columns)
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Stage `df` in a temporary table with a random tiebreaker column and yield its name."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        # Spark's built-in random functions would return the same values on a task retry.
        tiebreaker = (
            reflect(lit("java.lang.Math"), lit("random"))
            .cast("double")
            .alias(_CHUNK_COLUMN)
        )
        staging_df = df.select(*map(_to_jdbc_value, df.schema), tiebreaker)
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        try:
            staging_df.write.jdbc(self.url, staging_table, properties=options)
            yield staging_table
        finally:
            if self._exists(staging_table):
                self._commit(f"DROP TABLE {staging_table}")

    def _already_reached(self) -> str:
        partition, offset = (_quote_identifiers([name]) for name in POSITION_COLUMNS)
        return (
            f"EXISTS (SELECT 1 FROM {self._positions} p WHERE p.{self._key} = s.{self._key}"
            f" AND (p.{partition} > s.{partition}"
            f" OR p.{partition} = s.{partition} AND p.{offset} >= s.{offset}))"
        )

    def _merge(self, source: str, target: str, columns: Sequence[str]) -> str:
        values = {name: f's."{name}"' for name in columns}
        for name in values.keys() & self._widths.keys():
            # CAST truncates silently. Keep one extra character so oversized values are rejected.
            values[name] = f"CAST({values[name]} AS VARCHAR({self._widths[name] + 1}))"
        assignments = (
            f'"{name}" = {value}'
            for name, value in values.items()
            if name != self.spec.key
        )
        return (
            f"MERGE INTO {target} t USING {source} s ON t.{self._key} = s.{self._key}"
            f" WHEN MATCHED THEN UPDATE SET {', '.join(assignments)} WHEN NOT MATCHED"
            f" THEN INSERT ({_quote_identifiers(columns)}) VALUES ({', '.join(values.values())})"
        )

    def _declared(self, columns: Sequence[str]) -> str:
        def get_sql_type(name: str) -> str:
            if self._schema[name].dataType != StringType():
                return _SQL_TYPES[self._schema[name].dataType]
            width = self._widths.get(name)
            return f"VARCHAR({width})" if width else self._unbounded_text

        return ", ".join(f'"{name}" {get_sql_type(name)}' for name in columns)

    @cached_property
    def _unbounded_text(self) -> str:
        sql = self.spark._jvm.org.apache.spark.sql
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        jdbc_package = sql.execution.datasources.jdbc
        jdbc_type = jdbc_package.JdbcUtils.getJdbcType(
            sql.types.DataTypes.StringType, dialect
        )
        return jdbc_type.databaseTypeDefinition()

    def _exists(self, table: str) -> bool:
        try:
            self._finds_rows(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _finds_rows(self, query: str) -> bool:
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            return connection.createStatement().executeQuery(query).next()

    def _commit(self, *statements: str) -> None:
        with _transaction(self.spark, self.url, self.properties) as execute:
            for statement in statements:
                execute(statement)


def create_database_if_absent(
    spark: SparkSession,
    server_url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a database if missing. `server_url` points to another database on the same server."""
    with closing(_connect(spark, server_url, properties or {})) as connection:
        databases = connection.getMetaData().getCatalogs()
        while databases.next():
            if databases.getString(1) == name:
                return
        connection.createStatement().execute(
            f'CREATE DATABASE "{_validate_identifier(name)}"'
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database, yield its URL and drop it on exit.

    It opens no port and is visible only to the driver, so it requires local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors can't reach an embedded database; give the URL of a server"
        )
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:tarmac_{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()

    def drop_database() -> None:
        # Derby blocks for half a second, then signals a successful drop with an exception.
        with suppress(Py4JError):
            _connect(spark, url, {"drop": "true"})

    try:
        yield url
    finally:
        threading.Thread(target=drop_database).start()


@contextmanager
def _transaction(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[Callable[[str], object]]:
    """Yield a function that runs SQL in one transaction. Commit on success, roll back on error."""
    with closing(_connect(spark, url, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            with closing(connection.createStatement()) as statement:
                yield statement.execute
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    """Connect via Spark's JDBC connection factory, which also finds JARs from `--packages`."""
    jvm = spark._jvm
    settings = jvm.PythonUtils.toScalaMap(
        {**properties, "url": url, "dbtable": "unused"}
    )
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(settings)
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return dialect.createConnectionFactory(options).apply(-1)


def _to_jdbc_value(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = when(is_finite(value), value)
    return value.alias(field.name)


def _quote_identifiers(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in names)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name, re.ASCII):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
