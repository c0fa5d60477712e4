"""Read the feed's Parquet tables from a data folder, where each is stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac import schemas
from tarmac.airports import AIRPORTS
from tarmac.operators.skew import repartition_small_input
from tarmac.sources.streams import stream_parquet


@dataclass(frozen=True)
class Tables:
    """Readers for the tables in one folder."""

    spark: SparkSession
    folder: str

    def messages(self) -> DataFrame:
        return self._read("airport_messages", schemas.MESSAGES_SCHEMA)

    def messages_to_parse(self) -> DataFrame:
        """Return the messages, including duplicates, partitioned to use all cores."""
        return repartition_small_input(self.messages())

    def files(self) -> DataFrame:
        return self._read("airport_files", schemas.FILES_SCHEMA)

    def archives(self) -> DataFrame:
        return self._read("airport_archives", schemas.ARCHIVES_SCHEMA)

    def records(self) -> DataFrame:
        return self._read("airport_records", schemas.RECORDS_SCHEMA)

    def lookup(self) -> DataFrame:
        return self._read("airport_lookup", AIRPORTS.schema)

    def corrections(self) -> DataFrame:
        return self._read("airport_corrections", schemas.CORRECTIONS_SCHEMA)

    def timings(self) -> DataFrame:
        return self._read("batch_timings", schemas.TIMINGS_SCHEMA)

    def message_stream(self) -> DataFrame:
        return self._stream("airport_messages", schemas.MESSAGES_SCHEMA)

    def timing_stream(self) -> DataFrame:
        return self._stream("batch_timings", schemas.TIMINGS_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        # A file stream requires a directory or a glob, and the table may be a single file.
        return stream_parquet(self.spark, self.path(f"{{{name}}}"), schema)
