"""File stream sources with bounded micro-batch sizes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Maximum input size per micro-batch, unless a single file is larger.
MICRO_BATCH_BYTES = 64 * 2**30


class NotificationStream(NamedTuple):
    """A stream of notifications, each referencing rows that must be processed together."""

    announcements: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


Stream = DataFrame | NotificationStream


def file_stream_reader(spark: SparkSession, **options: str) -> DataStreamReader:
    """Create a stream reader that processes the oldest files first and never skips files by age."""
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit).options(
        **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    return file_stream_reader(spark, **options).schema(schema).parquet(path)
