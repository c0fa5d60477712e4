"""Input schemas, declared explicitly to avoid an extra pass for schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarmac.airports import AIRPORTS


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


# A position (partition, offset) identifies a message. The update with the highest position wins.
POSITION_SCHEMA = schema(msg_partition=IntegerType(), msg_offset=LongType())
POSITION_COLUMNS = tuple(POSITION_SCHEMA.names)

MESSAGES_SCHEMA = schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    topic=StringType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

FILES_SCHEMA = schema(
    file_id=LongType(),
    file_name=StringType(),
    fetched_at=TimestampType(),
    file_bytes=BinaryType(),
)

ARCHIVES_SCHEMA = schema(
    archive_id=LongType(),
    file_name=StringType(),
    fetched_at=TimestampType(),
    file_bytes=BinaryType(),
)

RECORDS_SCHEMA = schema(
    record_id=LongType(), **dict.fromkeys(AIRPORTS.raw_columns, StringType())
)

CORRECTIONS_SCHEMA = schema(
    correction_id=LongType(),
    submitted_at=TimestampType(),
    record_json=StringType(),
)

TIMINGS_SCHEMA = schema(
    sample_id=LongType(),
    consumer_id=LongType(),
    batch_id=LongType(),
    metric=StringType(),
    observed_at=TimestampType(),
    record_count=LongType(),
    duration_seconds=DoubleType(),
)
