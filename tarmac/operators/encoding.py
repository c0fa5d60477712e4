"""Encode CSV records as keyed JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    map_contains_key,
    pmod,
    to_json,
    when,
)

from tarmac.functions.casts import lenient_cast
from tarmac.spec import RecordSpec

# Fallback keys for files with no key column and for records too short to include it, respectively.
MISSING_COLUMN_KEY = "unknown"
NULL_VALUE_KEY = "None"


def encode_messages(
    records: DataFrame, spec: RecordSpec, num_partitions: int
) -> DataFrame:
    """Replace the `record` map column with `msg_key`, `msg_value`, `msg_partition` and `route`.

    `msg_key` is the record's raw key. `route` is a hash of the normalized key and determines the
    partition, so '7' and '007' get the same route and partition and their updates stay in order.
    """
    key = message_key(col("record"), spec)
    routing_hash = F.hash(
        coalesce(lenient_cast(key, spec.key_field.kind).cast("string"), key)
    )
    return records.withColumns(
        {
            "msg_key": key.cast("binary"),
            "msg_value": to_json("record").cast("binary"),
            "msg_partition": pmod(routing_hash, lit(num_partitions)),
            "route": routing_hash,
        }
    ).drop("record")


def message_bytes() -> Column:
    """Return the message size in bytes: the key plus the compact JSON value."""
    return length("msg_key").cast("long") + length("msg_value")


def message_key(record: Column, spec: RecordSpec) -> Column:
    has_key_column = map_contains_key(record, spec.key_label)
    fallback_key = when(has_key_column, NULL_VALUE_KEY).otherwise(MISSING_COLUMN_KEY)
    return coalesce(record[spec.key_label], fallback_key)
