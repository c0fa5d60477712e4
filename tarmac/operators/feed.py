"""Derive accepted updates and the latest row per key from a message log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tarmac.functions.numbers import floor_div
from tarmac.operators.merge import latest_per_key
from tarmac.operators.skew import repartition_small_input
from tarmac.operators.validation import (
    accepted_rows,
    has_only_width_errors,
    validate_messages,
)
from tarmac.schemas import POSITION_COLUMNS
from tarmac.session import materialize_as_parquet
from tarmac.spec import RecordSpec

STRICT_BATCH_KEY = ("msg_partition", "batch_no")
OFFSETS_PER_STRICT_BATCH = 100


def deduplicate_by_position(messages: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset. Apply after pruning columns to keep the shuffle small."""
    # Spark may sort to deduplicate, which is fastest with the high-cardinality column first.
    return messages.dropDuplicates(["msg_offset", "msg_partition"])


def deduplicate_full_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stored log by partition and offset when all message columns are needed.

    Duplicates are rare, so they are detected using only the two position columns. Only duplicated
    messages are then shuffled, provided that Spark can broadcast their positions.
    """
    join_keys = list(POSITION_COLUMNS)
    duplicate_keys = materialize_as_parquet(
        messages.groupBy(*join_keys).count().filter("count > 1")
    )
    deduplicated = deduplicate_by_position(
        messages.join(duplicate_keys, join_keys, "left_semi")
    )
    return (
        repartition_small_input(messages)
        .join(duplicate_keys, join_keys, "left_anti")
        .unionByName(deduplicated)
    )


def get_accepted_updates(
    messages: DataFrame, spec: RecordSpec, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Return accepted messages in the table schema, with their positions. Duplicates are kept."""
    return accepted_rows(
        validate_messages(messages, spec), spec, [*POSITION_COLUMNS, *extra_columns]
    )


def get_latest_updates(updates: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return the update with the highest position per key. Duplicates do not affect the result."""
    return latest_per_key(updates, [spec.key], POSITION_COLUMNS)


def with_strict_batches(
    validated: DataFrame, batch_size: int = OFFSETS_PER_STRICT_BATCH
) -> DataFrame:
    """Add `batch_no` (one per `batch_size` offsets) and `too_wide`, which fails the whole batch."""
    return validated.withColumns(
        {
            "batch_no": floor_div(col("msg_offset"), batch_size),
            "too_wide": has_only_width_errors(col("errors")),
        }
    )


def compute_strict_batch_outcomes(batched: DataFrame) -> DataFrame:
    """Compute the outcome of each batch for a database that enforces column widths.

    A record with a null or an empty name is rejected before the database and does not fail its
    batch. A record with only width errors reaches the database and rolls back its batch, whose
    accepted records are then counted as `lost`.
    """
    counts = batched.groupBy(*STRICT_BATCH_KEY).agg(
        count("*").alias("received"),
        count_if(~col("accepted") & ~col("too_wide")).alias("invalid"),
        count_if("too_wide").alias("too_wide"),
        count_if("accepted").alias("accepted"),
    )
    accepted_count = col("accepted")
    is_rolled_back = col("too_wide") > 0
    outcome = when(is_rolled_back, "rolled_back").when(accepted_count == 0, "skipped")
    return counts.withColumns(
        {
            "outcome": outcome.otherwise("committed"),
            "lost": when(is_rolled_back, accepted_count).otherwise(0),
        }
    )
