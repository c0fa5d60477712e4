"""Reconstruct version history and point-in-time snapshots, and detect out-of-order updates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, equal_null, max_by, struct

from tarmac.airports import AIRPORTS
from tarmac.operators import feed
from tarmac.operators.merge import upsert
from tarmac.operators.skew import salted_join
from tarmac.operators.split_window import SplitWindow, lag, lead, row_number
from tarmac.schemas import POSITION_COLUMNS
from tarmac.session import materialize
from tarmac.spec import RecordSpec


def build_version_history(
    messages: DataFrame, spec: RecordSpec = AIRPORTS
) -> DataFrame:
    """Build an SCD Type 2 history: each key's versions, numbered from 1, with their log positions.

    A version starts whenever an accepted message differs from the key's previous one in log order.
    `valid_to` is the next version's `valid_from`, so late data can cause `valid_to` < `valid_from`.
    """
    key_window = SplitWindow([spec.key], POSITION_COLUMNS)
    values = struct(*spec.fed_values)
    updates = key_window.split(_parse_distinct_updates(messages, spec))
    version_starts = materialize(
        key_window.with_columns(updates, before=lag(values))
        .filter(~equal_null(col("before"), values))
        .drop("before")
        .withColumnRenamed("msg_time", "valid_from")
    )
    return key_window.with_columns(
        version_starts, version_no=row_number(), valid_to=lead(col("valid_from"))
    ).select(
        spec.key,
        "version_no",
        *spec.fed_values,
        *POSITION_COLUMNS,
        "valid_from",
        "valid_to"
    )


def table_as_of(
    stored: DataFrame, messages: DataFrame, as_of: datetime, spec: RecordSpec = AIRPORTS
) -> DataFrame:
    """Replay the messages sent before `as_of`, including late arrivals, onto the stored rows."""
    if as_of.tzinfo is None:
        raise ValueError("the restore point needs a time zone")
    updates = feed.get_accepted_updates(messages.filter(col("msg_time") < as_of), spec)
    latest_updates = materialize(
        feed.get_latest_updates(updates, spec).select(*spec.columns)
    )
    return upsert(stored, latest_updates, [spec.key])


def find_key_conflicts(messages: DataFrame, spec: RecordSpec = AIRPORTS) -> DataFrame:
    """Find keys whose updates span message keys or partitions and so have no guaranteed order."""
    updates = feed.get_accepted_updates(messages, spec, ["msg_key"]).select(
        spec.key, "msg_key", *POSITION_COLUMNS
    )
    message_counts = (
        updates.distinct().groupBy(spec.key, "msg_key", "msg_partition").count()
    )
    return (
        message_counts.groupBy(spec.key)
        .agg(
            # Wrap in a struct so that a null message key counts as a distinct value.
            count_distinct(struct("msg_key")).alias("key_count"),
            count_distinct("msg_partition").alias("partition_count"),
            F.sum("count").alias("message_count"),
        )
        .filter("key_count > 1 OR partition_count > 1")
    )


def find_stale_overwrites(
    messages: DataFrame, spec: RecordSpec = AIRPORTS
) -> DataFrame:
    """Find keys where an older message at a later log position overwrote a newer message."""
    updates = _parse_distinct_updates(messages, spec)
    values = struct(*spec.fed_values)
    position = struct(*POSITION_COLUMNS)
    values_match = equal_null(
        max_by(values, position), max_by(values, struct("msg_time", *POSITION_COLUMNS))
    )
    stale_keys = (
        updates.groupBy(spec.key)
        .agg(
            max_by("msg_time", position).alias("winner_time"),
            F.max("msg_time").alias("newest_time"),
            (~values_match).alias("values_differ"),
        )
        .filter("winner_time < newest_time")
    )
    return (
        salted_join(updates, stale_keys, spec.key, spread_by="msg_offset")
        .filter("msg_time > winner_time")
        .groupBy(*stale_keys.columns)
        .agg(count("*").alias("newer_messages"))
        .select(
            spec.key, "winner_time", "newest_time", "newer_messages", "values_differ"
        )
    )


def _parse_distinct_updates(messages: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parse and deduplicate accepted messages, materializing them for reuse across passes."""
    updates = feed.get_accepted_updates(messages, spec, ["msg_time"])
    projected = updates.select(
        spec.key, *spec.fed_values, *POSITION_COLUMNS, "msg_time"
    )
    return materialize(feed.deduplicate_by_position(projected))
