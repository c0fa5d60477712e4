"""Producer job that publishes each record in CSV files or downloads as a keyed JSON message."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from tarmac.airports import AIRPORTS
from tarmac.operators.encoding import encode_messages, message_bytes
from tarmac.operators.split_window import SplitWindow, running_sum
from tarmac.session import IterationCheckpoint, materialize
from tarmac.sinks.accounts import Accounts
from tarmac.sinks.messages import Delivery, MessageLog
from tarmac.sources.archives import extract_csv_members
from tarmac.sources.csv_files import parse_blocks, split_into_blocks, repartition_blocks
from tarmac.spec import RecordSpec

log = logging.getLogger(__name__)

MAX_BLOCKS_PER_READ = 256


@dataclass(frozen=True)
class PublishResult:
    """Summary of one publishing run.

    Attributes:
        files: One row per input file, with its origin columns, `record_count`, `messages_sent`,
            `over_cap` and `status` ('sent', 'no_rows' or 'unreadable').
        refusals: The messages rejected as oversized, with their origin columns, `row_no`,
            `msg_key`, `size_bytes` and `reason`. None if the destination has no size limit or
            there were no messages to send.
    """

    messages_sent: int
    messages_refused: int
    file_count: int
    files_without_records: int
    files_over_cap: int
    files: DataFrame
    refusals: DataFrame | None = None


def publish_files(
    files: DataFrame,
    origin: Sequence[str],
    destination: MessageLog,
    *,
    max_records: int | None = None,
    spec: RecordSpec = AIRPORTS,
    delivery: Delivery | None = None,
    accounts: Accounts | None = None,
) -> PublishResult:
    """Publish CSV records in file and row order, without validating them.

    Messages over the destination's size limit are rejected individually; all others are sent.

    Args:
        files: Input files in the format `split_into_blocks` expects. Extra columns are passed
            through to the per-file report.
        origin: The columns that identify and order the files.
        max_records: The maximum number of records to publish per file; None means no limit.
        delivery: An idempotency key that lets the destination and the audit log detect a rerun.
        accounts: The audit log for the run's counts and rejected messages.
    """
    block_size = coalesce(array_size("lines"), lit(0)).alias("block_size")
    blocks = split_into_blocks(files, max_records).select("*", block_size)
    with closing(
        IterationCheckpoint(blocks, rows_per_group=MAX_BLOCKS_PER_READ)
    ) as checkpoint:
        result = _publish_blocks(checkpoint.rows, origin, destination, spec, delivery)
    if accounts:
        accounts.record(
            result.file_count, result.messages_sent, result.refusals, delivery
        )

    log.info(
        "Sent %d messages; %d were refused",
        result.messages_sent,
        result.messages_refused,
    )
    if result.files_without_records:
        log.warning("%d files gave no record", result.files_without_records)
    if result.files_over_cap:
        log.warning(
            "%d files were cut to %d records", result.files_over_cap, max_records
        )
    return result


def publish_downloads(
    downloads: DataFrame, origin: Sequence[str], destination: MessageLog, **options: Any
) -> PublishResult:
    """Publish the CSV members of downloads, ordered by `origin` and then by member name.

    A download without a CSV file is reported as unreadable, with the reason in `download_status`.

    Args:
        options: Keyword arguments passed to `publish_files`.
    """
    members = extract_csv_members(downloads, origin)
    member_origin = [*origin, "member_name"]
    return publish_files(members, member_origin, destination, **options)


def _publish_blocks(
    blocks: DataFrame,
    origin: Sequence[str],
    destination: MessageLog,
    spec: RecordSpec,
    delivery: Delivery | None,
) -> PublishResult:
    window = SplitWindow([], [*origin, "records_before"])
    block_metadata = window.split(_drop_block_text(blocks))
    result = _build_publish_result(window.unsplit(block_metadata))
    if not result.messages_sent:
        return result

    block_offsets = window.with_columns(
        block_metadata, block_end=running_sum(col("block_size"))
    )
    repartitioned = repartition_blocks(
        blocks.drop("block_size"), origin, result.messages_sent
    )
    records = _assign_sequence_numbers(repartitioned, block_offsets, origin)
    messages = encode_messages(records, spec, destination.partitions)
    if (max_bytes := destination.max_message_bytes) is not None:
        result = _with_refusals(result, messages, origin, max_bytes)
        messages = messages.filter(message_bytes() <= max_bytes)
    if result.messages_sent:
        destination.send(messages, delivery)
    return result


def _with_refusals(
    result: PublishResult, messages: DataFrame, origin: Sequence[str], max_bytes: int
) -> PublishResult:
    rejected = materialize(
        messages.select(
            *origin, "row_no", "msg_key", message_bytes().alias("size_bytes")
        )
        .filter(col("size_bytes") > max_bytes)
        .withColumn("reason", lit(f"larger than {max_bytes} bytes"))
    )
    rejected_per_file = rejected.groupBy(*origin).agg(count("*").alias("refused"))
    files = (
        result.files.join(rejected_per_file, list(origin), "left")
        .withColumn("messages_sent", col("messages_sent") - coalesce("refused", lit(0)))
        .select(*result.files.columns)
    )
    rejected_count = rejected.count()
    counts = {
        "messages_sent": result.messages_sent - rejected_count,
        "messages_refused": rejected_count,
    }
    return replace(result, files=files, refusals=rejected, **counts)


def _drop_block_text(blocks: DataFrame) -> DataFrame:
    status = (
        when(isnull("header"), "unreadable")
        .when(col("record_count") == 0, "no_rows")
        .otherwise("sent")
    )
    return blocks.withColumn("status", status).drop("header", "lines")


def _build_publish_result(block_metadata: DataFrame) -> PublishResult:
    files = (
        block_metadata.filter("records_before = 0")
        .drop("records_before", "block_size")
        .withColumn("over_cap", col("kept_count") < col("record_count"))
        .withColumnRenamed("kept_count", "messages_sent")
    )
    conditions = lit(True), col("status") != "sent", col("over_cap")
    sent_count, *file_counts = files.agg(
        F.sum("messages_sent"), *map(count_if, conditions)
    ).first()
    return PublishResult(sent_count or 0, 0, *file_counts, files)


def _assign_sequence_numbers(
    blocks: DataFrame, block_offsets: DataFrame, origin: Sequence[str]
) -> DataFrame:
    """Parse blocks into records and add `sequence`, a zero-based index across the whole run.

    The index is derived from the block sizes, which avoids sorting the records.
    """
    file_start = col("block_end") - col("block_size") - col("records_before")
    file_offsets = block_offsets.select(
        *origin, "records_before", file_start.alias("file_start")
    )
    # Without the hint Spark might broadcast the blocks, as it sizes them by their compressed input.
    joined = blocks.join(file_offsets.hint("shuffle_hash"), [*origin, "records_before"])
    return (
        parse_blocks(joined, [*origin, "file_start"])
        .withColumn("sequence", col("file_start") + col("row_no") - 1)
        .drop("file_start")
    )
