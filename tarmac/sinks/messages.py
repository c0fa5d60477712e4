"""Keyed message logs backed by a Kafka topic or a folder of Parquet files."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StructType

from tarmac.schemas import MESSAGES_SCHEMA
from tarmac.sinks.parts import Part, PartFolder
from tarmac.sources.streams import NotificationStream, Stream, file_stream_reader

DEFAULT_TOPIC = "airport_updates"
DEFAULT_PARTITIONS = 12
MICRO_BATCH_MESSAGES = 200_000_000
MICRO_BATCH_SENDS = 20
# Kafka's default limit is slightly higher, but includes a few bytes of framing overhead.
KAFKA_MAX_MESSAGE_BYTES = 1_000_000

_SENT_MARKER = ".sent"
_EXPIRED = "expired"


class Delivery(NamedTuple):
    """Idempotency key for a message batch: a sender ID and its increasing sequence number."""

    sender: str
    number: int

    @property
    def label(self) -> str:
        return f"{self.sender}.{self.number}"

    def is_in(self, parts: PartFolder) -> bool:
        """Return whether `parts` contains this delivery or a later one from the same sender."""
        for part in parts.newest_first():
            sender, _, sequence_number = part.label.rpartition(".")
            if sender == self.sender:
                return self.number <= int(sequence_number)
        return False


class MessageLog(Protocol):
    """A partitioned message log. Reads return the columns of `schemas.MESSAGES_SCHEMA`.

    Attributes:
        max_message_bytes: Maximum combined size of a key and its value, or None for no limit.
    """

    partitions: int
    max_message_bytes: int | None

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append each row's `msg_key` and `msg_value` to its `msg_partition`.

        Messages with the same `route` are delivered in `sequence` order.

        Args:
            delivery: Idempotency key. Logs that support deduplication skip repeated deliveries.
        """

    def read(self) -> DataFrame:
        """Return all messages currently in the log."""

    def stream(self) -> Stream:
        """Stream messages from the earliest offset, skipping missing offsets."""


class MessageFolder:
    """A file-based message log for use without a broker.

    Sends are atomic, including for streaming readers, which follow commit markers and so consume
    complete sends in order. Extra columns, such as a message's source file, are stored with the
    message. Offsets are shared across partitions so that no single task has to number an entire
    partition. Within a partition they increase but aren't consecutive, so audit them with the
    `shared_offsets` option of `find_offset_gaps`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str = DEFAULT_TOPIC,
        partitions: int = DEFAULT_PARTITIONS,
        max_message_bytes: int | None = None,
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.partitions = partitions
        self.max_message_bytes = max_message_bytes
        self._parts = PartFolder(spark, path, _SENT_MARKER)

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        if delivery and delivery.is_in(self._parts):
            return
        metadata_columns = {
            "msg_offset": col("sequence") + self._first_free_offset(),
            "topic": lit(self.topic),
            "msg_time": current_timestamp(),
        }
        output_df = messages_df.withColumns(metadata_columns).drop("sequence", "route")
        self._append(output_df, delivery.label if delivery else "part")

    def mirror(self, messages_df: DataFrame) -> None:
        """Append messages from another log unchanged, preserving their partitions and offsets."""
        self._append(messages_df.select(*MESSAGES_SCHEMA.names), "part")

    def expire(self) -> None:
        """Expire all current messages without resetting offsets.

        Readers no longer see them, but their files are deleted only if this instance wrote them.
        """
        label = f"{_EXPIRED}.{self._first_free_offset()}"
        self._append(self._parts.read([], MESSAGES_SCHEMA), label)
        self._parts.discard_written(keep=1, label=label)

    def read(self, extra_columns: StructType | None = None) -> DataFrame:
        return self._parts.read(
            self._retained(), StructType([*MESSAGES_SCHEMA, *(extra_columns or ())])
        )

    def stream(self, sends_per_batch: int = MICRO_BATCH_SENDS) -> NotificationStream:
        def load_messages(markers_df: DataFrame) -> DataFrame:
            part_numbers = {int(number) for (number,) in markers_df.collect()}
            min_part_number = min(part_numbers, default=0)
            recent_parts = takewhile(
                lambda part: part.number >= min_part_number, self._retained()
            )
            part_folder = PartFolder(markers_df.sparkSession, self._parts.path)
            return part_folder.read(
                [part for part in recent_parts if part.number in part_numbers],
                MESSAGES_SCHEMA,
            )

        reader = file_stream_reader(self.spark, maxFilesPerTrigger=str(sends_per_batch))
        return NotificationStream(
            reader.text(f"{self._parts.path}/*/*{_SENT_MARKER}"), load_messages
        )

    def _retained(self) -> Iterator[Part]:
        parts = self._parts.newest_first()
        return takewhile(lambda part: not part.label.startswith(_EXPIRED), parts)

    def _append(self, messages_df: DataFrame, label: str) -> None:
        # Streams order markers by modification time, which has one-second precision on some stores.
        if (latest_part := self._parts.newest()) and (
            committed_at := self._parts.marked_at(latest_part)
        ).is_integer():
            time.sleep(min(max(committed_at + 1 - time.time(), 0), 1))
        self._parts.append(messages_df, label)

    def _first_free_offset(self) -> int:
        for part in self._parts.newest_first():
            if part.label.startswith(_EXPIRED):
                return int(part.label.rpartition(".")[2])
            (max_offset,) = (
                self._parts.read([part], MESSAGES_SCHEMA)
                .agg(F.max("msg_offset"))
                .first()
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


@dataclass(frozen=True)
class KafkaTopic:
    """A message log backed by a Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    Delivery is at-least-once: a retried task resends the messages for its keys in the same order,
    so the latest update for each key is unchanged.

    Attributes:
        partitions: Number of partitions in the topic.
        options: Additional options for Spark's Kafka connector, such as security settings.
        connector: The data source format. It must use the Kafka connector's options and columns.
    """

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    max_message_bytes: int = KAFKA_MAX_MESSAGE_BYTES
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def send(self, messages_df: DataFrame, delivery: Delivery | None = None) -> None:
        # Kafka only guarantees order per producer, so each key is sent by a single task.
        # Multiple tasks can still write to the same Kafka partition.
        sorted_df = messages_df.repartition("route").sortWithinPartitions("sequence")
        records_df = sorted_df.select("msg_key", "msg_value", "msg_partition")
        writer = records_df.toDF("key", "value", "partition").write.format(
            self.connector
        )
        writer.options(topic=self.topic, **self._connection()).save(mode="append")

    def read(self) -> DataFrame:
        return _as_messages(
            self.spark.read.load(format=self.connector, **self._subscription())
        )

    def stream(self, **options: str) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self._subscription()
        )
        reader = reader.option("maxOffsetsPerTrigger", MICRO_BATCH_MESSAGES)
        return _as_messages(reader.options(**self.options).load(**options))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }


def _as_messages(records_df: DataFrame) -> DataFrame:
    selected_df = records_df.select(
        "partition", "offset", "topic", "timestamp", "key", "value"
    )
    return selected_df.toDF(*MESSAGES_SCHEMA.names)
