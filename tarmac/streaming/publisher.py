"""A producer that publishes CSV files as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.airports import AIRPORTS
from tarmac.jobs.publish import publish_files
from tarmac.sinks.accounts import Accounts
from tarmac.sinks.messages import Delivery, MessageLog
from tarmac.sources.folders import FOLDER_ORIGIN_COLUMNS
from tarmac.sources.large_csv import split_large_files
from tarmac.spec import RecordSpec
from tarmac.streaming.job import MicroBatchJob


class FilePublisher(MicroBatchJob):
    """Publishes each streamed file once, keeping a `Accounts` and a row per file in `folder`.

    Writes to a message folder are idempotent across micro-batch replays. Kafka receives a replayed
    micro-batch again, in the same order, which leaves consumers' tables unchanged.

    Args:
        origin: The stream's columns that identify and order the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        destination: MessageLog,
        *,
        origin: Sequence[str] = FOLDER_ORIGIN_COLUMNS,
        max_records: int | None = None,
        spec: RecordSpec = AIRPORTS,
    ) -> None:
        super().__init__(spark, folder)
        self.destination = destination
        self.origin = origin
        self.max_records = max_records
        self.spec = spec
        self.files = self._output("files")
        self.accounts = Accounts(spark, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it is stable across restarts.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        result = publish_files(
            split_large_files(batch),
            self.origin,
            self.destination,
            max_records=self.max_records,
            spec=self.spec,
            delivery=Delivery(query_id, batch_id) if query_id else None,
            accounts=self.accounts,
        )
        self.files.write_once(result.files, batch_id)
