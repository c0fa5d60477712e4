"""Publisher audit log of sent message counts and rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tarmac.schemas import schema
from tarmac.session import create_local_df
from tarmac.sinks.messages import Delivery
from tarmac.sinks.parts import PartFolder

RUNS_SCHEMA = schema(
    file_count=LongType(),
    messages_sent=LongType(),
    messages_refused=LongType(),
    messages_sent_total=LongType(),
)


class Accounts:
    """Records one row per publish run in `folder`/runs and rejected messages in `folder`/refusals.

    The running total is tracked here rather than counted at the destination, where messages expire.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.runs = PartFolder(spark, f"{folder}/runs")
        self.refusals = PartFolder(spark, f"{folder}/refusals")

    def record(
        self,
        files: int,
        sent_count: int,
        refusals: DataFrame | None,
        delivery: Delivery | None = None,
    ) -> None:
        """Record a completed run, unless its `delivery` has already been recorded."""
        if delivery and delivery.is_in(self.runs):
            return
        run_number = self.runs.next_number()
        rejected_count = 0 if refusals is None else refusals.count()
        if rejected_count:
            self.refusals.write_once(refusals, run_number)
        run_df = create_local_df(
            self.spark,
            [(files, sent_count, rejected_count, self.sent_total() + sent_count)],
            RUNS_SCHEMA,
        )
        self.runs.write(run_df, run_number, delivery.label if delivery else "part")

    def sent_total(self) -> int:
        """Return the running total of messages sent, read from the latest run's row."""
        latest_part = self.runs.newest()
        return (
            self.runs.read([latest_part], RUNS_SCHEMA).first().messages_sent_total
            if latest_part
            else 0
        )
