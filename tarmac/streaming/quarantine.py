"""Quarantine (dead-letter queue) that stores a stream's rejected messages for retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tarmac.airports import AIRPORTS
from tarmac.operators.skew import repartition_small_input
from tarmac.operators.validation import ERRORS_TYPE, rejected_rows, validate_messages
from tarmac.schemas import MESSAGES_SCHEMA, POSITION_COLUMNS, POSITION_SCHEMA, schema
from tarmac.spec import RecordSpec
from tarmac.streaming.first_deliveries import DeduplicatingJob

QUARANTINE_SCHEMA = StructType([*MESSAGES_SCHEMA, *schema(errors=ERRORS_TYPE)])
_RETRY_OUTCOME_SCHEMA = StructType([*POSITION_SCHEMA, *schema(outcome=StringType())])


class Quarantine(DeduplicatingJob):
    """Stores every rejected message exactly once, unmodified, with its validation errors."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: RecordSpec = AIRPORTS
    ) -> None:
        super().__init__(spark, folder, POSITION_SCHEMA)
        self.spec = spec
        self._messages = self._output("quarantine")
        self._retries = self._output("retries")

    def select(self, batch: DataFrame) -> DataFrame:
        validated = validate_messages(repartition_small_input(batch), self.spec)
        return rejected_rows(validated, MESSAGES_SCHEMA.names)

    def handle(self, df: DataFrame, batch_id: int) -> None:
        self._messages.write_once(df, batch_id)

    def read(self) -> DataFrame:
        """Read the quarantined messages that have not been released by a retry."""
        released = self._retries.read(schema=_RETRY_OUTCOME_SCHEMA).filter(
            "outcome != 'rejected'"
        )
        return self._messages.read(schema=QUARANTINE_SCHEMA).join(
            released, list(POSITION_COLUMNS), "left_anti"
        )

    def release(self, outcomes: DataFrame) -> DataFrame:
        """Store and return retry outcomes by position, releasing all messages not marked 'rejected'."""
        return self._retries.read([self._retries.append(outcomes)])
