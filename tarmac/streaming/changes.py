"""Filter out no-op updates, such as retries and republished files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, expr, lit, struct, when
from pyspark.sql.types import StringType, StructType

from tarmac.airports import AIRPORTS
from tarmac.functions.changes import changed_columns
from tarmac.operators import feed
from tarmac.operators.merge import latest_per_key
from tarmac.operators.skew import repartition_small_input
from tarmac.operators.split_window import SplitWindow, lead, running_sum
from tarmac.schemas import POSITION_SCHEMA, schema
from tarmac.session import cached
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.spec import RecordSpec
from tarmac.streaming.job import MicroBatchJob


class ChangeFilter(MicroBatchJob):
    """Emits an accepted message only if it differs from the previous one for its key and partition.

    Messages that arrive out of order for their key, such as redeliveries, are also dropped.
    Upserting the output produces the same table as upserting every message.

    The latest message per key is kept in a keyed table rather than a state store, because stateful
    operators would send all of a hot key's messages to one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: RecordSpec = AIRPORTS
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self._key = [spec.key, "msg_partition"]
        self._passed = self._output("passed")
        self._passed_schema = StructType(
            [*POSITION_SCHEMA, *spec.schema, *schema(changed_columns=StringType())]
        )
        self._last = ParquetTable(
            spark,
            f"{folder}/last_values",
            StructType([POSITION_SCHEMA["msg_partition"], *spec.schema]),
            self._key,
            order=StructType([POSITION_SCHEMA["msg_offset"]]),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        accepted = feed.get_accepted_updates(repartition_small_input(batch), self.spec)
        with cached(feed.deduplicate_by_position(accepted)) as updates:
            if self._passed.part(batch_id) is None:
                self._passed.write(self._changes(updates), batch_id)
            self._last.upsert_newer(latest_per_key(updates, self._key, ["msg_offset"]))

    def read(self) -> DataFrame:
        """Read all emitted changes: positions, cleaned values and `changed_columns`.

        `changed_columns` is null for the first message of each key and partition.
        """
        return self._passed.read(schema=self._passed_schema)

    def _changes(self, updates: DataFrame) -> DataFrame:
        updated_keys = updates.select(*self._key).distinct()
        previous_state = self._last.read_with_order().join(
            updated_keys, self._key, "left_semi"
        )
        history = (
            previous_state.withColumn("is_new", lit(False))
            .unionByName(updates.withColumn("is_new", lit(True)))
            .withColumn("age", bitwise_not("msg_offset"))
        )
        # In descending offset order, rows from the stored message onward count as already processed.
        newest_first = SplitWindow(self._key, ["age", "is_new"])
        current = struct(*self.spec.fed_values)
        previous = col("before")
        with_previous = newest_first.with_columns(
            newest_first.split(history),
            before=lead(current),
            accounted_for=running_sum(expr("int(NOT is_new)")),
        )
        changed_cols = when(
            previous.isNotNull(),
            changed_columns(previous, current, self.spec.fed_values),
        )
        return (
            with_previous.withColumn("changed_columns", changed_cols)
            .filter("accounted_for = 0 AND changed_columns IS DISTINCT FROM ''")
            .select(*self._passed_schema.names)
        )
