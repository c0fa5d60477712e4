"""Persistent streaming aggregations. Duplicates are counted once, and late data is never dropped."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarmac.airports import AIRPORTS
from tarmac.analysis.timings import compute_daily_buckets
from tarmac.functions.numbers import is_finite
from tarmac.functions.times import utc_hour
from tarmac.operators.histograms import bucket_rows
from tarmac.operators.skew import repartition_small_input
from tarmac.operators.validation import validate_messages
from tarmac.schemas import POSITION_COLUMNS, POSITION_SCHEMA, schema
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.spec import RecordSpec
from tarmac.streaming.first_deliveries import BATCH_ID_SCHEMA, DeduplicatingJob


class RunningTotals(DeduplicatingJob):
    """Adds each micro-batch's counts to a keyed table, upserting only the affected groups."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dedup_key_schema: StructType,
        group_schema: StructType,
        count_cols: list[str],
    ) -> None:
        super().__init__(spark, folder, dedup_key_schema)
        self._counts = count_cols
        totals_schema = StructType(
            [*group_schema, *(StructField(name, LongType()) for name in count_cols)]
        )
        self.totals = ParquetTable(
            spark,
            f"{folder}/totals",
            totals_schema,
            group_schema.names,
            order=BATCH_ID_SCHEMA,
        )

    @abstractmethod
    def count(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` into per-group counts, excluding the stored totals."""

    def handle(self, df: DataFrame, batch_id: int) -> None:
        batch_counts = self.count(df).alias("added")
        stored_totals = self.totals.read_with_order().alias("stored")
        sums = (
            (col(f"added.{name}") + coalesce(f"stored.{name}", lit(0))).alias(name)
            for name in self._counts
        )
        # Skip groups that already have this batch id, so a replay doesn't double count.
        not_yet_applied = ~col("batch_id").eqNullSafe(batch_id)
        totals = batch_counts.join(stored_totals, self.totals.key, "left").filter(
            not_yet_applied
        )
        self.totals.upsert_newer(
            totals.select(*self.totals.key, *sums, lit(batch_id).alias("batch_id"))
        )


class HourlyThroughput(RunningTotals):
    """Counts messages, bytes and rejected messages per partition and UTC hour of `msg_time`."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: RecordSpec = AIRPORTS
    ) -> None:
        group_schema = schema(msg_partition=IntegerType(), hour_start=TimestampType())
        count_cols = ["message_count", "value_bytes", "rejected"]
        super().__init__(spark, folder, POSITION_SCHEMA, group_schema, count_cols)
        self.spec = spec

    def select(self, batch: DataFrame) -> DataFrame:
        return validate_messages(repartition_small_input(batch), self.spec).select(
            *POSITION_COLUMNS,
            utc_hour("msg_time").alias("hour_start"),
            coalesce(octet_length("msg_value"), lit(0)).alias("value_bytes"),
            "accepted",
        )

    def count(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.totals.key).agg(
            F.count("*").alias("message_count"),
            F.sum("value_bytes").alias("value_bytes"),
            count_if(~col("accepted")).alias("rejected"),
        )


class DailyHistograms(RunningTotals):
    """Maintains cumulative histograms of timing samples per metric and UTC day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        group_schema = schema(metric=StringType(), utc_date=DateType(), le=DoubleType())
        dedup_key_schema = schema(sample_id=LongType())
        super().__init__(
            spark, folder, dedup_key_schema, group_schema, ["cumulative_count"]
        )

    def select(self, batch: DataFrame) -> DataFrame:
        finite_samples = batch.filter(is_finite(col("duration_seconds")))
        return finite_samples.select(
            "sample_id", "metric", "observed_at", "duration_seconds"
        )

    def count(self, df: DataFrame) -> DataFrame:
        return compute_daily_buckets(df).select(
            "metric", "utc_date", bucket_rows(col("counts"))
        )
