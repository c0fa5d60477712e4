"""Exact deduplication of redelivered rows, regardless of lateness, using one bit of state per row.

Streaming `dropDuplicates` keeps per-row state on the executors indefinitely, unless a watermark
lets it drop late rows. Offsets and sample ids are dense, so they pack well into 64-bit bitmaps.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.types import IntegerType, LongType, StructType

from tarmac.schemas import schema
from tarmac.session import cached
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.streaming.job import MicroBatchJob

BATCH_ID_SCHEMA = schema(batch_id=LongType())

# Ids are stored in bitmap words of 2**6 bits and looked up in pages of 2**24 ids.
WORD_BITS = 6
PAGE_BITS = 24
MAX_PAGES_IN_FILTER = 10_000


class DeduplicatingJob(MicroBatchJob):
    """A job that processes each row once, in the first micro-batch that contains it.

    Args:
        dedup_key_schema: The columns that uniquely identify a row. The last must be an integer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dedup_key_schema: StructType
    ) -> None:
        super().__init__(spark, folder)
        *self._scope, self._id = dedup_key_schema.names
        bitmap_schema = schema(
            page=IntegerType(), word=LongType(), seen_bits=LongType()
        )
        self._word_key = [*self._scope, "page", "word"]
        self._seen = ParquetTable(
            spark,
            f"{folder}/seen",
            StructType([*dedup_key_schema[:-1], *bitmap_schema]),
            self._word_key,
            order=BATCH_ID_SCHEMA,
        )

    @abstractmethod
    def select(self, batch: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs, including the deduplication key."""

    @abstractmethod
    def handle(self, df: DataFrame, batch_id: int) -> None:
        """Process previously unseen rows. On replay, `df` has either the same rows or none."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        row_id = col(self._id)
        bitmap_cols = {
            "page": F.hash(*self._scope, shiftright(row_id, PAGE_BITS)),
            "word": shiftright(row_id, WORD_BITS),
            "bit": expr(f"shiftleft(1L, int(pmod(`{self._id}`, {2**WORD_BITS})))"),
        }
        deduplicated = (
            self.select(batch)
            .dropDuplicates([self._id, *self._scope])
            .withColumns(bitmap_cols)
        )
        with cached(deduplicated) as df:
            seen_bits = coalesce("seen_bits", lit(0))
            bit = col("bit")
            new_rows = df.join(self._seen_near(df), self._word_key, "left").filter(
                seen_bits.bitwiseAND(bit) == 0
            )
            self.handle(new_rows.drop(*bitmap_cols, "seen_bits"), batch_id)
            updated_bits = bit_or(seen_bits.bitwiseOR(bit)).alias("seen_bits")
            bitmap_updates = new_rows.groupBy(*self._word_key).agg(updated_bits)
            self._seen.upsert_newer(
                bitmap_updates.withColumn("batch_id", lit(batch_id))
            )

    def _seen_near(self, df: DataFrame) -> DataFrame:
        """Read the bitmap words for the pages in `df`, or all words if there are too many pages."""
        pages = [
            row.page
            for row in df.select("page").distinct().take(MAX_PAGES_IN_FILTER + 1)
        ]
        seen = self._seen.read()
        return (
            seen
            if len(pages) > MAX_PAGES_IN_FILTER
            else seen.filter(col("page").isin(pages))
        )
