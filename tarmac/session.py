"""Spark session setup and helpers for checkpointing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def session_builder(app_name: str = "tarmac") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        # Long-running streams checkpoint in every micro-batch; let Spark clean up those files.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # By default, a file stream launches one listing task per file.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")
        # Jobs reuse query plans, so cache more generated classes than the default 100.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Recording the Python call site of every expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tarmac-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique subfolder path under the shared folder."""
    return f"{get_shared_folder(spark)}/tarmac-{purpose}-{uuid.uuid4().hex}"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, str]:
    """Return the Hadoop FileSystem for `path` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path).toString()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid a Python task on read."""
    values = pa.array(map(tuple, rows), pa.struct(to_arrow_schema(schema)))
    table = pa.Table.from_batches([pa.RecordBatch.from_struct_array(values)])
    return spark.createDataFrame(table, schema).coalesce(1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. Joins multiply estimates, so in a
    loop the number of digits doubles each iteration, until planning takes longer than execution.
    """
    return IterationCheckpoint(df).rows


class IterationCheckpoint:
    """A Parquet checkpoint of one loop iteration or micro-batch, stored in the shared folder.

    Args:
        rows_per_group: Maximum rows per Parquet row group. Set this when rows are too large to
            read the usual thousands at once.
    """

    def __init__(self, df: DataFrame, rows_per_group: int | None = None) -> None:
        self._options = (
            {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
        )
        self._store(df)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df`, which may read the previous checkpoint, then delete the previous one."""
        previous_folder = self._folder
        self._store(df)
        self._remove(previous_folder)
        return self.rows

    def close(self) -> None:
        self._remove(self._folder)

    def _store(self, df: DataFrame) -> None:
        folder = new_folder_path(df.sparkSession, "rows")
        with _shuffle_cleanup(df.sparkSession):
            df.write.options(compression="zstd", **self._options).parquet(folder)
        self._folder, self.rows = folder, df.sparkSession.read.schema(
            df.schema
        ).parquet(folder)

    def _remove(self, checkpoint_folder: str) -> None:
        spark = self.rows.sparkSession
        fs, path = resolve(spark, checkpoint_folder)
        fs.delete(spark._jvm.org.apache.hadoop.fs.Path(path), True)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, as the files aren't needed after a write.

    Otherwise shuffle files from every iteration accumulate until the next garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
