"""Plans that publish downloaded archives and CSV files as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    length,
    lit,
    max_by,
    regexp_extract,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from tarmac.airports import AIRPORTS
from tarmac.analysis import countries, exposition
from tarmac.functions.text import decode_utf8
from tarmac.jobs.ingest import ingest, unpack
from tarmac.jobs.publish import publish_files
from tarmac.jobs.setup import set_up_table
from tarmac.operators.encoding import message_bytes
from tarmac.operators.parsing import parse_values
from tarmac.plans.workspace import Workspace
from tarmac.schemas import POSITION_COLUMNS, schema
from tarmac.session import create_local_df
from tarmac.sinks.files import write_files
from tarmac.sinks.messages import Delivery, MessageFolder
from tarmac.sources.csv_files import read_raw_records
from tarmac.sources.folders import watch_folder
from tarmac.sources.streams import MICRO_BATCH_BYTES
from tarmac.sources.tables import Tables
from tarmac.streaming.consumer import Consumer
from tarmac.streaming.drills import in_even_waves
from tarmac.streaming.publisher import FilePublisher

_FILE_ORIGIN_SCHEMA = schema(file_id=LongType(), row_no=LongType())
_ARCHIVE_ORIGIN_SCHEMA = schema(
    archive_id=LongType(), member_name=StringType(), row_no=LongType()
)
_RUN_COUNTS_SCHEMA = schema(
    run_no=IntegerType(),
    file_count=LongType(),
    messages_sent=LongType(),
    messages_sent_total=LongType(),
    messages_retained=LongType(),
)


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records as raw strings, using each file's own header."""
    return read_raw_records(Tables(spark, data_dir).files(), ["file_id"], AIRPORTS)


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archives to a directory and list the results for each, including corrupt ones."""
    output_dir = Workspace(spark, "unpack").path("unpacked")
    return unpack(Tables(spark, data_dir).archives(), "archive_id", output_dir).drop(
        "path"
    )


def publish_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record of the CSV files, and read the messages back."""
    topic = Workspace(spark, "publish").topic()
    publish_files(_files(spark, data_dir), ["file_id"], topic)
    value_text = decode_utf8(col("msg_value")).alias("value_text")
    return _with_key_text(topic.read(_FILE_ORIGIN_SCHEMA)).select(
        *_FILE_ORIGIN_SCHEMA.names, "key_text", value_text, *POSITION_COLUMNS
    )


def publish_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the first 10,000 records of each file, and read the messages back."""
    workspace = Workspace(spark, "publish")
    topic = workspace.topic()
    result = publish_files(
        _files(spark, data_dir), ["file_id"], topic, max_records=10_000
    )
    if result.files_over_cap:
        workspace.output("over_cap").append(result.files.filter("over_cap"))
    messages = parse_values(_with_key_text(topic.read(_FILE_ORIGIN_SCHEMA)), AIRPORTS)
    return messages.select(*_FILE_ORIGIN_SCHEMA.names, "key_text", "raw_name")


def publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV files, and report each file's message count or why it produced none."""
    topic = Workspace(spark, "publish").topic()
    result = publish_files(_files(spark, data_dir), ["file_id"], topic)
    return result.files.select("file_id", "status", "messages_sent")


def publish_despite_refusals(
    spark: SparkSession, data_dir: str, max_message_bytes: int = 512
) -> DataFrame:
    """Publish to a topic with a message size limit, and return the sent and rejected messages."""
    workspace = Workspace(spark, "publish")
    topic = workspace.topic(max_message_bytes)
    audit_log = workspace.accounts()
    result = publish_files(
        _files(spark, data_dir), ["file_id"], topic, accounts=audit_log
    )
    sent_cols = {"size_bytes": message_bytes(), "status": lit("sent")}
    messages = topic.read(_FILE_ORIGIN_SCHEMA).withColumns(sent_cols)
    if result.messages_refused:
        rejected = audit_log.refusals.read().withColumn("status", lit("refused"))
        messages = messages.unionByName(rejected, allowMissingColumns=True)
    return _with_key_text(messages).select(
        *_FILE_ORIGIN_SCHEMA.names, "key_text", *sent_cols, *POSITION_COLUMNS
    )


def publisher_sent_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in three runs, expiring all messages before the last, and return per-run counts."""
    workspace = Workspace(spark, "counter")
    topic, counts = workspace.topic(), []
    batches = in_even_waves(_files(spark, data_dir), "file_id", lit(1), waves=3)
    for run_no, files in enumerate(batches, start=1):
        if run_no == len(batches):
            topic.expire()
        publish_kwargs = {
            "delivery": Delivery("drill", run_no),
            "accounts": workspace.accounts(),
        }
        result = publish_files(files, ["file_id"], topic, **publish_kwargs)
        total_sent = workspace.accounts().sent_total()
        counts.append(
            (
                run_no,
                result.file_count,
                result.messages_sent,
                total_sent,
                topic.read().count(),
            )
        )
    workspace.output("metrics").append(
        exposition.format_sent_counter(workspace.accounts())
    )
    return create_local_df(spark, counts, _RUN_COUNTS_SCHEMA)


def stream_publish_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files from a watched directory, restarting midway, and aggregate by key."""
    workspace = Workspace(spark, "watch")
    input_dir = workspace.path("inbox")
    topic = workspace.topic()
    file_id = regexp_extract("file_path", r"(-?\d+)\.csv\z", 1).cast("long")
    files = _files(spark, data_dir)
    file_size = length("file_bytes") + 1
    # A batch's files are written in parallel and unordered, so each batch must fit one micro-batch.
    num_batches = (
        2 + 2 * (files.agg(F.sum(file_size)).first()[0] or 0) // MICRO_BATCH_BYTES
    )
    for batch in in_even_waves(files, "file_id", file_size, num_batches):
        if write_files(
            batch.withColumn("file_name", format_string("%d.csv", "file_id")), input_dir
        ):
            publisher = FilePublisher(
                spark, workspace.path("publisher"), topic, origin=["file_id"]
            )
            publisher.catch_up(
                watch_folder(spark, input_dir).withColumn("file_id", file_id)
            )
    return (
        _with_key_text(topic.read(_FILE_ORIGIN_SCHEMA))
        .groupBy("key_text")
        .agg(
            count("*").alias("message_count"),
            count_distinct("file_id").alias("file_count"),
            max_by("file_id", "msg_offset").alias("last_file_id"),
            max_by("row_no", "msg_offset").alias("last_row_no"),
        )
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the lookup table, publish every record in the archives, and read the messages back."""
    topic = _ingest(spark, data_dir, Workspace(spark, "ingest"))
    messages = parse_values(
        _with_key_text(topic.read(_ARCHIVE_ORIGIN_SCHEMA)), AIRPORTS
    )
    return messages.select(
        *_ARCHIVE_ORIGIN_SCHEMA.names, "key_text", *AIRPORTS.raw_columns
    )


def archives_to_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish archives, load the lookup table and rank countries."""
    workspace = Workspace(spark, "ingest")
    topic = _ingest(spark, data_dir, workspace)
    table = set_up_table(spark, workspace.database)
    Consumer(spark, workspace.path("consumer"), table).catch_up(topic.stream())
    ranking = countries.top_countries(table.read(), limit=None)
    return ranking.select("country", "airport_count", "place")


def _ingest(spark: SparkSession, data_dir: str, workspace: Workspace) -> MessageFolder:
    topic = workspace.topic()
    ingest(
        Tables(spark, data_dir).archives(),
        ["archive_id"],
        workspace.database,
        topic,
        workspace.output("downloads"),
    )
    return topic


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).files().select("file_id", "file_bytes")


def _with_key_text(messages: DataFrame) -> DataFrame:
    return messages.withColumn("key_text", decode_utf8(col("msg_key")))
