"""Run the jobs from the command line.

A LOG is a message folder or kafka://SERVERS/TOPIC. A database is a name in Spark's catalog or a
JDBC URL, whose credentials come from TARMAC_JDBC_USER and TARMAC_JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.analysis import countries, exposition
from tarmac.jobs import ingest, load, publish, retry, setup, snapshot
from tarmac.plans import all_plans
from tarmac.session import session_builder
from tarmac.sinks.accounts import Accounts
from tarmac.sinks.keyed_table import KeyedTable
from tarmac.sinks.messages import (
    DEFAULT_PARTITIONS,
    Delivery,
    KafkaTopic,
    MessageFolder,
    MessageLog,
)
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.sinks.parts import PartFolder
from tarmac.sources.folders import FOLDER_ORIGIN_COLUMNS, read_folder, watch_folder
from tarmac.sources.large_csv import split_large_files
from tarmac.sources.streams import stream_parquet
from tarmac.streaming.changes import ChangeFilter
from tarmac.streaming.consumer import Consumer, OnFailure
from tarmac.streaming.monitors import DailyHistograms, HourlyThroughput
from tarmac.streaming.publisher import FilePublisher
from tarmac.streaming.quarantine import Quarantine

BAR_WIDTH = 40
_FOLLOWERS = {
    "quarantine": Quarantine,
    "changes": ChangeFilter,
    "throughput": HourlyThroughput,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    options.run(spark, options)


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the database and the lookup table where they are absent."""
    _table(spark, options)


def _unpack(spark: SparkSession, options: Namespace) -> None:
    """Unpack a folder of downloads."""
    listing = ingest.unpack(
        read_folder(spark, options.downloads), "file_path", options.target
    )
    listing.groupBy("status").count().show()


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Prepare the lookup table and publish the CSV records in a folder of downloads."""
    ingest.ingest(
        read_folder(spark, options.input),
        FOLDER_ORIGIN_COLUMNS,
        _get_database(options),
        _open_message_log(spark, options),
        PartFolder(spark, options.report),
        table=options.table,
        **_build_run_settings(spark, options),
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the records in a folder of CSV files."""
    files = split_large_files(read_folder(spark, options.input))
    settings = _build_run_settings(spark, options)
    done = publish.publish_files(
        files, FOLDER_ORIGIN_COLUMNS, _open_message_log(spark, options), **settings
    )
    PartFolder(spark, options.report).append(done.files)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Publish each CSV file that arrives in a folder, once."""
    destination = _open_message_log(spark, options)
    job = FilePublisher(
        spark, options.folder, destination, max_records=options.max_records
    )
    job.start(watch_folder(spark, options.input), options.interval).awaitTermination()


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Keep the lookup table current from a message log."""
    table = _table(spark, options)
    consumer = Consumer(
        spark,
        options.folder,
        table,
        on_failure=OnFailure(options.on_failure),
        strict=options.strict,
    )
    query = consumer.start(_open_message_log(spark, options).stream(), options.interval)
    if options.snapshot:
        counts = PartFolder(spark, options.snapshot)
        snapshot.refresh_while_running(query, table, counts, options.snapshot_interval)
    query.awaitTermination()


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Apply the micro-batches that a stopped consumer has set aside."""
    print(
        "Recovered:", *Consumer(spark, options.folder, _table(spark, options)).recover()
    )


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a quarantine, a log of real changes, or hourly counts of a message log."""
    job = _FOLLOWERS[options.job](spark, options.folder)
    job.start(
        _open_message_log(spark, options).stream(), options.interval
    ).awaitTermination()


def _retry(spark: SparkSession, options: Namespace) -> None:
    """Retry a quarantine under repaired field names, while the table's consumer is stopped."""
    quarantine = Quarantine(spark, options.folder)
    aliases = dict(options.alias)
    outcomes = retry.retry_quarantined(quarantine, _table(spark, options), aliases)
    outcomes.groupBy("outcome").count().show()


def _histograms(spark: SparkSession, options: Namespace) -> None:
    """Keep daily histograms of the timer readings that arrive in a Parquet folder."""
    readings = stream_parquet(spark, options.input, schemas.TIMINGS_SCHEMA)
    DailyHistograms(spark, options.folder).start(
        readings, options.interval
    ).awaitTermination()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Upsert a Parquet table of staged raw records."""
    records = spark.read.schema(schemas.RECORDS_SCHEMA).parquet(options.input)
    rejects = PartFolder(spark, options.report)
    load.load_records(records, ["record_id"], _table(spark, options), rejects)


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Upsert a Parquet table of corrections."""
    corrections = spark.read.schema(schemas.CORRECTIONS_SCHEMA).parquet(options.input)
    load.load_corrections(
        corrections, _table(spark, options), PartFolder(spark, options.report)
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the lookup table from a whole message log."""
    load.backfill(_open_message_log(spark, options).read(), _table(spark, options))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a stopped consumer's Parquet table in one piece, which makes it faster to read."""
    table = _table(spark, options)
    if isinstance(table, ParquetTable):
        table.compact()


def _top(spark: SparkSession, options: Namespace) -> None:
    """Chart the countries with the most airports."""
    counts = countries.stored_counts(_open_existing_table(spark, options))
    ranking = countries.ranking(counts, options.limit)
    greatest = None
    for place, country, airports in ranking.orderBy("place").toLocalIterator():
        greatest = greatest or airports
        print(
            f"{place:>3} {country!r:<32} {'#' * (BAR_WIDTH * airports // greatest)} {airports}"
        )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Replace the published airport counts per country."""
    snapshot.refresh_snapshot(
        _open_existing_table(spark, options), PartFolder(spark, options.snapshot)
    )


def _metrics(spark: SparkSession, options: Namespace) -> None:
    """Print the pipeline's metrics in the Prometheus text format."""
    table = _open_existing_table(spark, options)
    families = [exposition.format_country_gauge(countries.stored_counts(table))]
    if options.accounts:
        families.append(
            exposition.format_sent_counter(Accounts(spark, options.accounts))
        )
    if options.folder:
        readings = Consumer(spark, options.folder, table).timer_readings()
        families.append(exposition.format_duration_histograms(readings))
    page = reduce(DataFrame.unionByName, families)
    for row in page.orderBy(*page.columns).toLocalIterator():
        print(row.line)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made plans over a data folder."""
    result = all_plans()[options.plan](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _get_database(options: Namespace) -> setup.Database:
    if not options.database.startswith("jdbc:"):
        return setup.SparkDatabase(options.database, options.location)
    variables = {"user": "TARMAC_JDBC_USER", "password": "TARMAC_JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in variables.items() if name in os.environ
    }
    return setup.SqlDatabase(options.database, credentials)


def _table(spark: SparkSession, options: Namespace) -> KeyedTable:
    return setup.set_up_table(spark, _get_database(options), options.table)


def _open_existing_table(spark: SparkSession, options: Namespace) -> KeyedTable:
    return _get_database(options).table(spark, options.table)


def _open_message_log(spark: SparkSession, options: Namespace) -> MessageLog:
    address = urlparse(options.log)
    settings = {"partitions": options.partitions}
    if options.max_message_bytes is not None:
        settings["max_message_bytes"] = options.max_message_bytes
    if address.scheme == "kafka":
        return KafkaTopic(spark, address.netloc, address.path.lstrip("/"), **settings)
    return MessageFolder(spark, options.log, **settings)


def _build_run_settings(spark: SparkSession, options: Namespace) -> dict[str, object]:
    return {
        "max_records": options.max_records,
        "accounts": Accounts(spark, options.report),
        "delivery": (
            None if options.run_number is None else Delivery("run", options.run_number)
        ),
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tarmac",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(partitions=DEFAULT_PARTITIONS, max_message_bytes=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    command(_setup, _table_options)
    sub = command(_unpack)
    sub.add_argument("downloads")
    sub.add_argument("target")
    command(_ingest, _publisher_options, _run_options, _table_options)
    command(_publish, _publisher_options, _run_options)
    command(_watch, _publisher_options, _stream_options)
    command(_consume, _consumer_options, _stream_options, _table_options)
    command(_recover, _table_options).add_argument("--folder", required=True)
    sub = command(_follow, _stream_options)
    sub.add_argument("job", choices=_FOLLOWERS)
    sub.add_argument("log", metavar="LOG")
    sub = command(_retry, _table_options)
    sub.add_argument("--folder", required=True, help="that of 'follow quarantine'")
    sub.add_argument(
        "--alias", nargs=2, action="append", default=[], metavar=("WRONG", "RIGHT")
    )
    command(_histograms, _stream_options).add_argument("input")
    command(_load, _report_options, _table_options).add_argument("input")
    command(_correct, _report_options, _table_options).add_argument("input")
    command(_backfill, _table_options).add_argument("log", metavar="LOG")
    command(_compact, _table_options)
    sub = command(_top, _table_options)
    sub.add_argument(
        "--limit", type=int, default=countries.DEFAULT_TOP, help="0 keeps all"
    )
    command(_snapshot, _table_options).add_argument(
        "snapshot", help="the snapshot's folder"
    )
    sub = command(_metrics, _table_options)
    sub.add_argument(
        "--accounts", help="a publisher's --report or --folder, for its counter"
    )
    sub.add_argument("--folder", help="a consumer's folder, for its timers")
    sub = command(_run)
    sub.add_argument(
        "plan", choices=all_plans(), metavar="PLAN", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir")
    sub.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    return parser


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", default=setup.DEFAULT_DATABASE, help="a name or a JDBC URL"
    )
    parser.add_argument("--table", default=setup.DEFAULT_TABLE)
    parser.add_argument(
        "--location", help="the folder of a database in Spark's catalog"
    )


def _report_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", required=True, help="a folder for what couldn't be used"
    )


def _run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report", required=True, help="a folder for the accounts of all runs"
    )
    parser.add_argument(
        "--run-number", type=int, help="a repeat of this run then counts once"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="where the job keeps progress and output"
    )
    parser.add_argument(
        "--interval", type=float, help="seconds between polls; keeps it running"
    )


def _publisher_options(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="the input folder")
    parser.add_argument("log", metavar="LOG", help="where the messages go")
    parser.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS)
    parser.add_argument(
        "--max-records", type=int, help="publish only the first so many of a file"
    )
    parser.add_argument(
        "--max-message-bytes", type=int, help="refuse and report larger messages"
    )


def _consumer_options(parser: ArgumentParser) -> None:
    parser.add_argument("log", metavar="LOG", help="where the messages come from")
    parser.add_argument(
        "--on-failure", choices=[each.value for each in OnFailure], default="stop"
    )
    parser.add_argument(
        "--strict", action="store_true", help="an over-wide value fails its batch"
    )
    parser.add_argument(
        "--snapshot", help="a folder in which to keep the country counts current"
    )
    parser.add_argument(
        "--snapshot-interval",
        type=float,
        default=snapshot.DEFAULT_INTERVAL_SECONDS,
        help="seconds",
    )
