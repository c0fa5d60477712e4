"""Ingestion jobs that unpack downloads, or set up the table and publish their records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.jobs.publish import PublishResult, publish_downloads
from tarmac.jobs.setup import DEFAULT_TABLE, Database, set_up_table
from tarmac.sinks.messages import MessageLog
from tarmac.sinks.parts import PartFolder
from tarmac.sources.archives import unpack_to_folder


def ingest(
    downloads: DataFrame,
    origin: Sequence[str],
    database: Database,
    destination: MessageLog,
    report: PartFolder,
    *,
    table: str = DEFAULT_TABLE,
    **options: Any,
) -> PublishResult:
    """Create the lookup table if it doesn't exist, and publish every CSV record in the downloads.

    Args:
        origin: The columns that identify and order the downloads.
        report: The output folder for one summary row per download, even one with no records.
        options: Keyword arguments passed to `publish_files`.
    """
    set_up_table(downloads.sparkSession, database, table)
    result = publish_downloads(downloads, origin, destination, **options)
    report.append(summarise_by_download(result, origin))
    return result


def summarise_by_download(result: PublishResult, origin: Sequence[str]) -> DataFrame:
    """Sum the record and sent message counts over each download's archive members."""
    return result.files.groupBy(*origin, "download_status").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("messages_sent").alias("messages_sent"),
    )


def unpack(downloads: DataFrame, id_column: str, output_dir: str) -> DataFrame:
    """Unpack each download into a folder under `output_dir`/files, and return the manifest."""
    manifest_folder = PartFolder(downloads.sparkSession, f"{output_dir}/listings")
    part = manifest_folder.append(
        unpack_to_folder(downloads, id_column, f"{output_dir}/files")
    )
    return manifest_folder.read([part])
