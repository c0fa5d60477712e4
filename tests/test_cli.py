import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tarmac import schemas
from tarmac.cli import main
from tarmac.sinks.jdbc_table import embedded_database
from tarmac.sinks.messages import MessageFolder
from tarmac.sinks.parts import PartFolder
from tarmac.sources import folders
from tarmac.streaming.monitors import DailyHistograms
from tests.support.builders import (
    START,
    csv_bytes,
    make_raw_records_df,
    record,
    zip_bytes,
)
from tests.support.compare import rows


@pytest.fixture
def tarmac(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout lines."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture(params=["catalog", "sql"])
def table_options(request, spark, tmp_path):
    if request.param == "catalog":
        yield [
            "--database",
            "from_the_command_line",
            "--location",
            tmp_path / "database",
        ]
    else:
        with embedded_database(spark) as url:
            yield ["--database", url]


def make_folder(path, **contents):
    path.mkdir()
    for name, data in contents.items():
        (path / name).write_bytes(data)
    return path


def test_end_to_end_pipeline_from_downloads_to_chart(
    spark, tarmac, tmp_path, table_options
):
    records = [
        record(id=1),
        record(id=2),
        record(id=3, country="Étoile"),
        record(name=""),
    ]
    csv_data = csv_bytes(records)
    downloads_dir = make_folder(
        tmp_path / "downloads", first=zip_bytes(("a.csv", csv_data)), second=b""
    )
    log_dir = tmp_path / "log"
    job_dir = tmp_path / "job"
    snapshot_dir = tmp_path / "snapshot"

    def get_top_countries():
        return [
            (line.split()[1], int(line.split()[-1]))
            for line in tarmac("top", *table_options)
        ]

    tarmac("setup", *table_options)
    tarmac(
        "ingest",
        downloads_dir,
        log_dir,
        "--report",
        tmp_path / "report",
        *table_options,
    )
    assert rows(PartFolder(spark, tmp_path / "report").read(), "messages_sent") == [
        (0,),
        (4,),
    ]
    tarmac(
        "consume",
        log_dir,
        "--folder",
        job_dir,
        "--snapshot",
        snapshot_dir,
        *table_options,
    )
    assert get_top_countries() == [("'Northland'", 2), ("'Étoile'", 1)]
    assert tarmac("recover", "--folder", job_dir, *table_options) == ["Recovered:"]
    metric_lines = tarmac(
        "metrics",
        "--accounts",
        tmp_path / "report",
        "--folder",
        job_dir,
        *table_options,
    )
    assert {
        'airport_country_count{country="Northland"} 2',
        "db_upsert_time_seconds_count 1",
        "messages_sent_total 4",
    } <= set(metric_lines)

    make_raw_records_df(spark, [record(id=3)]).write.parquet(str(tmp_path / "records"))
    correction = (0, START, json.dumps({"airport_id": 1, "name": "Corrected"}))
    spark.createDataFrame([correction], schemas.CORRECTIONS_SCHEMA).write.parquet(
        str(tmp_path / "fixes")
    )
    tarmac(
        "load",
        tmp_path / "records",
        "--report",
        tmp_path / "bad records",
        *table_options,
    )
    tarmac(
        "correct",
        tmp_path / "fixes",
        "--report",
        tmp_path / "bad fixes",
        *table_options,
    )
    tarmac("snapshot", snapshot_dir, *table_options)
    assert rows(PartFolder(spark, snapshot_dir).read_newest()) == [
        ("Northland", 2),
        ("Unknown", 1),
    ]

    tarmac("backfill", log_dir, *table_options)
    tarmac("compact", *table_options)
    assert get_top_countries() == [("'Northland'", 2), ("'Étoile'", 1)]


def test_unreadable_table_leaves_snapshot_unchanged(
    spark, tarmac, tmp_path, table_options
):
    snapshot = PartFolder(spark, tmp_path / "snapshot")
    snapshot.append(spark.sql("SELECT 'Northland' AS country, 1L AS airport_count"))
    with pytest.raises((FileNotFoundError, Py4JJavaError, PySparkException)):
        tarmac("snapshot", snapshot.path, *table_options, "--table", "misspelt")
    assert rows(snapshot.read_newest()) == [("Northland", 1)]


def test_publish_watch_follow_and_retry_commands(spark, tarmac, tmp_path):
    input_dir = make_folder(
        tmp_path / "inbox", only=csv_bytes([record(), record(name="")])
    )
    log_dir = tmp_path / "log"
    run_options = "--report", tmp_path / "report", "--run-number", 7
    for _ in range(2):
        tarmac("publish", input_dir, log_dir, *run_options, "--max-records", 1)
    tarmac(
        "watch",
        input_dir,
        log_dir,
        "--folder",
        tmp_path / "watcher",
        "--max-message-bytes",
        999,
    )
    tarmac("follow", "quarantine", log_dir, "--folder", tmp_path / "follower")
    quarantined_df = PartFolder(spark, tmp_path / "follower" / "quarantine").read()
    assert rows(quarantined_df, "msg_offset") == [(2,)]
    table_args = "--database", "retried", "--location", tmp_path / "database"
    output_lines = tarmac(
        "retry",
        "--folder",
        tmp_path / "follower",
        "--alias",
        "Title",
        "Name",
        *table_args,
    )
    assert "|rejected|    1|" in output_lines


def test_commands_have_no_record_limit_by_default(spark, tarmac, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 1000)
    input_dir = make_folder(tmp_path / "in", only=csv_bytes([record()] * 12_000))
    log_dir = tmp_path / "log"
    table_args = "--database", "uncapped", "--location", tmp_path / "database"
    tarmac("ingest", input_dir, log_dir, "--report", tmp_path / "ingested", *table_args)
    tarmac("publish", input_dir, log_dir, "--report", tmp_path / "published")
    tarmac("watch", input_dir, log_dir, "--folder", tmp_path / "watcher")
    assert MessageFolder(spark, str(log_dir)).read().count() == 3 * 12_000


def test_unpack_command_extracts_archives(tarmac, tmp_path):
    downloads_dir = make_folder(
        tmp_path / "downloads", only=zip_bytes(("inner/a.csv", "content"))
    )
    tarmac("unpack", downloads_dir, tmp_path / "out")
    assert [path.read_text() for path in tmp_path.glob("out/files/*/inner/a.csv")] == [
        "content"
    ]


def test_histograms_command_buckets_deduplicated_timer_readings(
    spark, tarmac, tmp_path
):
    reading = (0, 0, 0, "a_timer", START, 1, 8.0)
    spark.createDataFrame([reading] * 2, schemas.TIMINGS_SCHEMA).write.parquet(
        str(tmp_path / "readings")
    )
    tarmac("histograms", tmp_path / "readings", "--folder", tmp_path / "job")
    buckets_df = DailyHistograms(spark, str(tmp_path / "job")).totals.read()
    assert [count for _, count in rows(buckets_df, "le", "cumulative_count")] == [
        0
    ] * 13 + [1, 1]
