import json
import os

import pytest
from tarmac.analysis.feed_health import find_offset_gaps
from tarmac.jobs.ingest import ingest
from tarmac.jobs.publish import publish_files
from tarmac.jobs.setup import SparkDatabase, set_up_table
from tarmac.plans import publishing
from tarmac.sinks.messages import MessageFolder
from tarmac.sources.tables import Tables
from tests.support import plain
from tests.support.builders import csv_bytes, files, record
from tests.support.compare import rows

OLD_TIMESTAMP = 1_000_000_000


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(spark, tmp_path):
    return MessageFolder(spark, str(tmp_path / "topic"))


def records_in_downloads(spark, data_dir):
    """Yield (archive_id, member_name, row_no, record) tuples in publish order."""
    for download in Tables(spark, data_dir).archives().orderBy("archive_id").collect():
        status, members = plain.unpack_download(download.file_bytes)
        for name in sorted(members):
            if status == "plain" or name.lower().endswith(".csv"):
                for row_no, fields in enumerate(
                    plain.csv_records(members[name]), start=1
                ):
                    yield download.archive_id, name, row_no, fields


def names_in_order(topic):
    return [
        json.loads(m.msg_value)["Name"]
        for m in topic.read().orderBy("msg_offset").collect()
    ]


def test_equivalent_id_formats_map_to_same_partition(spark, topic):
    id_variants = ["7", "007", "+7", " 7", "7.0", "7.9"]
    data = csv_bytes([record(id=raw_id) for raw_id in id_variants])
    publish_files(files(spark, data), ["file_id"], topic)
    published = topic.read().collect()
    assert {m.msg_key.decode() for m in published} == set(id_variants)
    assert len({m.msg_partition for m in published}) == 1


def test_publish_reports_status_of_every_file(spark, topic):
    # The last file is synthetic and intentionally invalid UTF-8.
    contents = (
        csv_bytes([record()] * 3),
        csv_bytes([record()] * 2),
        csv_bytes([]),
        b"\xff",
    )
    result = publish_files(files(spark, *contents), ["file_id"], topic, max_records=2)
    assert (
        result.messages_sent,
        result.files_without_records,
        result.files_over_cap,
    ) == (4, 2, 1)
    assert rows(
        result.files, "file_id", "status", "record_count", "messages_sent", "over_cap"
    ) == [
        (0, "sent", 3, 2, True),
        (1, "sent", 2, 2, False),
        (2, "no_rows", 0, 0, False),
        (3, "unreadable", 0, 0, False),
    ]
    assert topic.read().count() == 4


def test_publish_without_messages_writes_nothing(spark, topic, tmp_path):
    publish_files(
        files(spark, csv_bytes([record()]), b""), ["file_id"], topic, max_records=0
    )
    assert not (tmp_path / "topic").exists()


def test_offsets_keep_increasing_after_messages_expire(spark, topic, tmp_path):
    for name in ("a", "b"):
        topic.expire()
        publish_files(
            files(spark, csv_bytes([record(name=name)] * 2)), ["file_id"], topic
        )
    assert names_in_order(topic) == ["b", "b"] and rows(topic.read(), "msg_offset") == [
        (2,),
        (3,),
    ]
    assert len(list(tmp_path.glob("topic/*/part-*.sent"))) == 1


def test_message_folder_has_offset_gaps_only_for_lost_messages(
    spark, sample_dir, topic
):
    for _ in range(2):
        publish_files(Tables(spark, sample_dir).files(), ["file_id"], topic)
    remaining_df = topic.read().filter(
        "msg_offset NOT BETWEEN 60 AND 199 AND msg_offset <> 5000"
    )
    gaps = rows(find_offset_gaps(remaining_df, shared_offsets=True))
    assert gaps == [(None, 60, 199, 140), (None, 5000, 5000, 1)]
