import csv
import io
import json
import random

import pytest

from tarmac import AIRPORTS
from tarmac.jobs.publish import publish_files
from tarmac.sinks.messages import MessageFolder
from tarmac.sources import folders, large_csv
from tarmac.sources.csv_files import parse_blocks, split_into_blocks, read_raw_records
from tarmac.sources.folders import read_folder
from tarmac.sources.large_csv import iter_csv_chunks, split_large_files
from tests.support import plain
from tests.support.builders import csv_bytes, files, record
from tests.support.compare import rows


def read(spark, *contents, max_records=None):
    blocks_df = split_into_blocks(files(spark, *contents), max_records)
    records_by_file = [[] for _ in contents]
    for row in (
        parse_blocks(blocks_df, ["file_id"]).orderBy("file_id", "row_no").collect()
    ):
        records_by_file[row.file_id].append(row.record)
        assert row.row_no == len(records_by_file[row.file_id])
    return records_by_file


def random_file(rng):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = rng.choice(["\r\n", "\n", "\r"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
    writer.writerow(rng.choices(["a", "b", "A", " a", "", "x,\ny"], k=rng.randrange(5)))
    for _ in range(rng.randrange(12)):
        field_lengths = [rng.randrange(5) for _ in range(rng.randrange(6))]
        writer.writerow(
            "".join(rng.choices('ab,""\n\r \\é\U0001f6eb\u2028', k=n))
            for n in field_lengths
        )
    return (
        rng.choice([b"", b"\xef\xbb\xbf"])
        + buffer.getvalue().removesuffix("\n").encode()
    )


def test_distinguishes_empty_fields_from_missing_fields(spark):
    assert read(spark, b'a,b,c\n,"",\\N\n1\n1,2,3,4\n') == [
        [
            {"a": "", "b": "", "c": "\\N"},
            {"a": "1", "b": None, "c": None},
            {"a": "1", "b": "2", "c": "3"},
        ]
    ]


def test_parsing_matches_standard_library_on_random_files(spark):
    rng = random.Random(2)
    contents = [random_file(rng) for _ in range(400)]
    assert read(spark, *contents) == [plain.csv_records(data) for data in contents]


def test_empty_header_only_and_non_utf8_files_yield_no_records(spark):
    # The last file is synthetic, deliberately invalid UTF-8.
    assert read(spark, b"", b"\n\n", b"a,b", b"a,b\r\n\r\n", b"a\n\xe9\n") == [[]] * 5


def test_unbalanced_quote_does_not_affect_other_records(spark):
    assert read(spark, b'a,b\n5" wide,1\n2,3\n"open,4\n5,6') == [
        [
            {"a": a, "b": b}
            for a, b in [('5" wide', "1"), ("2", "3"), ('"open', "4"), ("5", "6")]
        ]
    ]


def test_parses_very_long_fields_and_records(spark):
    long_text = 'a "quoted",\nline ' * 50_000
    data = csv_bytes([{"a": long_text}], ["a"]) + b'"x",' * 100_000
    assert read(spark, data) == [[{"a": long_text}, {"a": "x"}]]


@pytest.mark.parametrize(
    "cap, kept", [(None, 2001), (0, 0), (1, 1), (1000, 1000), (5000, 2001)]
)
def test_max_records_keeps_first_n_records(spark, cap, kept):
    records = [{"a": f"two\nlines {i}"} for i in range(2001)]
    assert read(spark, csv_bytes(records, ["a"]), max_records=cap) == [records[:kept]]


def test_rejects_negative_max_records(spark):
    with pytest.raises(ValueError):
        read(spark, b"", max_records=-1)


def test_large_file_is_split_across_partitions(spark):
    records_df = read_raw_records(
        files(spark, csv_bytes([record()] * 20_000)), ["file_id"], AIRPORTS
    )
    partition_counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) <= 10_000


def test_read_folder_lists_each_file_once_including_empty_files(spark, tmp_path):
    contents = {
        "a b+c%20é.csv": b"1",
        "inner/empty é+ %.csv": b"",
        "inner/x=1.csv": b"2",
    }
    (tmp_path / "inner").mkdir()
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    assert rows(read_folder(spark, str(tmp_path)), "file_path", "file_bytes") == [
        (f"file:{tmp_path}/{name}", data) for name, data in contents.items()
    ]


@pytest.mark.parametrize("piece_bytes, cap", [(1, None), (17, None), (40, 3), (40, 0)])
def test_chunked_files_publish_same_records_as_whole_files(
    spark, tmp_path, monkeypatch, piece_bytes, cap
):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", piece_bytes)
    rng = random.Random(piece_bytes)
    # Synthetic edge cases: unescaped quotes, a trailing invalid UTF-8 byte, and only blank rows.
    edge_cases = [
        b'a,b\n5" wide,1"\n"x\n\ny",2\n' * 9,
        b"a\n" + b"1\n" * 40 + b"\xe9",
        b"a" + b"\n" * 99,
    ]
    contents = [*edge_cases, *(random_file(rng) for _ in range(60))]
    (tmp_path / "input").mkdir()
    for index, data in enumerate(contents):
        (tmp_path / "input" / f"{index:03} é%20.csv").write_bytes(data)

    chunks_df = split_large_files(
        read_folder(spark, str(tmp_path / "input")), piece_bytes
    )
    topic = MessageFolder(spark, str(tmp_path / "topic"))
    result = publish_files(chunks_df, ["file_path"], topic, max_records=cap)

    expected = [plain.csv_records(data) for data in contents]
    published = [
        json.loads(row.msg_value)
        for row in topic.read().orderBy("msg_offset").collect()
    ]
    assert chunks_df.count() > 1.5 * len(contents)
    assert published == [fields for records in expected for fields in records[:cap]]
    report_rows = rows(result.files, "file_path", "record_count", "status")
    assert [count for _, count, _ in report_rows] == list(map(len, expected))
    assert [status for *_, status in report_rows[:3]] == [
        "sent",
        "unreadable",
        "no_rows",
    ]


def test_oversized_record_marks_file_unreadable_without_raising(monkeypatch):
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 1000)
    unclosed_quote_csv = b'a\n"' + b"1\n" * 5000
    assert list(iter_csv_chunks(lambda: io.BytesIO(unclosed_quote_csv), 100)) == [
        (0, 0, None)
    ]
