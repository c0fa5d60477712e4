"""Tests for lossless WARC round trips and for reading third-party or corrupt packages.

All pages and corrupt files are synthetic.
"""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tarmac.llm import plans, warc_reader, warc_writer
from tarmac.llm.warc_reader import list_packages, read_records
from tarmac.llm.warc_writer import write_packages
from tarmac.llm.zip_ranges import iter_members
from tests.llm.samples import (
    sort_rows,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(body):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d" % len(body)
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, body)


def index_line(filename, offset, length):
    return f"key 2024 {json.dumps({'filename': filename, 'offset': offset, 'length': length})}\n"


def make_zip(contents, deflated=(), comment=b""):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.comment = comment
        for name, content in contents.items():
            zip_file.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def expected_digest_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_sample_pages_round_trip(spark, sample_dir):
    expected = [
        expected_digest_row(*page)
        for page in read_stored_rows(sample_dir, "pages", "page_id", "html")
    ]
    assert rows(plans.archived_pages(spark, sample_dir)) == sorted(expected)


def test_deduplicates_large_payloads_keeping_max_page_id(spark, tmp_path, as_if_large):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [(n, large, 900) for n in [None, *range(300)]]
    pages += [(900, large, None)] * 2 + [(901, small, None), (902, small, None)]
    pages += [
        (903, None, None),
        (904, "", None),
        (905, warc_like, None),
        (None, "only", None),
    ]
    pages_df = spark.createDataFrame(
        [(n, None, html) for n, html, _ in pages], PAGES_SCHEMA
    )
    with_conflicting_columns(pages_df).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = plans.archived_pages(spark, str(tmp_path))
    assert rows(result_df) == sort_rows(expected_digest_row(*page) for page in pages)


def test_packages_are_valid_zip_files_with_correct_index_offsets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc_writer, "PACKAGE_BYTES", 6000)
    monkeypatch.setattr(warc_reader, "RANGE_BYTES", 2000)
    pages = [
        (n, f"https://www.site.example/ä {n}\r\nX: y", random_text(n, 100))
        for n in range(60)
    ]
    write_packages(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        str(output_dir := tmp_path / "an archive"),
    )

    assert len(files := list(output_dir.glob("*.wacz"))) > 8
    for zip_file in map(zipfile.ZipFile, files):
        assert zip_file.testzip() is None
        archive = zip_file.read("archive/data.warc.gz")
        for line in zip_file.read("indexes/index.cdxj").decode().splitlines():
            key, _, entry = line.split(" ", 2)
            entry = json.loads(entry)
            actual = gzip.decompress(
                archive[int(entry["offset"]) :][: int(entry["length"])]
            )
            assert key.startswith("example,site)/") and entry["url"].encode() in actual

    actual = read_records(list_packages(spark, str(output_dir)))
    assert rows(actual, "page_id", "url", "payload") == sorted(
        (str(n), f"https://www.site.example/ä%20{n}%0D%0AX:%20y", html.encode())
        for n, _, html in pages
    )


@pytest.mark.parametrize("zip64_from", [5, 2**31])
def test_locates_members_in_standard_and_zip64_central_directories(
    monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"1", "größer/b.warc": b"PK\x05\x06" * 40, "empty": b""}
    data = make_zip(contents, comment=b"PK\x05\x06" + b"\x07" * 40)
    assert (b"PK\x06\x06" in data) == (zip64_from == 5)
    members = iter_members(pa.BufferReader(data))
    assert {
        member.name: data[member.offset :][: member.stored_bytes] for member in members
    } == contents


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    first, second = (gzip.compress(record(body)) for body in (b"one", b"two"))
    index = index_line("a.warc.gz", 0, len(first)) + index_line(
        "a.warc.gz", len(first) + 4, len(second)
    )
    packages = {
        "indexed.wacz": make_zip(
            {
                "archive/a.warc.gz": first + b"junk" + second,
                "indexes/deflated.cdxj": index,
                "indexes/again.cdx.gz": gzip.compress(b"!meta 0 {}\n" + index.encode()),
            },
            deflated=["indexes/deflated.cdxj"],
        ),
        "unindexed.zip": make_zip(
            {
                "b.warc": record(b"three") * 2,
                "c.warc": record(b"four"),
                "notes.txt": b"-",
            },
            deflated=["c.warc"],
        ),
        "empty.zip": make_zip({}),
        "no directory.zip": make_zip({"b.warc": record(b"lost")})[:-10],
        "cut record.zip": make_zip({"b.warc": record(b"five") + record(b"lost")[:-6]}),
        "bad gzip.zip": make_zip({"b.warc.gz": first[:12] + b"\xff" * 40}),
        "bad index.zip": make_zip(
            {"b.warc": b"", "i.cdxj": index_line("b.warc", 5, 5)}
        ),
    }
    for name, data in packages.items():
        (tmp_path / name).write_bytes(data)

    paths_df = list_packages(spark, str(tmp_path))
    records = read_records(
        paths_df.union(paths_df).union(spark.sql("SELECT NULL"))
    ).collect()
    expected_payloads = [b"five", b"four", b"one", b"three", b"three", b"two"]
    assert sorted(row.payload for row in records if not row.error) == expected_payloads
    assert sorted(row.package.rpartition("/")[2] for row in records if row.error) == [
        "bad gzip.zip",
        "bad index.zip",
        "cut record.zip",
        "no directory.zip",
    ]


def test_empty_input(spark, tmp_path):
    packages_df = write_packages(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
    )
    assert packages_df.isEmpty() and read_records(packages_df).isEmpty()
