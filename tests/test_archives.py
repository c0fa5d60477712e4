import hashlib
import random
import zipfile

import pytest

from tarmac.jobs.ingest import unpack
from tarmac.sources import folders
from tarmac.sources.archives import extract_csv_members
from tests.support import plain
from tests.support.builders import csv_bytes, files, record, zip_bytes
from tests.support.compare import rows


def test_unpack_confines_unsafe_member_paths_to_download_folder(spark, tmp_path):
    # Synthetic, deliberately malicious member names, including path traversal attempts.
    names = [
        "a/b.csv",
        "a",
        "../up.csv",
        "/root.csv",
        "a/../../x",
        "c:\\d",
        "n" * 300,
        "a//b.csv",
    ]
    downloads_df = files(spark, zip_bytes(*((name, name) for name in names)), b"plain")
    listing = unpack(downloads_df, "file_id", str(tmp_path / "out")).collect()

    rows_by_path = {tmp_path / "out" / "files" / row.path: row for row in listing}
    paths_on_disk = {path for path in tmp_path.rglob("*") if path.is_file()}
    assert set(rows_by_path) == {
        path for path in paths_on_disk if "listings" not in path.parts
    }
    assert len(rows_by_path) == len(names) + 1
    for path, row in rows_by_path.items():
        (download_dir,) = tmp_path.glob(f"out/files/{row.file_id}-*")
        assert path.resolve().is_relative_to(download_dir)
        assert path.read_text() == (row.member_name or "plain")
    assert list(tmp_path.glob("out/files/0-*/a/b.csv"))


def test_unpack_is_idempotent_and_stores_changed_download_separately(spark, tmp_path):
    for content in (b"first", b"first", b"second"):
        unpack(files(spark, content), "file_id", str(tmp_path))
    assert sorted(path.read_text() for path in tmp_path.glob("files/*/*")) == [
        "first",
        "second",
    ]


def test_archive_with_corrupt_member_is_marked_damaged_and_not_extracted(
    spark, tmp_path
):
    valid_zip = zip_bytes(
        ("good.csv", "fine"), ("bad.txt", "original"), compression=zipfile.ZIP_STORED
    )
    nested_zip = zip_bytes(("inner.zip", valid_zip), compression=zipfile.ZIP_STORED)
    # Synthetic, deliberately corrupted archives.
    downloads_df = files(
        spark,
        valid_zip.replace(b"original", b"tampered"),
        nested_zip[:-30],
        b"PK",
        valid_zip,
    )
    listing_df = unpack(downloads_df, "file_id", str(tmp_path))
    assert rows(listing_df.select("file_id", "status").distinct()) == [
        (0, "damaged"),
        (1, "damaged"),
        (2, "damaged"),
        (3, "extracted"),
    ]
    assert [folder.name[0] for folder in (tmp_path / "files").iterdir()] == ["3"]


def test_random_corruption_does_not_fail_extraction(spark):
    rng = random.Random(3)
    methods = [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA] * 200
    # Synthetic archives, each with one randomly overwritten byte.
    corrupted = [
        bytearray(zip_bytes(("é.csv", "a,b\n" * 50), compression=m)) for m in methods
    ]
    for data in corrupted:
        data[rng.randrange(2, len(data))] = rng.randrange(256)
    members = extract_csv_members(files(spark, *corrupted), ["file_id"]).collect()
    assert len(members) == len(corrupted)
    assert {row.file_bytes for row in members} == {None, b"a,b\n" * 50}


def test_large_download_is_streamed_and_members_are_chunked(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 100)
    records = [record(id=str(i), name="two\nlines") for i in range(2000)]
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "large").write_bytes(zip_bytes(("a.csv", csv_bytes(records))))
    downloads_df = folders.read_folder(spark, str(input_dir))
    assert rows(downloads_df, "file_bytes") == [(None,)]

    chunks = rows(
        extract_csv_members(downloads_df, ["file_path"], 5000),
        "records_before",
        "file_bytes",
    )
    assert max(len(chunk) for _, chunk in chunks) < 5500
    assert [row for _, chunk in chunks for row in plain.csv_records(chunk)] == records
    unpack(downloads_df, "file_path", str(tmp_path / "out"))
    assert [path.read_bytes() for path in tmp_path.glob("out/files/*/*")] == [
        csv_bytes(records)
    ]
