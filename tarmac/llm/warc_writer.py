"""Write web pages as WARC records in ZIP packages that use the WACZ layout.

Each package holds a CDXJ index and a WARC file stored without ZIP compression. Records are gzipped
individually, so a reader can fetch any record with a single range read.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex, when

from tarmac.llm.batches import iter_rows
from tarmac.llm.corpus import to_utf8_bytes
from tarmac.llm.zip_ranges import GZIP
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.session import materialize_as_parquet, resolve
from tarmac.tasks import Batches, resolve_filesystem

# A task rolls over to a new package once the records and index reach this size.
PACKAGE_BYTES = 128 * 2**20
MANIFEST_FOLDER = "manifest"
ARCHIVE_FILE = "data.warc.gz"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) in a new folder and return the package manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
    written as a response and its duplicates as revisits. Smaller payloads would save no space.

    The manifest is also written to the `MANIFEST_FOLDER` subfolder. Treat it as the source of
    truth, since a failed task may leave orphaned packages whose records were rewritten on retry.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Whitespace and control
    characters in URLs are percent-encoded. Every row produces a record. Rows that tie for the
    largest ID are all responses, and a null ID sorts lowest. Empty input produces no packages.
    """
    spark = pages.sparkSession
    _, folder = resolve(spark, folder)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = repartition_small_input(pages.select("page_id", "url", "html")).select(
        col("page_id").cast("long"),
        to_utf8_bytes("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
        unhex(sha2(to_utf8_bytes("html"), 256)).alias("content"),
    )
    duplicates = materialize_as_parquet(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    is_original = col("page_id").eqNullSafe(col("holder"))
    records = salted_join(
        payloads, duplicates, "content", struct("page_id", "url"), "left"
    ).select("page_id", "url", "payload", when(~is_original, col("holder")))

    def write_partition(batches: Batches) -> Batches:
        record_iter = (_serialise_record(warc_date, *row) for row in iter_rows(batches))
        for first_record in record_iter:
            package = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                package, chain([first_record], record_iter), warc_date
            )
            yield pa.record_batch({"package": [package], "n_records": [count]})

    manifest = records.mapInArrow(write_partition, "package string, n_records long")
    manifest.write.parquet(path := f"{folder}/{MANIFEST_FOLDER}")
    return spark.read.schema(manifest.schema).parquet(path)


def _serialise_record(
    warc_date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original_page_id: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build a WARC record and return its index entry and gzipped bytes."""
    digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
    decoded_url = url.decode(errors="replace") or "about:blank"
    target_uri = re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), decoded_url
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original_page_id is None:
        fields, block = {"WARC-Type": "response"}, block + payload
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(warc_date, original_page_id, digest),
        }
    fields |= {
        "WARC-Record-ID": _record_id(warc_date, page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    mime = "text/html" if original_page_id is None else "warc/revisit"
    entry = {"url": target_uri, "mime": mime, "status": "200", "digest": digest}
    return entry, zlib.compress(record, 1, GZIP)


def _record_id(warc_date: str, page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date} {page_id} {digest}')}>"


def _write_package(
    package: str, records: Iterable[tuple[dict, bytes]], warc_date: str
) -> int:
    """Write records until the package is full and return the record count.

    The package is written to a temporary file and then moved, so readers never see it incomplete.
    """
    filesystem, target_path = resolve_filesystem(package)
    parent, _, name = target_path.rpartition("/")
    temp_path, index = f"{parent}/.{name}.draft", []
    timestamp = re.sub(r"\D", "", warc_date)

    def iter_archive_chunks() -> Iterator[bytes]:
        offset = index_bytes = 0
        for entry, record in records:
            entry |= {
                "filename": ARCHIVE_FILE,
                "offset": str(offset),
                "length": str(len(record)),
            }
            index.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            yield record
            offset = offset + len(record)
            index_bytes = index_bytes + len(index[-1])
            if offset + index_bytes >= PACKAGE_BYTES:
                return

    filesystem.create_dir(parent)
    with (
        filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as output,
        zipfile.ZipFile(output, "w") as zip_file,
    ):
        resources = [
            _add_member(zip_file, f"archive/{ARCHIVE_FILE}", iter_archive_chunks())
        ]
        resources.append(_add_member(zip_file, "indexes/index.cdxj", sorted(index)))
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(descriptor))
    filesystem.move(temp_path, target_path)
    return len(index)


def _add_member(zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT key that replay tools use to look up a URL, e.g. `org,example)/page`."""
    host, _, path = url.lower().partition("#")[0].split("//", 1)[-1].partition("/")
    labels = quote(host, safe=":").removeprefix("www.").split(".")
    return f"{','.join(reversed(labels))})/{path}"
