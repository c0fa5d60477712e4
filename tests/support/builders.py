"""Builders for small test inputs. All airports, countries and publishers here are fictional."""

import csv
import io
import json
import warnings
import zipfile
from datetime import datetime, timedelta, timezone

from tarmac import AIRPORTS, schemas

START = datetime(2024, 3, 14, tzinfo=timezone.utc)

LABELS = [field.label for field in AIRPORTS.raw_fields]
BASE_RECORD = {
    "id": "1",
    "name": "Alder Field",
    "city": "Alder",
    "country": "Northland",
    "iata": "ALD",
    "icao": "XALD",
    "latitude": "51.4706",
    "longitude": "-0.5",
    "altitude": "83",
    "timezone": "0",
    "dst": "E",
    "database_timezone": "Etc/UTC",
    "type": "airport",
    "source": "fixture",
}


def record(**changes):
    """Build a raw record keyed by the feed's field names, applying `changes` to valid defaults."""
    return dict(zip(LABELS, (BASE_RECORD | changes).values(), strict=True))


def make_message(offset, partition=0, *, hours=0.0, value=..., key=..., **changes):
    """Build a message log row. `value` defaults to `record(**changes)` serialized as JSON bytes."""
    fields = record(**changes)
    value = json.dumps(fields).encode() if value is ... else value
    key = str(fields["Airport ID"]).encode() if key is ... else key
    return partition, offset, "updates", START + timedelta(hours=hours), key, value


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES_SCHEMA)


def make_raw_records_df(spark, records):
    rows = [(index, *fields.values()) for index, fields in enumerate(records)]
    return spark.createDataFrame(rows, schemas.RECORDS_SCHEMA)


def make_airport(airport_id, **values):
    """Build a lookup table row. Unspecified columns are null."""
    return tuple(
        ({"airport_id": airport_id} | values).get(name) for name in AIRPORTS.columns
    )


def make_airports_df(spark, rows):
    return spark.createDataFrame(rows, AIRPORTS.schema)


def csv_bytes(records, header=LABELS, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as zf:
        for name, content in members:
            zf.writestr(name, content)
    return buffer.getvalue()


def files(spark, *contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "file_id long, file_bytes binary"
    )
