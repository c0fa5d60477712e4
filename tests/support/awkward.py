"""A small synthetic dataset in which nearly every row is an edge case."""

import csv
import json
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from tarmac.analysis.timings import BATCH_METRIC, UPSERT_METRIC
from tests.support.builders import (
    LABELS,
    START,
    make_airport,
    csv_bytes,
    make_message,
    record,
    zip_bytes,
)

COUNTRIES = (
    ["Northland"] * 9
    + ["Étoile"] * 6
    + ["northland ", "Nortland", "Etoile", "\U0001f6eb"]
)
COUNTRIES += ["Ａland", "", " ", "Unknown", "\\N"]
EDGE_CASE_VALUES = {
    "id": ["007", "7.9", " +7\t", "-3", ".5", "", "abc", "1e3", "2147483648", None],
    "name": [
        "",
        " ",
        'Comma, "Quote"\nBreak',
        "n" * 256,
        "\U0001f6eb" * 255 + "  ",
        "a\0b",
        None,
    ],
    "city": ["", "\\N", "Alder ", None],
    "iata": ["\\N", "ABCDEFGHIJ  ", "ABCDEFGHIJK"],
    "latitude": ["NaN", "-inf", "999", "1e50", "5.", "north", "0.0", "-0.0"],
    "altitude": ["-12.7", "1e3", "120 ft", "-2147483648", "\\N"],
    "source": ["", "other", "s" * 300, None],
}


def generate_tables(seed=0):
    rng = random.Random(seed)
    csv_files = _generate_csv_files(rng)
    return {
        "airport_messages": _messages(rng),
        "airport_files": _as_downloads(csv_files),
        "airport_archives": _as_downloads(_generate_archives(csv_files)),
        "airport_records": [
            (n - 5, *record(**_changes(rng)).values()) for n in range(200)
        ],
        "airport_lookup": _generate_lookup(rng),
        "airport_corrections": _generate_corrections(rng),
        "batch_timings": _generate_timings(rng),
        "orders": _generate_orders(rng),
    }


def _changes(rng):
    overrides = {
        "id": "7" if rng.random() < 1 / 3 else str(rng.randrange(60)),
        "country": rng.choice(COUNTRIES),
        "altitude": rng.choice(["83", "83", "84"]),
    }
    for field in rng.sample(sorted(EDGE_CASE_VALUES), rng.choice([0, 0, 0, 1, 2])):
        overrides[field] = rng.choice(EDGE_CASE_VALUES[field])
    return overrides


def _messages(rng):
    valid_json = json.dumps(record()).encode()
    # Deliberately malformed or unusual synthetic payloads.
    edge_payloads = [
        None,
        b"",
        b"[]",
        b"42",
        b"{}",
        b"\xff\xfe",
        valid_json[:-20],
        b"[" + valid_json + b"]",
    ]
    edge_payloads += [
        valid_json.lower(),
        valid_json[:-1] + b', "Name": "Second", "Runways": [1, 2], "": 0}',
    ]
    edge_payloads += [
        valid_json.replace(b'"83"', b"85"),
        valid_json[:-1] + b', "City": null}',
    ]
    rows = []
    for partition, offset in [(0, -130), (1, 2**40), (2, 0), (11, 60)]:
        for _ in range(150):
            offset += rng.choice([1, 1, 1, 1, 2, 63, 64, 65])
            overrides = (
                {"value": rng.choice(edge_payloads)} if rng.random() < 0.1 else {}
            )
            if rng.random() < 0.1:
                overrides["key"] = rng.choice([None, b"", b"unknown"])
            hours = rng.choice(
                [0, 23.99999, 24, 48, 24 * 9, 24 * 30, rng.uniform(0, 96)]
            )
            rows.append(
                make_message(
                    offset, partition, hours=hours, **overrides, **_changes(rng)
                )
            )
    rows += rng.choices(rows, k=100) + rows[:1] * 100
    rng.shuffle(rows)
    return rows


def _generate_csv_files(rng):
    def make_records(count):
        return [record(**_changes(rng)) for _ in range(count)]

    # Deliberately malformed or unusual synthetic CSV files.
    return [
        csv_bytes(make_records(1200)),
        b"\xef\xbb\xbf" + csv_bytes(make_records(9), quoting=csv.QUOTE_ALL),
        csv_bytes(make_records(9), [*reversed(LABELS), "Runways"])
        + b"\n\nshort,record\n\n",
        csv_bytes(make_records(9), LABELS[1:]),
        csv_bytes(make_records(3)) + b"5," * 20 + b'\r""\r \r6',
        b"Name,Airport ID,Name,,\nfirst,4,last\nfirst,4\nfirst",
        b"\nAirport ID\n1\n",
        csv_bytes([]),
        b"",
        b"Airport ID\n\xe9\n",
    ]


def _generate_archives(csv_files):
    multi_file_zip = zip_bytes(
        ("b/", b""),
        ("b/z.CSV", csv_files[1]),
        ("a.csv", csv_files[2]),
        ("notes.txt", csv_files[0]),
    )
    return [
        zip_bytes(("airports.csv", csv_files[3]), ("airports.csv", csv_files[0])),
        multi_file_zip,
        multi_file_zip[:-30],
        zip_bytes(),
        zip_bytes(("inner.zip", multi_file_zip)),
        csv_files[4],
        b"",
    ]


def _as_downloads(contents):
    return [
        (i * 10 - 10, "airports.csv", START, data) for i, data in enumerate(contents)
    ]


def _generate_lookup(rng):
    valid_coords = [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        (51.47, -0.5),
    ]
    invalid_coords = [
        (0.0, 0.0),
        (None, 1.0),
        (math.nan, 1.0),
        (91.0, 0.0),
        (1.0, math.inf),
    ]
    rows = []
    for airport_id in [-(2**40), *range(-5, 200, 2), 2**40]:
        latitude, longitude = rng.choice(valid_coords + invalid_coords)
        if (latitude, longitude) in valid_coords:
            latitude -= rng.choice([0, rng.uniform(0, 0.03)])
        string_fields = {
            "name": rng.choice(
                ["Alder Field", " alder field", "Birch", "Émile", "émile", None]
            ),
            "city": rng.choice(
                ["Alder", "ALDER", "Birch", "Cedar", "Dune", "", "\\N", None]
            ),
            "country": rng.choice([*COUNTRIES, None]),
            "iata": rng.choice(["ALD", "ald ", "é", "É", " \\N", "\\n", "", None]),
            "icao": rng.choice(
                [f"X{rng.randrange(40)}", f"x{rng.randrange(40)} ", "\\N", None]
            ),
            "timezone": rng.choice(["0", "-3.5", "\\N", None]),
            "database_timezone_type": rng.choice(["Etc/UTC", None]),
        }
        rows.append(
            make_airport(
                airport_id, latitude=latitude, longitude=longitude, **string_fields
            )
        )
    return rows


def _generate_corrections(rng):
    edge_fields = [
        '"name": ""',
        '"name": null',
        '"airport_id": "7"',
        '"airport_id": 2147483648',
        '"altitude": 83.0',
        '"altitude": 1e2',
        '"altitude": -2147483648',
        '"latitude": 51',
        '"latitude": 0.1234567890123456789',
        '"longitude": -1.5e1',
        '"longitude": "1.5"',
        '"city": ["Alder"]',
        '"dst": true',
        '"timezone": 2',
        '"iata": "ABCDEFGHIJ   "',
        '"iata": "ABCDEFGHIJK"',
        '"source": "a\\u0000"',
        '"Country": "x"',
        '"remark": null',
        '"database_timezone_type": "Etc/UTC"',
    ]
    # Deliberately malformed synthetic payloads.
    payloads = [None, "", " ", "[]", "null", "7", "{}"]
    payloads += ['{"airport_id": 1, "na', '{"airport_id": 1} {}']
    payloads += [
        '{"airport_id": 1, "name": "A"} junk',
        '[{"airport_id": 1, "name": "A"}]',
    ]
    for _ in range(150):
        fields = [
            f'"airport_id": {rng.randrange(50)}',
            f'"name": "Fix {rng.randrange(9)}"',
        ]
        payloads.append(
            "{" + ", ".join(fields + rng.sample(edge_fields, rng.randrange(3))) + "}"
        )
    timestamps = [START + timedelta(hours=hours) for hours in (0, 24, 48, 24 * 30)]
    return [(i, rng.choice(timestamps), payload) for i, payload in enumerate(payloads)]


def _generate_timings(rng):
    rows = [
        (
            sample_id,
            rng.randrange(3),
            rng.randrange(8),
            rng.choice(
                [BATCH_METRIC, UPSERT_METRIC, UPSERT_METRIC, BATCH_METRIC.upper()]
            ),
            START + timedelta(hours=rng.choice([0, 23.99999, 24, rng.uniform(0, 400)])),
            rng.choice([None, -1, 0, rng.randrange(1000)]),
            rng.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 0.005, 10.0, 60.0, rng.random()]
            ),
        )
        for sample_id in [*range(-100, 200), 2**62]
    ]
    return rows + rng.choices(rows, k=80)


def _generate_orders(rng):
    strings = ["F", "F", "", "1234567890  ", "12345678901", "a\0", None]
    return [
        (
            rng.choice([None, *range(20)]),
            n,
            *map(rng.choice, (strings, [None, 1.5], strings)),
        )
        for n in range(200)
    ]
