import pytest
from pyspark.sql.functions import col

from tarmac import AIRPORTS
from tarmac.operators.validation import (
    accepted_rows,
    error_labels,
    validate_records,
    validate_raw,
)
from tests.support.builders import make_raw_records_df, record
from tests.support.compare import rows

RAW_CASES = [
    ({}, []),
    ({"id": "007", "altitude": "-12.7"}, []),
    ({"latitude": "999", "longitude": "NaN"}, []),
    ({"name": " ", "city": "", "iata": "\\N"}, []),
    ({"database_timezone": None, "type": None}, []),
    ({"iata": "ABCDEFGHIJ  ", "icao": "\U0001f6eb" * 10}, []),
    ({"id": "2147483648"}, ["airport_id:null"]),
    ({"country": None}, ["country:null"]),
    ({"name": "", "altitude": "x"}, ["altitude:null", "name:empty"]),
    ({"iata": "ABCDEFGHIJK", "dst": "ABCDEFGHIJ\t"}, ["dst:width", "iata:width"]),
    ({"source": "a\0"}, ["source:width"]),
]

JSON_CASES = {
    '{"airport_id": 1, "name": "A"}': [],
    ' {"airport_id": -0, "name": "A", "latitude": 5, "longitude": 1e400}\n': [],
    '{"airport_id": "x", "name": "A", "airport_id": 1}': [],
    "{}": ["airport_id:required", "name:required"],
    '{"airport_id": "1", "name": ""}': ["airport_id:type", "name:empty"],
    '{"airport_id": 1.0, "name": 5}': ["airport_id:type", "name:type"],
    '{"airport_id": 99999999999999999999, "name": null}': [
        "airport_id:type",
        "name:null",
    ],
    '{"airport_id": 1, "name": "A", "Name": null, "": 1}': [":unknown", "Name:unknown"],
    '{"airport_id": 1, "name": "A", "latitude": true, "city": {}}': [
        "city:type",
        "latitude:type",
    ],
    '{"airport_id": 1, "name": "A", "dst": "12345678901"}': ["dst:width"],
    '{"airport_id": 1e2, "name": "A", "latitude": "5"}': [
        "airport_id:type",
        "latitude:type",
    ],
    '{"airport_id": 1, "name": "A", "extra": {"a": 1, "a": 2}}': ["extra:unknown"],
    '{"airport_id": 1, "name": "\\\\\\"", "city": {"a": 1, "a": 2}, "city": "ok"}': [],
    # Synthetic JSON strings, intentionally malformed.
    '{"airport_id": 1, "name": "A"},{}] junk': [":malformed"],
    '{"airport_id": 1, "name": "A"},{}]} junk': [":malformed"],
    '{"airport_id": 1, "name": "A", "city": "\\q}': [":malformed"],
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "[{}]",
            "{},{}",
            "{}]",
            "{} x",
            '{"a": 1,}',
            '{"a": NaN}',
            "{'a': 1}",
        ],
        [":malformed"],
    ),
}


def with_error_labels(validated_df):
    return validated_df.withColumn("errors", error_labels(col("errors")))


def test_validates_raw_records(spark):
    validated_df = validate_raw(
        make_raw_records_df(spark, [record(**case) for case, _ in RAW_CASES]), AIRPORTS
    )
    assert rows(with_error_labels(validated_df), "record_id", "accepted", "errors") == [
        (record_id, not errors, errors)
        for record_id, (_, errors) in enumerate(RAW_CASES)
    ]


def test_accepted_records_conform_to_table_schema(spark):
    validated_df = validate_raw(
        make_raw_records_df(spark, [record(iata="ABCDEFGHI   ")]), AIRPORTS
    )
    accepted_df = accepted_rows(validated_df, AIRPORTS)
    assert accepted_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in AIRPORTS.schema
    ]
    assert rows(accepted_df, "iata", "latitude", "database_timezone_type") == [
        ("ABCDEFGHI ", 51.47060012817383, None)
    ]


@pytest.mark.parametrize(
    "columns, errors",
    [
        ("1 AS airport_id, 'A' AS name", []),
        ("1 AS airport_id, 'A' AS name, 5 AS latitude, 0 AS arrival", []),
        ("1 AS airport_id", ["name:required"]),
        ("2147483648 AS airport_id, 'A' AS name", ["airport_id:type"]),
        (
            "1 AS airport_id, 5 AS name, '83' AS altitude",
            ["altitude:type", "name:type"],
        ),
        ("1 AS airport_id, 'A' AS name, NULL AS city", ["city:null"]),
        ("1 AS airport_id, 'A' AS name, array(1) AS latitude", ["latitude:type"]),
        ("1 AS airport_id, 'A' AS name, 2 AS runways", ["runways:unknown"]),
    ],
)
def test_validates_typed_records(spark, columns, errors):
    validated_df = validate_records(
        spark.sql(f"SELECT {columns}"), AIRPORTS, carried=["arrival"]
    )
    assert rows(with_error_labels(validated_df), "accepted", "errors") == [
        (not errors, errors)
    ]
    assert accepted_rows(validated_df, AIRPORTS).count() == (not errors)
