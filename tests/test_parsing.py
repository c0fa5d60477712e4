import json
import math
import random

import pytest
from pyspark.sql.functions import col

from tarmac import AIRPORTS, Kind
from tarmac.functions.casts import lenient_cast
from tarmac.functions.text import decode_utf8
from tarmac.operators.parsing import member_names, parse_values
from tests.support import plain
from tests.support.builders import make_message, messages, record
from tests.support.compare import assert_same_rows, rows

INTEGER_CASES = {
    "007": 7,
    "+7": 7,
    " 7\t": 7,
    "12.7": 12,
    "-12.7": -12,
    "7.": 7,
    ".5": 0,
    ".": 0,
    "-.9": 0,
    "-2147483648.9": -(2**31),
    "0" * 40 + "1": 1,
    **dict.fromkeys([None, "", " ", "+", "1e3", "1.2.3", "120 ft", "\\N", "7\0", "٧"]),
    "2147483648": None,
}
FLOAT_CASES = {
    "51.4706": 51.47060012817383,
    " -1e2\n": -100.0,
    "5.": 5.0,
    "+.5": 0.5,
    "1e50": math.inf,
    "-INF": -math.inf,
    "+infinity": math.inf,
    "nan": math.nan,
    "-NaN": math.nan,
    **dict.fromkeys(["", ".", "e5", "1,5", "north", "\\N", "1\0", None]),
}


def cast_all(spark, texts, kind):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return df.select("text", lenient_cast(col("text"), kind)).collect()


def parse(spark, *values):
    messages_df = messages(
        spark,
        [make_message(offset, value=value) for offset, value in enumerate(values)],
    )
    return (
        parse_values(messages_df, AIRPORTS)
        .orderBy("msg_offset")
        .select(*AIRPORTS.raw_columns)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "kind, expected", [(Kind.INT32, INTEGER_CASES), (Kind.FLOAT32, FLOAT_CASES)]
)
def test_lenient_casts(spark, configure, ansi, kind, expected):
    configure("spark.sql.ansi.enabled", ansi)
    assert_same_rows(cast_all(spark, expected, kind), expected.items())


@pytest.mark.parametrize(
    "kind, cast", [(Kind.INT32, plain.integer), (Kind.FLOAT32, plain.float32)]
)
def test_lenient_casts_match_reference_on_random_strings(spark, kind, cast):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0112399..+-e \t", k=rng.randrange(12)))
        for _ in range(4000)
    }
    assert_same_rows(
        cast_all(spark, texts, kind), [(text, cast(text)) for text in texts]
    )


def test_json_keys_match_exactly_and_last_duplicate_wins(spark):
    value = b'{"Airport ID": 7, "name": "x", "City": "a", "City": "", "DST": true, "Type": [1, 2]}'
    (parsed,) = parse(spark, value)
    non_null_fields = {
        name: text for name, text in parsed.asDict().items() if text is not None
    }
    assert non_null_fields == {
        "raw_id": "7",
        "raw_city": "",
        "raw_dst": "true",
        "raw_type": "[1,2]",
    }


def test_escaped_strings_round_trip(spark):
    fields = record(name='Ünï, "q"\n\\N \U0001f6eb\0', city=" ")
    escaped, literal = (
        json.dumps(fields, ensure_ascii=flag).encode() for flag in (True, False)
    )
    assert parse(spark, escaped, literal) == [tuple(fields.values())] * 2


def test_malformed_or_non_object_json_parses_to_nulls(spark):
    valid_json = json.dumps(record()).encode()
    # Synthetic payloads, intentionally malformed.
    malformed = [
        None,
        b"null",
        b"7",
        b"\xff\xfe",
        b"[" + valid_json + b"]",
        b'{"Name": "a", "City": NaN}',
    ]
    malformed += [
        b'{"Name": "a", "City": "b\\q, "DST": "c"}',
        *(valid_json[:n] for n in range(len(valid_json))),
    ]
    assert set(parse(spark, *malformed)) == {(None,) * 14}

    messages_df = messages(spark, [make_message(0, value=value) for value in malformed])
    assert set(rows(messages_df.select(member_names(col("msg_value"))).distinct())) == {
        (None,)
    }


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic byte sequences, intentionally invalid UTF-8.
    samples = [
        b"a\xffb",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    rng = random.Random(12)
    byte_pool = b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5"
    samples += [bytes(rng.choices(byte_pool, k=rng.randrange(7))) for _ in range(5000)]
    df = spark.createDataFrame([(data,) for data in samples], "data binary")
    expected = [data.decode(errors="replace") for data in samples]
    assert [row[0] for row in df.select(decode_utf8(col("data"))).collect()] == expected
    parsed = parse(spark, *(b'{"Name": "' + data + b'"}' for data in samples))
    assert [row.raw_name for row in parsed] == expected
