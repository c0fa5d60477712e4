"""Tests for retrying quarantined messages with repaired field names."""

import json

import pytest

from tarmac import AIRPORTS
from tarmac.jobs.retry import retry_quarantined
from tarmac.jobs.setup import SqlDatabase, set_up_table
from tarmac.operators.parsing import parse_with_repaired_names
from tarmac.sinks.jdbc_table import embedded_database
from tarmac.sinks.parquet_table import ParquetTable
from tests.support.builders import make_airport, make_message, messages, record
from tests.support.compare import rows

ALIASES = {"Id": "Airport ID"}


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, spark, tmp_path):
    if request.param == "parquet":
        yield ParquetTable(
            spark, str(tmp_path / "table"), AIRPORTS.schema, AIRPORTS.key
        )
    else:
        with embedded_database(spark) as url:
            yield set_up_table(spark, SqlDatabase(url))


def make_lowercase_message(offset, **overrides):
    fields = {name.lower(): value for name, value in record(**overrides).items()}
    return make_message(offset, value=json.dumps(fields).encode())


def test_prefers_exact_field_name_then_last_variant(spark):
    cases = {
        '{"Airport ID": "1", "id": "2"}': "1",
        '{"Airport ID": null, "id": "2"}': None,
        '{"airport id": "1", "﻿ID": 2}': "2",
        '{"ID": "1", "﻿Airport ID": "2", "Aırport ID": "3", " id": "4"}': "2",
        # Synthetic payloads, intentionally malformed.
        **dict.fromkeys(['{"id": "1"', '[{"id": "1"}]', '{"id": "1", "a": "\\q}', ""]),
    }
    messages_df = messages(
        spark, [make_message(n, value=text.encode()) for n, text in enumerate(cases)]
    )
    parsed_df = parse_with_repaired_names(messages_df, AIRPORTS, ALIASES)
    assert rows(parsed_df, "msg_offset", "raw_id") == list(enumerate(cases.values()))
