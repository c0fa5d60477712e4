import json
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from tarmac import AIRPORTS, schemas
from tarmac.analysis.history import table_as_of
from tarmac.jobs.setup import SqlDatabase
from tarmac.sinks import jdbc_table
from tarmac.sinks.parquet_table import ParquetTable
from tarmac.sinks.parts import PartFolder
from tests.support.builders import START, make_airports_df, messages, record
from tests.support.compare import rows


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), AIRPORTS.schema, AIRPORTS.key)


@pytest.fixture
def report(spark, tmp_path):
    return PartFolder(spark, tmp_path / "report")


def make_corrections_df(spark, *corrections):
    """Build a corrections DataFrame from (hours after START, payload) tuples."""
    correction_rows = [
        (index, START + timedelta(hours=hours), json.dumps(payload))
        for index, (hours, payload) in enumerate(corrections)
    ]
    return spark.createDataFrame(correction_rows, schemas.CORRECTIONS_SCHEMA)


def names(table):
    return dict(rows(table.read(), "airport_id", "name"))


def test_table_as_of_rejects_naive_datetime(spark):
    with pytest.raises(ValueError):
        table_as_of(
            make_airports_df(spark, []), messages(spark, []), datetime(2024, 3, 16)
        )


@pytest.mark.parametrize(
    "existing, statements", [("old", ['CREATE DATABASE "hub"']), ("hub", [])]
)
def test_creates_postgresql_database_only_if_absent(
    spark, monkeypatch, existing, statements
):
    mock_connect = Mock()
    catalogs = mock_connect.return_value.getMetaData().getCatalogs()
    catalogs.next.side_effect, catalogs.getString.return_value = [True, False], existing
    monkeypatch.setattr(jdbc_table, "_connect", mock_connect)

    SqlDatabase("jdbc:postgresql://db.invalid:5432/hub?ssl=true").create_if_absent(
        spark
    )
    assert (
        mock_connect.call_args.args[1]
        == "jdbc:postgresql://db.invalid:5432/postgres?ssl=true"
    )
    execute_calls = mock_connect.return_value.createStatement().execute.call_args_list
    assert [call.args[0] for call in execute_calls] == statements
