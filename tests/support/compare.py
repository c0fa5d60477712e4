"""Helpers for comparing results regardless of row order."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(pattern)).create_view(table_path.stem)
    return connection


def assert_same_as_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    actual = Counter(tuple(map(_normalize_value, row)) for row in actual)
    expected = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalize_value(value):
    """Make NaNs compare equal and round floats to 36 bits, since sums depend on addition order."""
    if isinstance(value, float):
        if not math.isfinite(value):
            return repr(value)
        mantissa, exponent = math.frexp(value)
        return math.ldexp(math.floor(mantissa * 2**36 + 0.5), exponent - 36)
    return value.timestamp() if isinstance(value, datetime) else value
