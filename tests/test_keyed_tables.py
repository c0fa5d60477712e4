"""Test behaviour shared by the Parquet and JDBC keyed tables, then backend-specific behaviour."""

import math
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tarmac import AIRPORTS, Field, Kind, RecordSpec
from tarmac.jobs.setup import SparkDatabase, SqlDatabase, set_up_table
from tarmac.schemas import POSITION_SCHEMA
from tarmac.sinks import parquet_table
from tarmac.sinks.jdbc_table import JdbcTable, embedded_database
from tarmac.sinks.parquet_table import ParquetTable
from tests.support.builders import make_airport, make_airports_df
from tests.support.compare import rows
from tests.support.failures import inject_task_failure


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path), AIRPORTS.schema, AIRPORTS.key, compact_every=3
    )


@pytest.fixture
def jdbc(spark):
    with embedded_database(spark) as url:
        yield set_up_table(spark, SqlDatabase(url))


@pytest.fixture(params=["parquet", "jdbc"])
def table(request):
    return request.getfixturevalue(request.param)


def make_updates_df(spark, *updates):
    """Build a DataFrame of stream updates from (airport_id, name, partition, offset) tuples."""
    return spark.createDataFrame(
        [
            (*make_airport(key, name=name), *position)
            for key, name, *position in updates
        ],
        StructType([*AIRPORTS.schema, *POSITION_SCHEMA]),
    ).coalesce(1)


def names(table):
    return rows(table.read(), "airport_id", "name")


def test_upsert_inserts_new_rows_overwrites_matches_and_preserves_others(spark, table):
    assert names(table) == []
    table.replace(
        make_airports_df(
            spark,
            [make_airport(1, name="a", city="x"), make_airport(2, name="b", city="y")],
        )
    )
    table.upsert(
        make_airports_df(spark, [make_airport(2, name="B"), make_airport(3, name="c")])
    )
    assert rows(table.read(), "airport_id", "name", "city") == [
        (1, "a", "x"),
        (2, "B", None),
        (3, "c", None),
    ]


def test_values_round_trip_exactly(spark, table):
    airports = [
        make_airport(
            2**40,
            name="\U0001f6eb" * 255,
            city="",
            iata="it's  ",
            latitude=51.47060012817383,
        ),
        make_airport(-1, name='"a"\n\\N', altitude=-(2**31), longitude=1e-45),
    ]
    table.upsert(make_airports_df(spark, airports))
    assert rows(table.read()) == sorted(airports)


def test_stream_updates_are_order_independent(spark, table):
    rng = random.Random(4)
    batches = [
        [
            (key, f"at {offset}", key * offset % 3, offset)
            for key in rng.sample(range(6), 3)
        ]
        for offset in range(5)
    ]
    for batch in rng.sample(batches, 5) + batches[:2]:
        table.upsert_newer(make_updates_df(spark, *batch))
    sorted_updates = sorted(
        (row for batch in batches for row in batch), key=lambda row: row[2:]
    )
    assert names(table) == sorted(
        {key: name for key, name, *_ in sorted_updates}.items()
    )


def test_correction_is_overwritten_by_newer_message_but_not_by_replay(spark, table):
    updates_df = make_updates_df(spark, (1, "sent", 0, 5), (2, "sent", 0, 6))
    table.upsert_newer(updates_df)
    table.upsert(
        make_airports_df(
            spark,
            [make_airport(1, name="corrected"), make_airport(2, name="corrected")],
        )
    )
    table.upsert_newer(updates_df)
    table.upsert_newer(make_updates_df(spark, (2, "newer", 0, 7)))
    assert names(table) == [(1, "corrected"), (2, "newer")]


def test_replace_overwrites_stored_positions(spark, table):
    table.upsert_newer(
        make_updates_df(spark, (1, "a", 9, 9), (2, "b", 9, 9), (3, "c", 9, 9))
    )
    table.replace(make_updates_df(spark, (1, "rebuilt", 0, 5), (2, "rebuilt", 0, 5)))
    table.upsert_newer(make_updates_df(spark, (1, "older", 0, 4), (2, "newer", 0, 6)))
    assert names(table) == [(1, "rebuilt"), (2, "newer")]


@pytest.mark.parametrize("write", ["replace", "upsert", "upsert_newer"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(make_airports_df(spark, [make_airport(1, name="kept")]))
    batch_df = make_updates_df(spark, *((key, "lost", 0, key) for key in range(20)))
    batch_df = batch_df.repartition(4).checkpoint()
    with pytest.raises((PySparkException, Py4JJavaError)):
        getattr(table, write)(inject_task_failure(batch_df, "airport_id = 19"))
    assert names(table) == [(1, "kept")]


def test_count_by_groups_exact_values_regardless_of_collation(spark, table):
    countries = [None, "", " ", "a", "a ", "a ", "A", "\u00e9", "e\u0301"]
    table.replace(
        make_airports_df(
            spark,
            [make_airport(n, country=country) for n, country in enumerate(countries)],
        )
    )
    assert dict(table.count_by("country", "airports").collect()) == Counter(countries)


def test_catalog_view_of_large_table_reflects_each_micro_batch_without_rewrite(
    spark, tmp_path
):
    table = set_up_table(spark, SparkDatabase("large", str(tmp_path)))
    padding_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS city"
    large_df = spark.range(300_000).selectExpr("id AS airport_id", padding_expr)
    table.replace(
        large_df.unionByName(make_airports_df(spark, []), allowMissingColumns=True)
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) > 64 * 2**20

    for offset in (1, 2):
        table.upsert_newer(
            make_updates_df(
                spark, (7, f"at {offset}", 0, offset), (-offset, "new", 0, 0)
            )
        )
        for view_df in (
            spark.table(table.name),
            spark.newSession().table(table.name),
            table.read(),
        ):
            upserted_rows = rows(
                view_df.filter("name IS NOT NULL"), "airport_id", "name"
            )
            assert upserted_rows == [
                *((key, "new") for key in range(-offset, 0)),
                (7, f"at {offset}"),
            ]
    assert len(list(tmp_path.rglob("whole-*"))) == 2

    table.compact()
    assert len(list(tmp_path.rglob("whole-*"))) == 3
    assert spark.table(table.name).count() == 300_002


def test_superseded_snapshots_and_updates_are_cleaned_up(
    spark, parquet, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "KEPT_GENERATIONS", 0)
    for offset in range(10):
        parquet.upsert_newer(make_updates_df(spark, (offset, "a", 0, offset)))
    assert len(names(parquet)) == 10
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("*/*")) == [
        "updates",
        "whole",
    ]


def test_parquet_reads_have_snapshot_isolation(spark, parquet):
    parquet.upsert_newer(make_updates_df(spark, (1, "first", 0, 0)))
    snapshot_df = parquet.read()
    for name in ("second", "third", "fourth"):
        parquet.upsert(make_airports_df(spark, [make_airport(1, name=name)]))
    assert rows(snapshot_df, "name") == [("first",)]


def test_setup_preserves_rows_even_if_catalog_view_was_dropped(spark, tmp_path):
    database = SparkDatabase("forgetful", str(tmp_path / "a folder%20é"))
    table = set_up_table(spark, database, "Lookup")
    assert spark.table("forgetful.lookup").schema == AIRPORTS.schema
    table.upsert_newer(make_updates_df(spark, (1, "a", 0, 0)))
    set_up_table(spark, database, "lookup")
    assert rows(spark.table("forgetful.lookup")) == [make_airport(1, name="a")]

    spark.sql("DROP VIEW forgetful.lookup")
    set_up_table(spark, database, "lookup")
    assert rows(spark.table("forgetful.lookup")) == [make_airport(1, name="a")]


def test_setup_does_not_overwrite_unrelated_table(spark):
    spark.range(1).write.saveAsTable("default.taken")
    with pytest.raises(ValueError):
        set_up_table(spark, SparkDatabase("default"), "taken")
    assert rows(spark.table("default.taken")) == [(0,)]


def test_jdbc_setup_preserves_rows(spark, jdbc):
    jdbc.upsert(make_airports_df(spark, [make_airport(1, name="a")]))
    assert names(set_up_table(spark, SqlDatabase(jdbc.url))) == [(1, "a")]


def test_jdbc_rolls_back_failed_transaction_and_drops_staging_tables(spark, jdbc):
    jdbc.upsert(make_airports_df(spark, [make_airport(1, name="kept")]))
    with pytest.raises(Py4JJavaError):
        jdbc.replace(
            make_airports_df(
                spark, [make_airport(2, name="fits"), make_airport(3, name="n" * 600)]
            )
        )
    assert names(jdbc) == [(1, "kept")]
    tables_df = spark.read.jdbc(jdbc.url, "sys.systables").filter("tabletype = 'T'")
    assert rows(tables_df, "tablename") == [
        ("AIRPORT_LOOKUP",),
        ("AIRPORT_LOOKUP_POSITIONS",),
    ]


def test_jdbc_deduplicates_rows_staged_by_retried_task(spark, jdbc):
    jdbc.upsert_newer(make_updates_df(spark, (1, "a", 0, 0), (1, "a", 0, 0)))
    assert names(jdbc) == [(1, "a")]


def test_jdbc_does_not_truncate_unbounded_text(spark, jdbc):
    notes_spec = RecordSpec(
        "id", (Field("id", Kind.INT64, required=True), Field("note"))
    )
    table = set_up_table(spark, SqlDatabase(jdbc.url), "notes", notes_spec)
    expected = [(1, "é" * 40_000)]
    table.upsert(spark.createDataFrame(expected * 2, notes_spec.schema))
    assert rows(table.read()) == expected


def test_jdbc_stores_non_finite_numbers_as_null(spark, jdbc):
    jdbc.upsert(
        make_airports_df(
            spark, [make_airport(1, latitude=math.nan, longitude=-math.inf)]
        )
    )
    assert rows(jdbc.read()) == [make_airport(1)]


def test_jdbc_rejects_invalid_table_name(spark):
    with pytest.raises(ValueError):
        JdbcTable(spark, "jdbc:derby:unused", "a; DROP TABLE b", AIRPORTS)
