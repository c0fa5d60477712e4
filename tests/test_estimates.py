"""Test sketch estimates against exact counts, and metrics exposition against its inputs."""

import math

import pytest

from tarmac import schemas
from tarmac.analysis import exposition, feed_health, timings
from tarmac.plans.sql import load_statement
from tests.support.builders import START
from tests.support.compare import connect_duckdb, rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query_name, columns):
    return (
        connect_duckdb(data_dir)
        .sql(load_statement(query_name))
        .select(columns)
        .fetchall()
    )


def test_finds_hot_key_at_threshold_in_high_cardinality_data(spark):
    keys_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "binary(CASE WHEN id % 200 = 0 THEN 'hot' ELSE string(id) END) AS msg_key"
    )
    assert rows(feed_health.find_hot_keys(keys_df)) == [("hot", 1000)]


def test_labels_are_escaped(spark):
    counts_df = spark.createDataFrame(
        [('a"\\N\n', 1), (None, 1)], ["country", "airport_count"]
    )
    assert [line for *_, line in rows(exposition.format_country_gauge(counts_df))] == [
        "# HELP airport_country_count Airports in the lookup table, by country.",
        "# TYPE airport_country_count gauge",
        'airport_country_count{country="Unknown"} 1',
        r'airport_country_count{country="a\"\\N\n"} 1',
    ]


def test_histogram_exposes_buckets_sum_and_count(spark):
    metric = timings.UPSERT_METRIC
    readings = [
        (n, 0, n, metric, START, 1, seconds)
        for n, seconds in enumerate([0.005, 1.0, 12.0])
    ]
    exposition_df = exposition.format_duration_histograms(
        spark.createDataFrame(readings, schemas.TIMINGS_SCHEMA)
    )
    lines = [line for *_, line in rows(exposition_df)]
    assert lines[1:3] == [
        f"# TYPE {metric} histogram",
        f'{metric}_bucket{{le="0.005"}} 1',
    ]
    assert lines[15:] == [
        f'{metric}_bucket{{le="10.0"}} 2',
        f'{metric}_bucket{{le="+Inf"}} 3',
        f"{metric}_sum 13.005000",
        f"{metric}_count 3",
    ]
