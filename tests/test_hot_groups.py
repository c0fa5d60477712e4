"""Test that skew-handling operators are correct and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarmac.operators import counting
from tarmac.operators.skew import salted_join
from tarmac.operators.split_window import (
    SplitWindow,
    lag,
    lead,
    row_number,
    running_sum,
)
from tests.support.compare import rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where over half the rows have key 7 and some have a null key or value."""
    rng = random.Random(5)
    keys = [rng.choice([7, 7, 7, None, rng.randrange(200)]) for _ in range(ROWS)]
    data = [
        (key, n, rng.choice([None, rng.randrange(9)])) for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(data, "key int, n int, value int")


def largest_partition_fraction(df):
    return max(map(len, df.rdd.glom().collect())) / ROWS


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("kept", ["true", "n < 100 OR n > 2900"])
def test_split_window_matches_native_window(skewed, group, kept):
    split_window = SplitWindow(group, ["n"])
    native_window = Window.partitionBy(*group).orderBy("n")
    result_df = split_window.with_columns(
        split_window.split(skewed).filter(kept),
        previous=lag(col("value")),
        next=lead(col("value")),
        total=running_sum(col("n")),
        number=row_number(),
    )

    window_exprs = F.lag("value"), F.lead("value"), F.sum("n"), F.row_number()
    expected_df = skewed.filter(kept).select(
        "*", *(expr.over(native_window) for expr in window_exprs)
    )
    columns = [*skewed.columns, "previous", "next", "total", "number"]
    assert rows(split_window.unsplit(result_df), *columns) == rows(expected_df)


def test_split_window_distributes_hot_key_across_partitions(skewed):
    split_window = SplitWindow(["key"], ["n"])
    assert (
        largest_partition_fraction(
            split_window.with_columns(
                split_window.split(skewed), previous=lag(col("n"))
            )
        )
        < 0.4
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(1, 150).selectExpr("id AS key", "-id AS partner")
    joined_df = salted_join(skewed, lookup_df, "key", spread_by="n", how=how)
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("limit", [None, 0, 1, 3, 50])
@pytest.mark.parametrize("short_list", [2, 100])
def test_top_breaks_ties_by_code_point_with_nulls_last(
    spark, monkeypatch, limit, short_list
):
    monkeypatch.setattr(counting, "SHORT_LIST", short_list)
    tied_rows = [(name, 2) for name in ("", "B", "a", "Ａ", "\U0001f6eb", None)]
    sorted_rows = [("z", 9), *tied_rows, ("A", 1)]
    counts_df = spark.createDataFrame(sorted_rows[::-1], "name string, n long")
    expected = [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)]
    assert (
        rows(counting.top(counts_df, "name", "n", limit)) == expected[: limit or None]
    )


def test_top_rejects_negative_limit(spark):
    with pytest.raises(ValueError):
        counting.top(spark.range(1), "id", "id", -1)
