"""Grouped counts and their rankings.

All rankings are ordered by count descending, then by value in code point order with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from tarmac.operators.split_window import SplitWindow, row_number

# The largest top-N result computed in a single task. Larger limits filter a full ranking instead.
SHORT_LIST = 10_000


def count_by(df: DataFrame, *group_columns: Column | str, name: str) -> DataFrame:
    """Count the rows per group, as column `name`. Nulls form their own group."""
    return df.groupBy(*group_columns).agg(F.count("*").alias(name))


def add_rank(
    counts: DataFrame, value: str, count: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add `place`, a 1-based rank with no ties. Scales to any number of values."""
    window = SplitWindow(partition_by, ["_rank"])
    sliced = window.split(counts.withColumn("_rank", _rank(value, count)))
    ranked = window.with_columns(sliced, place=row_number())
    return ranked.select(col("place").cast("int"), *counts.columns)


def top(counts: DataFrame, value: str, count: str, limit: int | None) -> DataFrame:
    """Return the top `limit` rows with their rank as `place`. A limit of 0 or None returns all."""
    if limit is not None and limit < 0:
        raise ValueError(f"the limit can't be negative: {limit}")
    if not limit:
        return add_rank(counts, value, count)
    if limit > SHORT_LIST:
        return add_rank(counts, value, count).filter(col("place") <= limit)
    sort_key = _rank(value, count)
    top_rows = sort_array(
        collect_list(struct(sort_key.alias("_rank"), *counts.columns))
    )
    return (
        counts.orderBy(sort_key)
        .limit(limit)
        .agg(top_rows.alias("leaders"))
        .select(posexplode("leaders"))
        .select((col("pos") + 1).alias("place"), "col.*")
        .drop("_rank")
    )


def top_n_per_group(
    counts: DataFrame, partition_by: Sequence[str], value: str, count: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with their rank as `place`.

    Spark applies the limit in each task before the shuffle, which reduces skew from large groups.
    """
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(_rank(value, count))
    )
    return counts.withColumn("place", rank).filter(col("place") <= limit)


def _rank(value: str, count: str) -> Column:
    return struct(-col(count), isnull(value), value)
