"""Ordered window functions for groups that may be too large for one task.

window = SplitWindow(["key"], ["time"])
window.with_columns(window.split(df), number=row_number(), previous=lag(F.col("value")))
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    spark_partition_id,
    struct,
)

from tarmac.session import materialize

_GROUP = "_group"
_SLICE = "_slice"
_CARRIED = "_carried"


class SplitFunction(Protocol):
    """A window function decomposed into a slice-local result and a carry-over from other slices."""

    def inside(self, window: WindowSpec) -> Column:
        """Evaluate the function over a group's rows within one slice."""

    def across(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Return the carry-over from other slices per group and slice, or null if there is none."""

    def combine(self, local_result: Column, carry: Column) -> Column:
        """Combine the local result and the carry-over into the result for the whole group."""


@dataclass(frozen=True)
class SplitWindow:
    """`Window.partitionBy(group).orderBy(order)`, without sending a whole group to one task.

    Rows are range-partitioned into slices of roughly equal size, so a hot group spans many. A
    regular window runs within each slice, and values it needs from other slices are carried over.
    Only one group can span a slice boundary, so there are always fewer carry-over rows than shuffle
    partitions, which makes them safe to broadcast.

    Attributes:
        group: The partitioning columns; empty for a single window over all rows.
        order: Ascending sort columns that uniquely identify a row within its group.
    """

    group: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices. The boundaries are sampled, so the result is materialized."""
        partitioned = df.repartitionByRange(*self.group, *self.order)
        group_key = struct(*self.group) if self.group else lit(0)
        sliced = materialize(
            partitioned.withColumns({_GROUP: group_key, _SLICE: spark_partition_id()})
        )
        return sliced.withMetadata(
            _SLICE, {"slices": max(sliced.rdd.getNumPartitions(), 1)}
        )

    def with_columns(self, df: DataFrame, **functions: SplitFunction) -> DataFrame:
        """Add a column per function to the output of `split`, which may have been filtered."""
        num_slices = df.schema[_SLICE].metadata["slices"]
        slice_window = Window.partitionBy(*self.group, _SLICE).orderBy(*self.order)
        # One slice per task. The window's hash partitioning could colocate several hot slices.
        result = df.repartitionById(num_slices, _SLICE).withColumns(
            {
                name: function.inside(slice_window)
                for name, function in functions.items()
            }
        )
        for name, function in functions.items():
            if num_slices > 1:
                carry_df = function.across(df, self.order).filter(isnotnull(_CARRIED))
                result = result.join(broadcast(carry_df), [_GROUP, _SLICE], "left")
            value = function.combine(
                col(name), col(_CARRIED) if num_slices > 1 else lit(None)
            )
            result = result.withColumn(name, value).drop(_CARRIED)
        return result

    @staticmethod
    def unsplit(df: DataFrame) -> DataFrame:
        """Drop the columns that `split` added."""
        return df.drop(_GROUP, _SLICE)


def lag(value: Column) -> SplitFunction:
    """Return the previous row's value, or null for the first row of a group."""
    return _OffsetFunction(value, -1)


def lead(value: Column) -> SplitFunction:
    """Return the next row's value, or null for the last row of a group."""
    return _OffsetFunction(value, 1)


def running_sum(value: Column) -> SplitFunction:
    """Return the cumulative sum, including the current row. `value` must never be null."""
    return _RunningSum(value)


def row_number() -> SplitFunction:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return _RunningSum(lit(1))


class _OffsetFunction:
    def __init__(self, value: Column, step: int) -> None:
        # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row.
        self._boxed = struct(value.alias("value"))
        self._step = step

    def inside(self, window: WindowSpec) -> Column:
        return F.lead(self._boxed, self._step).over(window)

    def across(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        row = struct(_GROUP, self._boxed.alias("boxed"))
        sort_key = struct(_GROUP, *order_cols)
        boundary_window = Window.partitionBy(_GROUP).orderBy(_SLICE, "is_last")
        return (
            df.groupBy(_SLICE)
            .agg(array(min_by(row, sort_key), max_by(row, sort_key)).alias("ends"))
            .select(_SLICE, posexplode("ends").alias("is_last", "row"))
            .select(_SLICE, "is_last", "row.*")
            .withColumn(_CARRIED, F.lead("boxed", self._step).over(boundary_window))
            .filter(col("is_last") == int(self._step > 0))
            .select(_GROUP, _SLICE, _CARRIED)
        )

    def combine(self, local_result: Column, carry: Column) -> Column:
        return coalesce(local_result, carry)["value"]


class _RunningSum:
    def __init__(self, value: Column) -> None:
        self._value = value

    def inside(self, window: WindowSpec) -> Column:
        return F.sum(self._value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def across(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        preceding_sum = F.sum("total").over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = df.groupBy(_GROUP, _SLICE).agg(F.sum(self._value).alias("total"))
        return slice_totals.select(_GROUP, _SLICE, preceding_sum.alias(_CARRIED))

    def combine(self, local_result: Column, carry: Column) -> Column:
        return local_result + coalesce(carry, lit(0))
