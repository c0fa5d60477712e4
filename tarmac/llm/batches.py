"""Helpers for processing Arrow batches in bounded chunks within a task."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarmac.tasks import Batches

Item = TypeVar("Item")

# Maximum number of rows converted to Python objects at a time.
SLICE_ROWS = 256


def batched_udf(
    function: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps one list per column to one result per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), SLICE_ROWS):
            values = (column.slice(start, SLICE_ROWS).to_pylist() for column in columns)
            results.append(pa.array(list(function(*values)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(run, spark_type)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, as executors may not have this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of a task's Arrow batches as tuples."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, SLICE_ROWS))
            )


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, ending each once its total size reaches `limit`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_uint64_words(symbols: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a uint64, including `padding` extra positions.

    Words are little-endian (first symbol in the lowest bits) and zero-padded past the last symbol.
    """
    padded = np.concatenate([symbols, np.zeros(padding + 8, symbols.dtype)])
    return np.ndarray(
        len(symbols) + padding, "<u8", padded, strides=(symbols.itemsize,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective uint64 mix whose high output bits depend on all input bits."""
    # 2**64 divided by the golden ratio.
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
