"""Helpers for the few steps that run Python on the executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tarmac

# Pickle this package's functions by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(tarmac)

# A task flushes its output buffer to Spark at approximately this size.
BATCH_BYTES = 16 * 2**20
ROW_OVERHEAD_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def flat_map(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_schema: StructType,
) -> DataFrame:
    """Flat-map `func` over rows that each represent a large unit of work, such as a whole file.

    `func` receives the values of `input_cols` and yields any number of `result_schema` rows, whose
    columns follow `passthrough_cols` in the output. Output is buffered in batches of bounded size.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *result_schema]
    )
    row_type = pa.struct(to_arrow_schema(output_schema))

    def iter_results(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                for result in func(*(row[name] for name in input_cols)):
                    yield *(row[name] for name in passthrough_cols), *result

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for result in iter_results(batches):
            buffer.append(result)
            buffered_bytes += ROW_OVERHEAD_BYTES + sum(
                len(v) for v in result if isinstance(v, bytes)
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        process_partition, output_schema
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path for use on executors."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
