"""Utilities for spans: zero-based, half-open ranges of positions in a text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    length,
    lit,
    substring,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside the sorted, disjoint `spans`. Null data returns null."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    # `array_join` needs strings. Casts between binary and string neither validate nor alter bytes.
    kept_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return when(data.isNotNull(), array_join(kept_segments, "").cast("binary"))
