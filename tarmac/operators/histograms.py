"""Prometheus-style cumulative histograms with fixed bucket bounds."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    count_if,
    element_at,
    get,
    inline,
    lit,
    size,
)

# Standard latency bucket upper bounds (inclusive), in seconds.
DURATION_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)


def cumulative_counts(
    value: Column, bounds: Sequence[float] = DURATION_BOUNDS
) -> Column:
    """Aggregate values into an array holding the count at or below each bound."""
    return array(*(count_if(value <= bound) for bound in bounds))


def bucket_rows(counts: Column, bounds: Sequence[float] = DURATION_BOUNDS) -> Column:
    """Explode cumulative counts into one (`le`, `cumulative_count`) row per bound."""
    buckets = arrays_zip(lit(list(bounds)), counts)
    return inline(buckets).alias("le", "cumulative_count")


def interpolated_percentile(
    counts: Column, percent: Column, bounds: Sequence[float] = DURATION_BOUNDS
) -> Column:
    """Estimate a percentile from cumulative counts by linear interpolation within its bucket.

    The last bucket is unbounded, so a percentile in it is clamped to the last finite bound.
    """
    # Scale ranks by 100 to keep comparisons exact.
    rank = element_at(counts, -1) * percent
    bucket = size(F.filter(counts, lambda count: count * 100 < rank))
    edges = lit([0.0, *bounds[:-1], bounds[-2]])
    padded_counts = array_prepend(counts, lit(0).cast("long"))
    low = get(edges, bucket)
    high = get(edges, bucket + 1)
    low_count = get(padded_counts, bucket)
    high_count = get(padded_counts, bucket + 1)
    return low + (high - low) * (rank - low_count * 100) / (
        (high_count - low_count) * 100
    )
