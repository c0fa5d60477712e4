"""Timing metric reports. Samples are deduplicated and non-finite durations are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tarmac.functions.numbers import is_finite
from tarmac.functions.times import utc_date
from tarmac.operators.histograms import (
    bucket_rows,
    cumulative_counts,
    interpolated_percentile,
)

# Metric names for the duration of a whole micro-batch and of its table upsert.
BATCH_METRIC = "batch_processing_time_seconds"
UPSERT_METRIC = "db_upsert_time_seconds"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def get_valid_samples(timings: DataFrame) -> DataFrame:
    """Return the distinct samples that have a finite duration."""
    return timings.filter(is_finite(col("duration_seconds"))).distinct()


def compute_histograms(timings: DataFrame) -> DataFrame:
    """Compute each metric's cumulative count per upper bound `le`, sample count and sum."""
    duration = col("duration_seconds")
    return (
        get_valid_samples(timings.select("sample_id", "metric", duration))
        .groupBy("metric")
        .agg(
            cumulative_counts(duration).alias("counts"),
            count("*").alias("sample_count"),
            F.sum(duration).alias("sum_seconds"),
        )
        .select("metric", bucket_rows(col("counts")), "sample_count", "sum_seconds")
    )


def compute_daily_buckets(samples: DataFrame) -> DataFrame:
    """Compute the cumulative `counts` array per metric and UTC day. Expects validated samples."""
    return samples.groupBy("metric", utc_date("observed_at").alias("utc_date")).agg(
        cumulative_counts(col("duration_seconds")).alias("counts")
    )


def estimate_bucket_percentiles(
    timings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles by interpolating histogram buckets, as a dashboard would."""
    samples = get_valid_samples(timings.drop("consumer_id", "batch_id", "record_count"))
    estimate = interpolated_percentile(col("counts"), col("pct"))
    return (
        compute_daily_buckets(samples)
        .withColumn("pct", explode(lit(list(percentiles))))
        .select("metric", "utc_date", "pct", estimate.alias("estimate_seconds"))
    )


def estimate_percentiles(
    timings: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles per metric over all samples, using a mergeable quantile sketch."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("duration_seconds", quantiles, PERCENTILE_ACCURACY)
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "estimates"))
    return (
        get_valid_samples(timings.select("sample_id", "metric", "duration_seconds"))
        .groupBy("metric")
        .agg(count("*").alias("sample_count"), estimates.alias("estimates"))
        .select(
            "metric", "sample_count", percentile_rows.alias("pct", "estimate_seconds")
        )
        .select("metric", "pct", "sample_count", "estimate_seconds")
    )


def compute_time_breakdown(timings: DataFrame) -> DataFrame:
    """Compute throughput and the share of batch time spent in upserts, per consumer and UTC day."""
    samples = get_valid_samples(
        timings.filter(col("metric").isin(BATCH_METRIC, UPSERT_METRIC))
    )
    is_batch = col("metric") == BATCH_METRIC

    def sum_if(condition: Column, column_name: str) -> Column:
        return coalesce(F.sum(when(condition, col(column_name))), lit(0))

    distinct_batch_count = count_distinct(when(is_batch, col("batch_id")))
    return (
        samples.groupBy("consumer_id", utc_date("observed_at").alias("utc_date"))
        .agg(
            count_if(is_batch).alias("batch_runs"),
            (count_if(is_batch) - distinct_batch_count).alias("reruns"),
            sum_if(is_batch, "record_count").alias("records_received"),
            sum_if(is_batch, "duration_seconds").alias("batch_seconds"),
            sum_if(~is_batch, "duration_seconds").alias("upsert_seconds"),
        )
        .withColumn("upsert_share", try_divide("upsert_seconds", "batch_seconds"))
        .withColumn(
            "records_per_second", try_divide("records_received", "batch_seconds")
        )
    )
