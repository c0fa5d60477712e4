"""Audits of the staged input, the message log and the consumers' timing metrics."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.analysis import feed_health, history, load_checks, timings
from tarmac.sources.tables import Tables


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field of the staged records to show which validation rules will fail."""
    return load_checks.profile_fields(Tables(spark, data_dir).records())


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what lenient casts lose from the staged records: values, fractions and precision."""
    return load_checks.count_cast_losses(Tables(spark, data_dir).records())


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's missing and unexpected columns, and its short and long records."""
    return load_checks.check_csv_layouts(Tables(spark, data_dir).files(), ["file_id"])


def reconcile_files_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that loading the CSV files would make to the lookup table."""
    tables = Tables(spark, data_dir)
    return load_checks.reconcile(tables.files(), ["file_id"], tables.lookup())


def reject_rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's reject rate and most common rejection reason."""
    return feed_health.compute_reject_rates(
        Tables(spark, data_dir).messages_to_parse(), by="raw_source"
    )


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate what the strict policy would store and drop for each batch of 100 offsets."""
    return feed_health.simulate_strict_batches(
        Tables(spark, data_dir).messages_to_parse()
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's JSON fields, when each first appeared, and whether the consumer expects it."""
    return feed_health.detect_schema_drift(Tables(spark, data_dir).messages_to_parse())


def message_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports whose updates span multiple message keys or partitions."""
    return history.find_key_conflicts(Tables(spark, data_dir).messages_to_parse())


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports left with stale values because a message sent earlier was applied last."""
    return history.find_stale_overwrites(Tables(spark, data_dir).messages_to_parse())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that the consumer skips because it tolerates data loss."""
    return feed_health.find_offset_gaps(Tables(spark, data_dir).messages())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for at least 0.5% of the log and cause partition skew."""
    return feed_health.find_hot_keys(Tables(spark, data_dir).messages())


def approx_active_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airports updated per day and over the trailing seven days."""
    activity = feed_health.estimate_active_keys(
        Tables(spark, data_dir).messages_to_parse()
    )
    return activity.withColumnsRenamed(
        {"keys_day": "airports_day", "keys_week": "airports_week"}
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms, counts and sums of micro-batch and upsert durations."""
    return timings.compute_histograms(Tables(spark, data_dir).timings())


def histogram_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily duration percentiles from the histogram buckets, as a dashboard would."""
    return timings.estimate_bucket_percentiles(Tables(spark, data_dir).timings())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations of micro-batches and upserts from all measurements."""
    return timings.estimate_percentiles(Tables(spark, data_dir).timings())


def batch_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch time spent on upserts and the throughput, per consumer and day."""
    return timings.compute_time_breakdown(Tables(spark, data_dir).timings())
