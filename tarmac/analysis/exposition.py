"""Pipeline metrics in the Prometheus text format, for a textfile collector or a gateway.

Each function returns `metric`, `line_no` and `line` columns. The first two form a unique key;
sort by them to get the lines in output order.
"""

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    create_map,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from tarmac.analysis import countries, timings
from tarmac.operators.histograms import DURATION_BOUNDS
from tarmac.sinks.accounts import Accounts

# Dashboards depend on these metric names.
COUNTRY_GAUGE = "airport_country_count"
SENT_COUNTER = "messages_sent_total"

HELP_TEXTS = {
    COUNTRY_GAUGE: "Airports in the lookup table, by country.",
    SENT_COUNTER: "Messages that the publisher has sent in all its runs.",
    timings.BATCH_METRIC: "Seconds that a consumer took for a whole micro-batch.",
    timings.UPSERT_METRIC: "Seconds that a consumer took to write a micro-batch to the table.",
}


def format_country_gauge(counts: DataFrame) -> DataFrame:
    """Format airport counts as one gauge sample per country label, in descending count order."""
    sample = format_string(
        f'{COUNTRY_GAUGE}{{country="%s"}} %d',
        _escape_label(col("country")),
        "airport_count",
    )
    ranked = countries.ranking(countries.label_counts(counts), limit=None)
    return _add_metric_headers(
        ranked.select(lit(COUNTRY_GAUGE), "place", sample), "gauge"
    )


def format_sent_counter(audit_log: Accounts) -> DataFrame:
    """Format the audit log's sent total as a monotonic counter, without reading any messages."""
    sample = lit(f"{SENT_COUNTER} {audit_log.sent_total()}")
    samples = audit_log.spark.range(1).select(lit(SENT_COUNTER), lit(1), sample)
    return _add_metric_headers(samples, "counter")


def format_duration_histograms(readings: DataFrame) -> DataFrame:
    """Format the bucket, sum and count samples for the batch and upsert timers."""
    timers = readings.filter(
        col("metric").isin(timings.BATCH_METRIC, timings.UPSERT_METRIC)
    )
    is_last_bucket = col("le") == math.inf
    upper_bound = when(is_last_bucket, "+Inf").otherwise(col("le").cast("string"))
    lines = array(
        format_string(
            '%s_bucket{le="%s"} %d', "metric", upper_bound, "cumulative_count"
        ),
        when(is_last_bucket, format_string("%s_sum %.6f", "metric", "sum_seconds")),
        when(is_last_bucket, format_string("%s_count %d", "metric", "sample_count")),
    )
    bucket_no = array_position(lit(list(DURATION_BOUNDS)), col("le")).cast("int")
    samples = timings.compute_histograms(timers).select(
        "*", posexplode(array_compact(lines))
    )
    return _add_metric_headers(
        samples.select("metric", bucket_no + col("pos"), "col"), "histogram"
    )


def _add_metric_headers(samples: DataFrame, metric_type: str) -> DataFrame:
    """Prepend HELP and TYPE lines to each metric's samples, which must be numbered from 1."""
    metric = col("metric")
    sample_no = col("number")
    line = col("line")
    help_text = create_map(*map(lit, chain(*HELP_TEXTS.items())))[metric]
    headers = (
        format_string("# HELP %s %s", metric, help_text),
        format_string(f"# TYPE %s {metric_type}", metric),
    )
    lines = when(sample_no == 1, array(*headers, line)).otherwise(array(line))
    line_no = when(sample_no == 1, col("pos")).otherwise(sample_no + 1)
    return (
        samples.toDF("metric", "number", "line")
        .select(metric, sample_no, posexplode(lines))
        .select(metric, line_no.alias("line_no"), col("col").alias("line"))
    )


def _escape_label(label: Column) -> Column:
    return regexp_replace(regexp_replace(label, r'[\\"]', r"\\$0"), "\n", r"\\n")
