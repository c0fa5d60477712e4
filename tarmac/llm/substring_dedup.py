"""Corpus-wide exact substring deduplication using suffix arrays.

Comparing all pairs of shards would be quadratic, and shuffling every suffix would inflate the
corpus a hundredfold. Instead, each window (a substring of the minimum length) gets an anchor, or
minimizer: its short substring with the smallest hash. Equal windows have equal anchors, and
adjacent windows usually share one.

1. Prefilter by hash. Text whose anchors occur nowhere else has no duplicates and is skipped.
2. Sort. The remaining text is sharded, and a suffix array finds the duplicates within each shard.
3. Merge. Each array is filtered to the suffixes at anchors and bucketed as sorted runs. Each bucket
   merges its runs by binary search, which brings together equal windows from all shards.

An anchor too frequent for one bucket is salted across several. Its remaining windows then go
through a second merge as individual records. Hashes are used only for routing: every removal is
verified by a byte comparison.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    isnotnull,
    octet_length,
    sort_array,
    struct,
    when,
)

from tarmac.llm import suffix_runs
from tarmac.llm.corpus import join_by_key, to_utf8_bytes
from tarmac.llm.spans import SPANS_SCHEMA, remove_spans
from tarmac.llm.suffix_runs import BucketRouting, WindowSizes
from tarmac.operators.skew import repartition_small_input
from tarmac.session import materialize_as_parquet, get_shuffle_partitions

# The bucket count scales with the data size to keep per-task memory bounded.
SCREENED_BYTES_PER_BUCKET = 32 * 2**20
SUFFIXES_PER_BUCKET = 150_000


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return `docs` with `removed_spans` (UTF-8 byte ranges of `text`) and `kept_bytes` added.

    A byte is removed if it lies in a substring of length `min_bytes` that also starts earlier,
    either in a document with a smaller `doc_id` or in the same document. Substrings are matched
    against the original input and never cross document boundaries. A span may split a multibyte
    character, so the remaining text is returned as bytes.

    Null text is treated as empty. Duplicate rows count as one document and all get the same result.
    Different texts with the same id are ordered by hash. Rows with a null id cannot be ordered, so
    they keep all their bytes and cause no removals elsewhere. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= 1024:
        raise ValueError(f"min_bytes must lie between 1 and 1024, not {min_bytes}")
    docs = repartition_small_input(docs)
    sizes = WindowSizes(min_bytes)
    texts = docs.select("doc_id", "text")
    shared_anchors = materialize_as_parquet(_find_shared_anchors(texts, sizes))
    routing, second_routing = _plan_merge_routing(shared_anchors, sizes)

    anchors_by_doc = (
        shared_anchors.select(struct("id", "variant").alias("key"), "place")
        .repartition("key")
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
    candidate_text = when(isnotnull("places"), to_utf8_bytes("text"))
    # Both joins keep every document so that Spark can reuse a single shuffle of the texts.
    shuffle_blocks = (
        join_by_key(texts, _document_key(), anchors_by_doc, "left")
        .select(_document_key().alias("key"), candidate_text.alias("text"), "places")
        .select("key.*", "text", "places")
        .sortWithinPartitions("id", "variant")
        .mapInArrow(
            suffix_runs.sort_shards(sizes, routing), suffix_runs.SHUFFLE_BLOCK_SCHEMA
        )
    )
    shuffle_blocks = _repartition_by_bucket(shuffle_blocks, routing.buckets).mapInArrow(
        suffix_runs.merge_runs(sizes, routing, second_routing),
        suffix_runs.SHUFFLE_BLOCK_SCHEMA,
    )
    if routing.salts:
        shuffle_blocks = _repartition_by_bucket(
            shuffle_blocks, second_routing.buckets
        ).mapInArrow(
            suffix_runs.merge_runs(sizes, second_routing, second_routing),
            suffix_runs.SHUFFLE_BLOCK_SCHEMA,
        )

    spans = coalesce("removed_spans", array().cast(SPANS_SCHEMA))
    joined = join_by_key(
        docs, _document_key(), _merge_document_spans(shuffle_blocks), "left"
    )
    return joined.withColumns(
        {
            "removed_spans": spans,
            "kept_bytes": remove_spans(to_utf8_bytes("text"), spans),
        }
    )


def _document_key() -> Column:
    """Build a document key that is smaller than `row_key`, since it is stored with every anchor."""
    return struct(
        col("doc_id").cast("long").alias("id"), F.hash("text").alias("variant")
    )


def _find_shared_anchors(texts: DataFrame, sizes: WindowSizes) -> DataFrame:
    """Return all occurrences of anchors that appear more than once."""
    texts_with_id = texts.filter(isnotnull("doc_id"))
    (total_bytes,) = texts_with_id.agg(F.sum(octet_length("text"))).first()
    num_buckets = _bucket_count(texts, (total_bytes or 0) / SCREENED_BYTES_PER_BUCKET)
    # Sort the input so that a retried task produces the same shuffle blocks.
    shuffle_blocks = (
        texts_with_id.select(
            _document_key().alias("key"), to_utf8_bytes("text").alias("text")
        )
        .select("key.*", "text")
        .sortWithinPartitions("id", "variant")
        .mapInArrow(
            suffix_runs.list_anchors(sizes, num_buckets),
            suffix_runs.SHUFFLE_BLOCK_SCHEMA,
        )
        .select("bucket", "records")
    )
    return _repartition_by_bucket(shuffle_blocks, num_buckets).mapInArrow(
        suffix_runs.keep_shared, suffix_runs.SHARED_ANCHORS_SCHEMA
    )


def _plan_merge_routing(
    shared_anchors: DataFrame, sizes: WindowSizes
) -> tuple[BucketRouting, BucketRouting]:
    """Plan the bucket routing for both merge passes. There are fewer hot anchors than buckets."""
    num_anchors = shared_anchors.count()
    num_buckets = _bucket_count(shared_anchors, num_anchors / SUFFIXES_PER_BUCKET)
    avg_bucket_size = max(num_anchors / num_buckets, 1)
    hot_slot_counts = dict(
        shared_anchors.groupBy("slot")
        .count()
        .filter(col("count") > avg_bucket_size)
        .collect()
    )
    max_remaining_windows = sum(hot_slot_counts.values()) * (sizes.reach + 1)
    return (
        BucketRouting(
            num_buckets,
            {
                slot: math.ceil(count / avg_bucket_size)
                for slot, count in hot_slot_counts.items()
            },
        ),
        BucketRouting(
            _bucket_count(shared_anchors, max_remaining_windows / SUFFIXES_PER_BUCKET),
            {},
        ),
    )


def _bucket_count(df: DataFrame, min_buckets: float) -> int:
    return max(math.ceil(min_buckets), get_shuffle_partitions(df.sparkSession))


def _repartition_by_bucket(shuffle_blocks: DataFrame, num_buckets: int) -> DataFrame:
    return shuffle_blocks.repartitionById(num_buckets, "bucket")


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into `removed_spans` for each document `key`."""
    by_start = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = by_start.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.select(struct("id", "variant").alias("key"), "start", "end")
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(cumulative_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )
