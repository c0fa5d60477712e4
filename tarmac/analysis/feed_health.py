"""Message log audits: reject rates, schema drift, offset gaps, hot keys and key activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    bit_get,
    col,
    count,
    date_add,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from tarmac.airports import AIRPORTS
from tarmac.functions.text import decode_utf8
from tarmac.functions.times import utc_date
from tarmac.operators import feed
from tarmac.operators.counting import count_by
from tarmac.operators.parsing import member_names
from tarmac.operators.split_window import SplitWindow, lag
from tarmac.operators.validation import error_labels, validate_messages
from tarmac.schemas import POSITION_COLUMNS
from tarmac.spec import RecordSpec

# 2**16 HyperLogLog registers give the distinct counts a standard error of about 0.4%.
SKETCH_BITS = 16
WEEK_DAYS = 7


def compute_reject_rates(
    messages: DataFrame, by: str, spec: RecordSpec = AIRPORTS
) -> DataFrame:
    """Compute the reject count, reject rate and most common error, grouped by raw column `by`."""
    validated = validate_messages(messages, spec).select(
        *POSITION_COLUMNS, by, error_labels(col("errors")).alias("labels")
    )
    label_set_counts = count_by(validated.distinct(), by, "labels", name="messages")

    # Explode each label set into one row per error, plus a null-error row used for the totals.
    error = col("error")
    message_count = col("messages")
    error_counts = (
        label_set_counts.withColumn(
            "error", explode(array_append("labels", lit(None).cast("string")))
        )
        .groupBy(by, error)
        .agg(
            F.sum(message_count).alias("messages"),
            F.sum(when(size("labels") > 0, message_count).otherwise(0)).alias(
                "rejected"
            ),
        )
    )
    totals = error_counts.groupBy(by).agg(
        F.sum(when(error.isNull(), message_count)).alias("received"),
        F.sum(when(error.isNull(), col("rejected"))).alias("rejected"),
        min_by(error, when(error.isNotNull(), struct(-message_count, error))).alias(
            "top_error"
        ),
    )
    rate = col("rejected") / col("received")
    return totals.select(
        by, "received", "rejected", rate.alias("reject_rate"), "top_error"
    )


def simulate_strict_batches(
    messages: DataFrame,
    offsets_per_batch: int = feed.OFFSETS_PER_STRICT_BATCH,
    spec: RecordSpec = AIRPORTS,
) -> DataFrame:
    """Report what each batch would store and lose if any over-length value rolled it back."""
    batched = feed.with_strict_batches(
        validate_messages(messages, spec), offsets_per_batch
    )
    validation_results = batched.select(
        *POSITION_COLUMNS, "batch_no", "accepted", "too_wide"
    )
    return feed.compute_strict_batch_outcomes(
        feed.deduplicate_by_position(validation_results)
    )


def detect_schema_drift(messages: DataFrame, spec: RecordSpec = AIRPORTS) -> DataFrame:
    """Report each JSON field's message count, first/last seen times and presence in the spec."""
    field_names = member_names(col("msg_value")).alias("names")
    message_schemas = messages.select(*POSITION_COLUMNS, "msg_time", field_names)
    # There are few distinct schemas, so aggregate by schema before exploding the field names.
    schema_stats = (
        message_schemas.distinct()
        .groupBy("names")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )
    is_expected = col("member_name").isin([raw.label for raw in spec.raw_fields])
    return (
        schema_stats.withColumn("member_name", explode_outer("names"))
        .filter("member_name IS NOT NULL")
        .groupBy("member_name", is_expected.alias("expected"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def find_offset_gaps(messages: DataFrame, shared_offsets: bool = False) -> DataFrame:
    """Find the missing offset ranges between each partition's first and last offset.

    Offsets are packed into 64-bit bitmap words before the shuffle, which also deduplicates them.

    Args:
        shared_offsets: Whether all partitions share one offset sequence, as in a `MessageFolder`.
            If so, an offset is missing only if no partition has it, and `msg_partition` is null.
    """
    if shared_offsets:
        messages = messages.withColumn("msg_partition", lit(None).cast("int"))
    bitmaps = messages.groupBy(
        "msg_partition", shiftright("msg_offset", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"))
    window = SplitWindow(["msg_partition"], ["word"])
    max_offset = expr("word * 64 + length(bin(bits)) - 1")
    bitmaps = window.with_columns(window.split(bitmaps), earlier_end=lag(max_offset))
    gap_candidates = bitmaps.filter("bits <> -1 OR earlier_end < word * 64 - 1")

    # A run of offsets starts where the next lower bit is unset and ends where the next higher is.
    run_starts = _bitmap_to_offsets(expr("bits & ~shiftleft(bits, 1)"))
    run_ends = _bitmap_to_offsets(expr("bits & ~shiftrightunsigned(bits, 1)"))
    gap_bounds = arrays_zip(array_prepend(run_ends, col("earlier_end")), run_starts)
    prev_end = col("below")
    next_start = col("above")
    return (
        gap_candidates.select(
            "msg_partition", inline(gap_bounds).alias("below", "above")
        )
        .filter(next_start - 1 > prev_end)
        .select(
            "msg_partition",
            (prev_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - 1 - prev_end).alias("missing_count"),
        )
    )


def find_hot_keys(messages: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find message keys that make up at least `min_fraction` of keyed rows, including duplicates.

    A frequent-items sketch returns at most 2 / `min_fraction` candidates, including every hot key.
    Only the candidates are counted individually, so the remaining keys are never shuffled.
    """
    key = col("key_text")
    message_keys = messages.select(
        decode_utf8(col("msg_key")).alias("key_text")
    ).dropna()
    candidates = message_keys.freqItems(["key_text"], min_fraction / 2).first()[0]
    candidate_key = when(key.isin(candidates), key).alias("key_text")
    counts = count_by(message_keys, candidate_key, name="estimated_count")
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.filter(
        key.isNotNull() & (col("estimated_count") / total >= min_fraction)
    )


def estimate_active_keys(messages: DataFrame, spec: RecordSpec = AIRPORTS) -> DataFrame:
    """Count accepted messages and estimate daily and rolling 7-day active keys per UTC day.

    The weekly estimate is a union of seven daily sketches, so the log is read only once.
    """
    updates = feed.get_accepted_updates(messages, spec, ["msg_time"]).select(
        *POSITION_COLUMNS, spec.key, utc_date("msg_time").alias("sent_on")
    )
    daily_stats = (
        feed.deduplicate_by_position(updates)
        .groupBy("sent_on")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(spec.key, SKETCH_BITS).alias("sketch"),
        )
    )
    window_end_dates = array(*(date_add("sent_on", days) for days in range(WEEK_DAYS)))
    is_same_day = col("sent_on") == col("utc_date")
    return (
        daily_stats.withColumn("utc_date", explode(window_end_dates))
        .groupBy("utc_date")
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("message_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("keys_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_week"),
        )
        .filter("message_count IS NOT NULL")
    )


def _bitmap_to_offsets(bitmap: Column) -> Column:
    """Convert set bits to ascending offsets, using the row's `word` column as the bitmap index."""
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda pos: bit_get(bitmap, pos) == 1
    )
    return transform(set_bits, lambda pos: col("word") * 64 + pos)
