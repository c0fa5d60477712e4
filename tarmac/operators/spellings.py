"""Match each string to its closest, much more frequent spelling, without a cross join.

Two strings are within n edits if and only if splitting each at n gaps of zero or one character can
produce the same pieces. These gap patterns serve as join keys. All spellings that share a pattern
match it equally well, so only the most frequent is kept, and each string joins to one candidate
per pattern.

The number of patterns is quadratic in the string length, so long strings are joined on three
segments instead: two edits leave one segment unchanged and shift it by at most two positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    floor,
    levenshtein,
    lit,
    lower,
    sequence,
    shiftright,
    struct,
    substr,
    substring,
    trim,
)

MAX_EDITS = 2
MAX_PATTERN_TEXT_LENGTH = 48


def suggest_spellings(
    counts: DataFrame, min_ratio: float = 3, min_length: int = 4
) -> DataFrame:
    """Suggest a spelling within two edits and at least `min_ratio` times as frequent, if any.

    Strings are trimmed and lowercased for comparison. Candidates are ranked by smallest edit
    distance, then highest count, then code point order.

    Args:
        counts: One row per `text`, with its `count`.
        min_length: Shorter strings are excluded, since two edits could turn them into anything.

    Returns:
        A DataFrame with the columns `text`, `count`, `suggestion` and `distance`.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a suggestion must be more frequent than the text: {min_ratio}"
        )
    length, count = F.length("folded"), col("count")
    texts = counts.withColumn("folded", lower(trim("text"))).filter(
        length >= min_length
    )
    frequent = texts.filter(count >= min_ratio).withColumn(
        "offer", struct((-count).alias("rarity"), "text", "count", "folded")
    )
    candidates = (
        _gap_pattern_keys(frequent.filter(length <= MAX_PATTERN_TEXT_LENGTH))
        .groupBy("pieces")
        .agg(F.min("offer").alias("offer"))
        .unionByName(
            _segment_keys(frequent.filter(length > MAX_PATTERN_TEXT_LENGTH), 0).select(
                "pieces", "offer"
            )
        )
    )
    probes = _gap_pattern_keys(
        texts.filter(length <= MAX_PATTERN_TEXT_LENGTH + MAX_EDITS)
    ).unionByName(
        _segment_keys(
            texts.filter(length > MAX_PATTERN_TEXT_LENGTH - MAX_EDITS), MAX_EDITS
        )
    )
    # Force a sort-merge join: Spark estimates the size of the patterns from the small input they
    # are exploded from, and might otherwise auto-broadcast them.
    distance = levenshtein("folded", "offer.folded", MAX_EDITS)
    return (
        probes.join(candidates.hint("merge"), "pieces")
        .filter(col("offer.count") >= count * min_ratio)
        .filter(distance >= 0)
        .groupBy("text", "count")
        .agg(F.min(struct(distance.alias("distance"), "offer")).alias("best"))
        .select(
            "text", "count", col("best.offer.text").alias("suggestion"), "best.distance"
        )
    )


def _gap_pattern_keys(texts: DataFrame) -> DataFrame:
    """Explode each string into a `pieces` join key for every choice of zero, one or two gaps."""
    all_patterns = current_patterns = texts.withColumn("pieces", array("folded"))
    last_piece = element_at("pieces", -1)
    position = col("place")
    # Even positions fall between two characters, odd positions on a character.
    prefix = substring(last_piece, 1, shiftright(position, 1))
    suffix = substr(last_piece, shiftright(position + 1, 1) + 1)
    for num_gaps in range(MAX_EDITS):
        current_patterns = (
            current_patterns.withColumn(
                "place", _explode_range(lit(0), 2 * F.length(last_piece))
            )
            .withColumn(
                "pieces", concat(F.slice("pieces", 1, num_gaps), array(prefix, suffix))
            )
            .drop("place")
        )
        all_patterns = all_patterns.unionByName(current_patterns)
    return all_patterns


def _segment_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode each string into `pieces` keys matching a third of any string within `max_edits`."""
    length = col("size")
    segment_index = col("third")
    width = floor(length / 3).cast("int")
    segment = substring("folded", segment_index * width + col("shift") + 1, width)
    return (
        texts.withColumn(
            "size",
            _explode_range(
                F.length("folded") - max_edits, F.length("folded") + max_edits
            ),
        )
        .withColumn("third", _explode_range(lit(0), lit(2)))
        .withColumn("shift", _explode_range(lit(-max_edits), lit(max_edits)))
        .withColumn(
            "pieces",
            array(length.cast("string"), segment_index.cast("string"), segment),
        )
        .drop("size", "third", "shift")
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))
