"""Record linkage: match records without a parseable id to stored airports.

The match score is the total weight of the fields on which a record and an airport agree. To avoid
pairwise scoring, airports are counted by blocking key, with one key for every field combination
that reaches the minimum score. Each record probes this index with its own keys, and its best hits
give the exact top score and the number of tied airports. Candidates are never truncated, and even
a code shared by a third of all airports is only one index row to join against.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    nullif,
    soundex,
    struct,
    when,
    xxhash64,
)

from tarmac.airports import AIRPORTS
from tarmac.functions.geo import (
    AXES,
    to_cartesian,
    neighbouring_cells,
    great_circle_distance,
    grid_cell,
    point_columns,
)
from tarmac.functions.text import normalise_for_matching, normalised_words
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.operators.validation import validate_raw
from tarmac.session import materialize

# Weight per match field. `name` is a name's non-generic words and `name_sound` is the Soundex code
# of the first one, so an exact name match scores both. No single field reaches the minimum score.
MATCH_WEIGHTS = {"icao": 4, "site": 4, "name": 1, "name_sound": 2, "iata": 2, "city": 1}
MIN_MATCH_SCORE = 6
# Positions always match on `site` within half this distance, and never beyond 2.6 times it.
SITE_METRES = 2000.0

# Stop words describing the facility type, which often vary between names for the same airport.
GENERIC_WORDS = (
    "aerodrome air airfield airpark airport airstrip base field heliport international municipal "
    "regional seaplane"
).split()

FieldCombination = tuple[str, ...]


def _total_weight(fields: FieldCombination) -> int:
    return sum(MATCH_WEIGHTS[field] for field in fields)


SUFFICIENT_COMBINATIONS = [
    fields
    for size in range(len(MATCH_WEIGHTS))
    for fields in combinations(MATCH_WEIGHTS, size + 1)
    if _total_weight(fields) >= MIN_MATCH_SCORE
    and ("name_sound" in fields or "name" not in fields)
]
MINIMAL_COMBINATIONS = [
    fields
    for fields in SUFFICIENT_COMBINATIONS
    if not any(set(other) < set(fields) for other in SUFFICIENT_COMBINATIONS)
]


def match_without_id(raw_records: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one match result for each raw record without a parseable id.

    Returns:
        `record_id`; `status` ('matched', 'ambiguous' or 'unmatched'); the matched `airport_id`;
        the number of `candidates` with the top `score`; the matching fields as `evidence`; the
        match's `name_similarity` (0 to 1) and `distance_metres`; and `loadable`, whether the record
        is valid once assigned the matched id.
    """
    records_without_id = materialize(
        validate_raw(raw_records, AIRPORTS)
        .filter("airport_id IS NULL")
        .withColumns({**to_cartesian(), "otherwise_valid": F.size("errors") == 1})
        .select("record_id", "name", "city", "iata", "icao", *AXES, "otherwise_valid")
    )
    stored = airports.withColumns(to_cartesian())
    best_matches = materialize(
        _find_best_matches(records_without_id, repartition_small_input(stored))
    )

    airport_details = stored.select("airport_id", struct("name", *AXES).alias("found"))
    enriched_matches = salted_join(
        best_matches, airport_details, "airport_id", spread_by="record_id", how="left"
    )
    is_matched = col("airport_id").isNotNull()
    status = when(is_matched, "matched").when(col("candidates") > 1, "ambiguous")
    return records_without_id.join(enriched_matches, "record_id", "left").select(
        "record_id",
        status.otherwise("unmatched").alias("status"),
        "airport_id",
        coalesce("candidates", lit(0)).alias("candidates"),
        "score",
        "evidence",
        _levenshtein_similarity(col("name"), col("found.name")).alias(
            "name_similarity"
        ),
        great_circle_distance(point_columns(), point_columns("found.")).alias(
            "distance_metres"
        ),
        (is_matched & col("otherwise_valid")).alias("loadable"),
    )


def _find_best_matches(records: DataFrame, stored: DataFrame) -> DataFrame:
    airport_fields = materialize(
        _extract_match_fields(
            stored, "airport_id", grid_cell(point_columns(), SITE_METRES)
        )
    )
    probes = materialize(_build_probe_keys(records, airport_fields))
    index = (
        _explode_blocking_keys(
            _find_candidates(airport_fields, probes),
            "airport_id",
            SUFFICIENT_COMBINATIONS,
        )
        .groupBy("shared")
        .agg(count("*").alias("candidates"), F.min("airport_id").alias("airport_id"))
    )
    # A top-scoring combination covers all its airports' matching fields, so none is double-counted.
    candidates_by_score = (
        salted_join(probes, index, "shared", spread_by="record_id")
        .groupBy("record_id", "score")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("airport_id").alias("airport_id"),
            F.min("evidence").alias("evidence"),
        )
    )
    return (
        candidates_by_score.groupBy("record_id")
        .agg(
            F.max(struct("score", "candidates", "airport_id", "evidence")).alias("best")
        )
        .select("record_id", "best.*")
        .withColumn("airport_id", when(col("candidates") == 1, col("airport_id")))
    )


def _build_probe_keys(records: DataFrame, airport_fields: DataFrame) -> DataFrame:
    """Build each record's blocking keys, using every occupied neighbouring cell as a `site`."""
    record_fields = _extract_match_fields(
        records, "record_id", neighbouring_cells(point_columns(), SITE_METRES)
    )
    record_cells = record_fields.withColumn("site", explode("site"))
    occupied_cells = salted_join(
        record_cells, airport_fields.select("site").distinct(), "site", "record_id"
    )
    with_site = [fields for fields in SUFFICIENT_COMBINATIONS if "site" in fields]
    without_site = [
        fields for fields in SUFFICIENT_COMBINATIONS if "site" not in fields
    ]
    return _explode_blocking_keys(occupied_cells, "record_id", with_site).unionByName(
        _explode_blocking_keys(
            record_fields.withColumn("site", get("site", 0)), "record_id", without_site
        )
    )


def _find_candidates(airport_fields: DataFrame, probes: DataFrame) -> DataFrame:
    """Prefilter to airports that reach the minimum score for any record, using only key hashes."""
    digest = xxhash64("evidence", "shared").alias("digest")
    airport_hashes = _explode_blocking_keys(
        airport_fields, "airport_id", MINIMAL_COMBINATIONS
    ).select("airport_id", digest)
    candidates = salted_join(
        airport_hashes, probes.select(digest).distinct(), "digest", "airport_id"
    )
    return airport_fields.join(candidates, "airport_id", "left_semi")


def _explode_blocking_keys(
    df: DataFrame, id_column: str, field_combinations: Sequence[FieldCombination]
) -> DataFrame:
    """Emit the id and blocking key (`shared`) for each combination with no null fields."""
    combinations_sql = ", ".join(
        f"('{'+'.join(fields)}', {_total_weight(fields)}, {', '.join(str(c in fields) for c in MATCH_WEIGHTS)})"
        for fields in field_combinations
    )
    flags_sql = ", ".join(f"uses_{field}" for field in MATCH_WEIGHTS)
    key_sql = ", ".join(
        f"if(uses_{field}, {field}, NULL) AS {field}" for field in MATCH_WEIGHTS
    )
    return (
        df.selectExpr(
            "*", f"inline(array({combinations_sql})) AS (evidence, score, {flags_sql})"
        )
        .filter(
            " AND ".join(
                f"({field} IS NOT NULL OR NOT uses_{field})" for field in MATCH_WEIGHTS
            )
        )
        .selectExpr(id_column, "evidence", "score", f"struct({key_sql}) AS shared")
    )


def _extract_match_fields(df: DataFrame, id_column: str, site: Column) -> DataFrame:
    name_words = array_except(normalised_words(col("name")), lit(GENERIC_WORDS))
    return df.withColumn("name_words", name_words).select(
        id_column,
        normalise_for_matching(col("icao")).alias("icao"),
        when(isnotnull("x"), site).alias("site"),
        _join_words(col("name_words")).alias("name"),
        soundex(get("name_words", 0)).alias("name_sound"),
        normalise_for_matching(col("iata")).alias("iata"),
        _join_words(normalised_words(col("city"))).alias("city"),
    )


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    left = _join_words(normalised_words(left))
    right = _join_words(normalised_words(right))
    return 1 - levenshtein(left, right) / greatest(length(left), length(right))


def _join_words(words: Column) -> Column:
    return nullif(array_join(words, " "), lit(""))
