"""Detect anomalies in accepted updates, such as swapped coordinates.

An airport's baseline position and altitude are the medians over its updates and stored row, which
are robust to a few outliers. The typical deviation from the baseline is estimated from the whole
feed, and an update's anomaly score is its own deviation as a multiple of that.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from tarmac.airports import AIRPORTS
from tarmac.functions.geo import (
    to_cartesian,
    great_circle_distance,
    is_valid_position,
    point_columns,
)
from tarmac.operators import feed
from tarmac.operators.skew import salted_join
from tarmac.schemas import POSITION_COLUMNS
from tarmac.session import materialize

log = logging.getLogger(__name__)

# Fraction of updates assumed to be normal. Scores are scaled by the deviation at this quantile,
# with measurement noise as a lower bound.
BASELINE_QUANTILE = 0.9
NOISE_METRES = 100.0
NOISE_FEET = 5.0
ANOMALY_THRESHOLD = 10.0

MAX_DISTANCE_METRES = 20_015_087.0
FEET_PER_METRE = 3.28084


def score_updates(
    messages: DataFrame, airports: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for each accepted message.

    Returns:
        The log position and `airport_id`; the deviations from the baseline, `position_jump_metres`
        (null for invalid coordinates) and `altitude_jump_feet`; `score`; `suspicious`, whether the
        score exceeds `threshold`; and `reasons`, a comma-separated list of likely errors.
    """
    columns = ["airport_id", "latitude", "longitude", "altitude"]
    updates = materialize(
        feed.deduplicate_by_position(
            feed.get_accepted_updates(messages, AIRPORTS).select(
                *POSITION_COLUMNS, *columns
            )
        )
    )
    baselines = _compute_baselines(updates.select(*columns), airports.select(*columns))
    jump_metres = col("position_jump_metres")
    jump_feet = col("altitude_jump_feet")
    deviations = materialize(
        salted_join(updates, baselines, "airport_id", spread_by="msg_offset")
        .withColumn(
            "position_jump_metres", _metres_from_baseline("latitude", "longitude")
        )
        .withColumn(
            "altitude_jump_feet", F.abs(col("altitude") - col("usual_altitude"))
        )
    )

    quantiles = deviations.agg(
        percentile_approx(jump_metres, BASELINE_QUANTILE),
        percentile_approx(jump_feet, BASELINE_QUANTILE),
    ).first()
    scale_metres = max(quantiles[0] or 0, NOISE_METRES)
    scale_feet = max(quantiles[1] or 0, NOISE_FEET)
    log.info(
        "Ordinary updates stay within %.0f m and %.0f ft", scale_metres, scale_feet
    )

    position_score = coalesce(jump_metres, lit(MAX_DISTANCE_METRES)) / scale_metres
    altitude_score = jump_feet / scale_feet
    reasons = concat_ws(
        ",",
        when(
            position_score > threshold,
            _classify_position_error(threshold * scale_metres),
        ),
        when(altitude_score > threshold, _classify_altitude_error(scale_feet)),
    )
    score = greatest(position_score, altitude_score)
    return deviations.select(
        *POSITION_COLUMNS,
        "airport_id",
        jump_metres,
        jump_feet,
        score.alias("score"),
        (score > threshold).alias("suspicious"),
        reasons.alias("reasons"),
    )


def _compute_baselines(updates: DataFrame, airports: DataFrame) -> DataFrame:
    # Include the stored row twice so that it outweighs a single conflicting update.
    observations = updates.unionByName(airports).unionByName(airports)
    values = {**to_cartesian(), "altitude": col("altitude")}
    medians = (
        percentile_approx(value.cast("double"), 0.5, 100).alias(f"usual_{name}")
        for name, value in values.items()
    )
    return observations.groupBy("airport_id").agg(*medians)


def _metres_from_baseline(latitude: Column | str, longitude: Column | str) -> Column:
    return great_circle_distance(
        to_cartesian(latitude, longitude).values(), point_columns("usual_")
    )


def _classify_position_error(tolerance_metres: float) -> Column:
    """Classify the error by testing whether a coordinate swap or sign flip matches the baseline."""
    latitude = col("latitude")
    longitude = col("longitude")
    flipped_distance = least(
        _metres_from_baseline(-latitude, longitude),
        _metres_from_baseline(latitude, -longitude),
    )
    return (
        when(
            _metres_from_baseline(longitude, latitude) <= tolerance_metres,
            "swapped_coordinates",
        )
        .when(flipped_distance <= tolerance_metres, "flipped_sign")
        .when(is_valid_position(latitude, longitude), "position_jump")
        .otherwise("impossible_position")
    )


def _classify_altitude_error(tolerance_feet: float) -> Column:
    is_in_metres = (
        F.abs(col("altitude") - col("usual_altitude") / FEET_PER_METRE)
        <= tolerance_feet
    )
    return when(is_in_metres, "altitude_in_metres").otherwise("altitude_jump")
