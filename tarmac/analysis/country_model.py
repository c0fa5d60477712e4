"""Predict the country from coordinates for airports whose country is reported as unknown.

The model is a nearest-prototype classifier. Each cell of a 3D grid is reduced to one prototype:
its most frequent country, located at the centroid of that country's airports in the cell. Eight
cells cover the Earth, and any cell containing multiple countries is subdivided, so the resolution
adapts to each region. A position takes the label of the nearest prototype in the surrounding cells.
Distances are discounted by airport count, so an isolated misspelling carries little weight.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    greatest,
    lit,
    some,
    struct,
    transform,
    when,
)

from tarmac.functions.geo import (
    AXES,
    to_cartesian,
    neighbouring_cells,
    chord_distance,
    grid_cell,
    is_valid_position,
    point_columns,
)
from tarmac.functions.text import UNKNOWN_LABEL, label_or_unknown, trim_to_null
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.session import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

# Cell sizes in metres, down to the precision of a 32-bit coordinate.
GRID_SUBDIVISIONS = 4
GRID_CELL_SIZES = tuple(2.0**24 / GRID_SUBDIVISIONS**level for level in range(13))
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class CountryPredictions:
    """Predictions for every airport with a valid position, and the holdout accuracy.

    Attributes:
        predictions: `airport_id`, `split` ('train', 'test' or 'missing') and `predicted_country`.
        accuracy: Exact-match accuracy on the holdout set; None if that set is empty.
    """

    predictions: DataFrame
    accuracy: float | None


def predict_countries(airports: DataFrame) -> CountryPredictions:
    """Train and evaluate on an 80/20 split of labelled airports, and predict for all airports."""
    split = (
        when(label_or_unknown(trim_to_null(col("country"))) == UNKNOWN_LABEL, "missing")
        .when(col("airport_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = (
        repartition_small_input(airports)
        .filter(is_valid_position())
        .withColumns({**to_cartesian(), "split": split})
        .select("airport_id", "split", "country", *AXES)
    )
    predictions = materialize(_predict(features, features.filter("split = 'train'")))

    is_correct = equal_null("country", "predicted_country").cast("int")
    test_count, accuracy = (
        predictions.filter("split = 'test'").agg(count("*"), avg(is_correct)).first()
    )
    log.info("Country model: accuracy %s on %d held-out airports", accuracy, test_count)
    return CountryPredictions(
        predictions.select("airport_id", "split", "predicted_country"), accuracy
    )


def _predict(features: DataFrame, train: DataFrame) -> DataFrame:
    prototypes = materialize_as_parquet(_build_prototypes(train))
    cell_sizes = [
        cell_size for (cell_size,) in prototypes.select("side").distinct().collect()
    ]
    if not cell_sizes:
        return features.withColumn("predicted_country", lit(None).cast("string"))

    # The eight cells nearest to a position are those that share its nearest grid corner.
    cell_size = col("side")
    far_corner = [(col("cell")[axis] + 1) * cell_size for axis in AXES]
    prototype = struct("label", "airports", "vagueness", *point_columns("centre_"))
    prototypes_by_corner = (
        prototypes.withColumn(
            "corner", explode(neighbouring_cells(far_corner, cell_size))
        )
        .groupBy(struct(cell_size, "corner").alias("site"))
        .agg(collect_list(prototype).alias("around"))
    )
    nearest_corner = grid_cell(
        [coord + cell_size / 2 for coord in point_columns()], cell_size
    ).alias("corner")
    airport_corners = features.withColumn("side", explode(lit(cell_sizes))).select(
        *features.columns, struct(cell_size, nearest_corner).alias("site")
    )

    def score_prototype(candidate: Column) -> Column:
        distance = (
            chord_distance(
                point_columns(), [candidate[f"centre_{axis}"] for axis in AXES]
            )
            + candidate["vagueness"]
        )
        return struct(
            distance / F.pow(candidate["airports"], 0.25),
            candidate["label"].alias("label"),
        )

    best_match = F.min(array_min(transform("around", score_prototype)))
    return (
        salted_join(
            airport_corners, prototypes_by_corner, "site", spread_by="airport_id"
        )
        .groupBy("airport_id", "split", "country")
        .agg(best_match["label"].alias("predicted_country"))
    )


def _build_prototypes(train: DataFrame) -> DataFrame:
    """Build one prototype per occupied cell that is top-level or has a multi-country parent."""
    cell_size = col("side")
    # Sum integer metres so that centroids don't depend on floating-point summation order.
    centroids = (
        (F.sum(col(axis).cast("long")) / count("*")).alias(f"centre_{axis}")
        for axis in AXES
    )
    extent = greatest(*(F.max(axis) - F.min(axis) for axis in AXES))
    country_stats = (
        train.withColumn("side", explode(lit(list(GRID_CELL_SIZES))))
        .withColumns(
            {"cell": grid_cell(point_columns(), cell_size), "label": col("country")}
        )
        .groupBy("side", "cell", "label")
        .agg(count("*").alias("airports"), extent.alias("extent"), *centroids)
    )
    top_country = F.max(
        struct("airports", "label", "extent", *point_columns("centre_"))
    ).alias("leader")
    cells = (
        country_stats.groupBy("side", "cell")
        .agg(top_country, (count("*") > 1).alias("is_mixed"))
        .select("side", "cell", "is_mixed", "leader.*")
    )
    parent_window = Window.partitionBy(
        cell_size, grid_cell([cells.cell[axis] for axis in AXES], GRID_SUBDIVISIONS)
    )
    labels_differ = F.min("label").over(parent_window) != F.max("label").over(
        parent_window
    )
    return (
        cells.withColumn(
            "is_needed", some("is_mixed").over(parent_window) | labels_differ
        )
        .filter(col("is_needed") | (cell_size == GRID_CELL_SIZES[0]))
        # A centroid approximates its airports' positions only to within about half their extent.
        .withColumn(
            "vagueness", when(col("is_mixed"), cell_size).otherwise(col("extent")) / 2
        )
        .drop("is_mixed", "is_needed", "extent")
    )
