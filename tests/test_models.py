"""Model tests using held-out data and synthetic airports with injected errors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tarmac import schemas
from tarmac.analysis.country_model import predict_countries
from tarmac.analysis.matching import MIN_MATCH_SCORE, MATCH_WEIGHTS, match_without_id
from tarmac.analysis.suspicious import score_updates
from tarmac.analysis.timings import UPSERT_METRIC
from tarmac.analysis.upsert_model import UpsertCostModel, forecast_upserts
from tarmac.plans import models
from tarmac.sources.tables import Tables
from tests.support import plain
from tests.support.builders import (
    START,
    make_airport,
    make_airports_df,
    make_message,
    messages,
    make_raw_records_df,
    record,
)
from tests.support.compare import rows


@pytest.fixture
def sample(spark, sample_dir):
    return Tables(spark, sample_dir)


def make_country_grid(spark, degrees):
    """Generate airports in 40 countries within a square `degrees` wide on the antimeridian."""
    rng = random.Random(10)

    def random_position():
        return rng.uniform(0, degrees), (rng.uniform(-degrees, degrees) / 2) % 360 - 180

    centers, positions = (
        [random_position() for _ in range(count)] for count in (40, 2000)
    )
    countries = [
        str(plain.metres_between(position, centers).argmin()) for position in positions
    ]
    return make_airports_df(
        spark,
        [
            make_airport(n, latitude=lat, longitude=lon, country=countries[n])
            for n, (lat, lon) in enumerate(positions)
        ],
    )


def make_upsert_timings_df(spark, sizes_and_durations):
    readings = [
        (n, 0, n, UPSERT_METRIC, START, *pair)
        for n, pair in enumerate(sizes_and_durations)
    ]
    return spark.createDataFrame(readings, schemas.TIMINGS_SCHEMA)


@pytest.mark.parametrize("degrees", [None, 60, 0.5])
def test_country_accuracy_is_close_to_nearest_neighbour_baseline(
    spark, sample, degrees
):
    lookup_df = make_country_grid(spark, degrees) if degrees else sample.lookup()
    result = predict_countries(lookup_df)
    labelled_rows = result.predictions.join(lookup_df, "airport_id").collect()
    train, test = (
        [row for row in labelled_rows if row.split == split]
        for split in ("train", "test")
    )

    positions = [(row.latitude, row.longitude) for row in train]
    distances = (
        plain.metres_between((row.latitude, row.longitude), positions) for row in test
    )
    nearest = [train[row_distances.argmin()] for row_distances in distances]
    baseline = np.mean(
        [row.country == neighbour.country for row, neighbour in zip(test, nearest)]
    )
    accuracy = np.mean([row.country == row.predicted_country for row in test])
    assert len(test) >= 300 and result.accuracy == pytest.approx(accuracy)
    assert accuracy >= baseline - 0.04


def test_country_predictions_are_accurate_in_dense_region_of_large_dataset(spark):
    """40% of the airports lie in a grid of 36 countries spanning half a degree."""
    is_dense = "pmod(hash(id), 5) < 2"
    lookup_df = (
        spark.range(0, 400_000, 1, 4)
        .selectExpr("id", "rand(1) AS north", "rand(2000) AS east")
        .selectExpr(
            "id AS airport_id",
            f"if({is_dense}, 47 + north / 2, degrees(asin(2 * north - 1))) AS latitude",
            f"if({is_dense}, 8 + east / 2, 360 * east - 180) AS longitude",
            f"concat_ws(' ', {is_dense}, int(6 * north), int(6 * east)) AS country",
        )
    )
    labelled_df = predict_countries(lookup_df).predictions.join(lookup_df, "airport_id")
    dense_test_df = labelled_df.where("split = 'test' AND country LIKE 'true%'")
    assert (
        dense_test_df.selectExpr("avg(int(country = predicted_country))").first()[0]
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_predictions(sample):
    masked_country = when(col("airport_id") % 5 == 0, "Elsewhere").otherwise(
        col("country")
    )
    original_predictions, masked_predictions = (
        rows(
            predict_countries(lookup_df).predictions, "airport_id", "predicted_country"
        )
        for lookup_df in (
            sample.lookup(),
            sample.lookup().withColumn("country", masked_country),
        )
    )
    assert original_predictions == masked_predictions


def test_single_training_airport_gives_predictions_at_any_distance(spark):
    other_airports = [
        make_airport(2, latitude=-10.0, longitude=-160.0, country=" Unknown "),
        make_airport(3, latitude=-90.0, longitude=0.0, country="\\N"),
        make_airport(4, latitude=0.0, longitude=0.0),
        make_airport(5, latitude=1.0, longitude=1.0, country="Held out"),
    ]
    train_airport = make_airport(1, latitude=10.0, longitude=20.0, country="Northland ")
    splits = [(2, "missing"), (3, "missing"), (5, "test")]
    assert rows(
        predict_countries(make_airports_df(spark, other_airports)).predictions
    ) == [(*row, None) for row in splits]
    assert rows(
        predict_countries(
            make_airports_df(spark, [train_airport, *other_airports])
        ).predictions
    ) == [(*row, "Northland ") for row in [(1, "train"), *splits]]


def test_upsert_forecast_is_no_worse_than_least_squares(sample):
    forecast = forecast_upserts(sample.timings())
    actuals_df = sample.timings().select("sample_id", "duration_seconds").distinct()
    joined_pdf = forecast.predictions.join(actuals_df, "sample_id").toPandas()
    train = joined_pdf[joined_pdf.split == "train"]
    test = joined_pdf[joined_pdf.split == "test"]

    coefficients = np.polyfit(train.record_count, train.duration_seconds, 1)
    baseline_mae = (
        (np.polyval(coefficients, test.record_count) - test.duration_seconds)
        .abs()
        .mean()
    )
    mae = (test.predicted_seconds - test.duration_seconds).abs().mean()
    assert len(test) >= 100 and forecast.mean_absolute_error == pytest.approx(mae)
    assert mae <= baseline_mae


def test_upsert_cost_model_is_robust_to_outliers(spark):
    readings = [(n, 0.02 + n / 1000 + (30 if n % 47 == 0 else 0)) for n in range(1000)]
    cost = forecast_upserts(make_upsert_timings_df(spark, readings)).cost
    assert (cost.fixed_seconds, cost.seconds_per_record) == pytest.approx(
        (0.02, 0.001), rel=0.01
    )
    assert cost.records_within(0.52) == pytest.approx(500, abs=5)


@pytest.mark.parametrize(
    "readings",
    [
        [(n, 10.0 - n) for n in range(10)],
        [(n, max(0.0, n - 5.0)) for n in range(10)],
        [(7, 0.1 * n) for n in range(10)],
        [(0, 0.0)] * 3 + [(None, 1.0), (-1, 1.0), (1, math.nan), (2**62, math.inf)],
    ],
)
def test_upsert_predictions_are_finite_non_negative_and_non_decreasing(spark, readings):
    predictions_df = forecast_upserts(
        make_upsert_timings_df(spark, readings)
    ).predictions
    seconds = [
        predicted
        for _, predicted in rows(predictions_df, "record_count", "predicted_seconds")
    ]
    assert seconds == sorted(seconds) and 0 <= seconds[0] <= seconds[-1] < math.inf


def test_upsert_forecast_fits_timings_with_negative_intercept(spark):
    readings = [(n, (n - 1000) / 100) for n in range(1000, 1200)]
    assert (
        forecast_upserts(make_upsert_timings_df(spark, readings)).mean_absolute_error
        < 1e-6
    )


def test_upsert_cost_is_none_without_training_rows(spark):
    forecast = forecast_upserts(make_upsert_timings_df(spark, [(5, 1.0)]))
    assert (forecast.cost, rows(forecast.predictions)) == (None, [(0, "test", 5, None)])
    assert UpsertCostModel(1.0, 0.0).records_within(0.5) == 0


def test_matching_recovers_masked_ids(sample):
    true_ids = {
        r.record_id: plain.integer(r.raw_id) for r in sample.records().collect()
    }
    lookup_ids = {row.airport_id for row in sample.lookup().collect()}
    masked_df = sample.records().withColumn("raw_id", lit(""))
    matches = match_without_id(masked_df, sample.lookup()).collect()
    matches = [m for m in matches if true_ids[m.record_id] is not None]

    correct_count = sum(m.airport_id == true_ids[m.record_id] for m in matches)
    assert correct_count >= 0.97 * sum(m.status == "matched" for m in matches)
    assert correct_count >= 0.95 * sum(
        true_ids[m.record_id] in lookup_ids for m in matches
    )


def test_matching_requires_min_score_and_unique_best_candidate(spark, as_if_large):
    lookup_rows = [
        make_airport(1, name="Émile Field", latitude=10.0, longitude=179.999),
        make_airport(2, name="Birch Airport", icao="SAME"),
        *(make_airport(n, name="Cedar Airport", icao="SAME") for n in range(3, 503)),
    ]
    records = [
        record(id="1"),
        record(id="", name="EMMILE Heliport", latitude="10", longitude="-179.999"),
        record(id="abc", name="Birch Airfield", icao=" same", altitude="?"),
        record(id=None, name="Cedar", icao="SAME"),
        record(id="\\N", name="Dune", icao="SAME"),
    ]
    matches_df = match_without_id(
        make_raw_records_df(spark, records), make_airports_df(spark, lookup_rows)
    )
    assert rows(
        matches_df, "record_id", "status", "airport_id", "candidates", "loadable"
    ) == [
        (1, "matched", 1, 1, True),
        (2, "matched", 2, 1, False),
        (3, "ambiguous", None, 500, False),
        (4, "unmatched", None, 0, False),
    ]


def test_flags_only_injected_anomalies_with_correct_reasons(spark):
    rng = random.Random(11)
    injectors = {
        "": lambda lat, lon, alt_ft: (lat, lon, alt_ft),
        "swapped_coordinates": lambda lat, lon, alt_ft: (lon, lat, alt_ft),
        "flipped_sign": lambda lat, lon, alt_ft: (-lat, lon, alt_ft),
        "position_jump": lambda lat, lon, alt_ft: (lat + 1, lon, alt_ft),
        "impossible_position": lambda lat, lon, alt_ft: (0, 0, alt_ft),
        "altitude_in_metres": lambda lat, lon, alt_ft: (lat, lon, alt_ft * 0.3048),
        "position_jump,altitude_jump": lambda lat, lon, alt_ft: (
            lat - 2,
            lon,
            -(2**31),
        ),
    }
    sites = [
        (rng.uniform(20, 60), rng.choice([rng.uniform(-170, 0), 179.9999]), 3000)
        for _ in range(60)
    ]
    anomalies = rng.choices(list(injectors), weights=[100, 1, 1, 1, 1, 1, 1], k=900)
    updates = []
    for offset, anomaly in enumerate(anomalies):
        key = rng.choice([0, rng.randrange(60)])
        lat, lon, alt_ft = sites[key]
        lon = (rng.gauss(lon, 0.0005) + 180) % 360 - 180
        coords = injectors[anomaly](
            rng.gauss(lat, 0.0005), lon, alt_ft + rng.randrange(5)
        )
        updates.append(
            make_message(
                offset,
                id=key,
                latitude=coords[0],
                longitude=coords[1],
                altitude=coords[2],
            )
        )
    lookup_rows = [
        make_airport(n, latitude=a, longitude=b, altitude=c)
        for n, (a, b, c) in enumerate(sites)
    ]

    scores_df = score_updates(
        messages(spark, updates + updates[:50]), make_airports_df(spark, lookup_rows)
    )
    assert set(anomalies) == set(injectors)
    assert rows(scores_df, "msg_offset", "suspicious", "reasons") == [
        (offset, anomaly != "", anomaly) for offset, anomaly in enumerate(anomalies)
    ]


def test_top_scores_and_ties_match_brute_force_scoring(spark, as_if_large):
    rng = random.Random(13)
    phonetic_codes = {
        "Alder": "A",
        "Aldir": "A",
        "Birch": "B",
        "Cedar": "C",
        None: None,
    }
    choices = {
        "name": list(phonetic_codes),
        "city": ["Dune", "Elm", "Fir", None],
        "iata": ["AAA", "BBB", "CCC", None],
        "icao": [*map(str, range(25)), None],
        "latitude": [*map(float, range(1, 25)), None],
    }
    lookup_rows, input_rows = (
        [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        for count in (40, 300)
    )

    def score_pair(left, right):
        matched_fields = {
            name
            for name in choices
            if left[name] is not None and left[name] == right[name]
        }
        if (
            left["name"]
            and phonetic_codes[left["name"]] == phonetic_codes[right["name"]]
        ):
            matched_fields.add("name_sound")
        return sum(
            MATCH_WEIGHTS[name.replace("latitude", "site")] for name in matched_fields
        )

    expected = []
    for record_id, values in enumerate(input_rows):
        scores = [score_pair(values, candidate) for candidate in lookup_rows]
        best_score = max(scores) if max(scores) >= MIN_MATCH_SCORE else None
        matched_id = scores.index(best_score) if scores.count(best_score) == 1 else None
        expected.append((record_id, best_score, scores.count(best_score), matched_id))

    matches_df = match_without_id(
        make_raw_records_df(
            spark, [record(id="", longitude="5", **values) for values in input_rows]
        ),
        make_airports_df(
            spark,
            [
                make_airport(n, longitude=5.0, **values)
                for n, values in enumerate(lookup_rows)
            ],
        ),
    )
    assert {min(candidates, 2) for _, _, candidates, _ in expected} == {0, 1, 2}
    assert (
        rows(matches_df, "record_id", "score", "candidates", "airport_id") == expected
    )
