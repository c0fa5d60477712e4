"""Model upsert duration as a function of record count, to help choose a micro-batch size.

The model is a fixed cost plus a cost per record. It minimises absolute rather than squared error,
because a few outliers (stalls of many seconds) would otherwise skew the fit for typical upserts.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from tarmac.analysis.timings import UPSERT_METRIC, get_valid_samples
from tarmac.session import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
REWEIGHTING_PASSES = 4
# Lower bound on residuals, in seconds, so that a zero residual doesn't get infinite weight.
MIN_RESIDUAL = 1e-4


@dataclass(frozen=True)
class UpsertCostModel:
    """A linear model with a non-negative slope and predictions clamped at zero."""

    fixed_seconds: float
    seconds_per_record: float

    def seconds(self, record_count: Column) -> Column:
        return greatest(
            record_count * self.seconds_per_record + self.fixed_seconds, lit(0.0)
        )

    def records_within(self, budget_seconds: float) -> float:
        """Return the largest batch size predicted to be written within `budget_seconds`."""
        remaining_seconds = budget_seconds - self.fixed_seconds
        if remaining_seconds < 0:
            return 0
        return (
            remaining_seconds // self.seconds_per_record
            if self.seconds_per_record
            else math.inf
        )


@dataclass(frozen=True)
class UpsertForecast:
    """A fitted cost model, its predictions for all samples, and its error on the test set."""

    cost: UpsertCostModel | None
    predictions: DataFrame
    mean_absolute_error: float | None


def forecast_upserts(timings: DataFrame) -> UpsertForecast:
    """Fit and evaluate on an 80/20 train/test split, then predict for all upsert samples."""
    record_count = col("record_count")
    duration = col("duration_seconds")
    upserts = timings.filter(
        (col("metric") == UPSERT_METRIC) & (record_count >= 0) & (duration >= 0)
    )
    split = when(col("sample_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    upserts = upserts.select("sample_id", split.alias("split"), record_count, duration)
    samples = materialize(get_valid_samples(upserts))

    model = fit_cost_model(samples.filter("split = 'train'"))
    predicted = model.seconds(record_count) if model else lit(None).cast("double")
    mae = (
        samples.filter("split = 'test'")
        .agg(avg(F.abs(predicted - duration)))
        .first()[0]
    )
    log.info(
        "Upsert model: %s, mean absolute error %s s on held-out readings", model, mae
    )
    predictions = samples.drop(duration).withColumn("predicted_seconds", predicted)
    return UpsertForecast(model, predictions, mae)


def fit_cost_model(samples: DataFrame) -> UpsertCostModel | None:
    """Fit by iteratively reweighted least squares, one aggregation per pass; None if empty."""
    model = _fit_weighted_least_squares(samples, lit(1.0))
    for _ in range(REWEIGHTING_PASSES if model else 0):
        residual = F.abs(model.seconds(col("record_count")) - col("duration_seconds"))
        model = _fit_weighted_least_squares(
            samples, 1 / greatest(residual, lit(MIN_RESIDUAL))
        )
    return model


def _fit_weighted_least_squares(
    samples: DataFrame, weight: Column
) -> UpsertCostModel | None:
    x = col("record_count").cast("double")
    y = col("duration_seconds")
    total_weight, *sums = samples.agg(
        *(F.sum(weight * term) for term in (1, x, y, x * x, x * y))
    ).first()
    if not total_weight:
        return None
    mean_x, mean_y, mean_xx, mean_xy = (value / total_weight for value in sums)
    variance = mean_xx - mean_x * mean_x
    slope = (
        max((mean_xy - mean_x * mean_y) / variance, 0.0)
        if variance > 1e-12 * mean_xx
        else 0.0
    )
    return UpsertCostModel(mean_y - slope * mean_x, slope)
