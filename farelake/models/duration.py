"""Trip duration prediction from features known at pickup time.

The model is a linear regression of log minutes on distance, hour, pickup zone and dropoff zone.
Trips with identical features are pre-aggregated, and the normal equations are solved over the
resulting weighted rows, whose count plateaus as the number of trips grows.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.functions.numbers import clamp, round_to_step
from farelake.models.predictors import (
    get_ridge_params,
    traffic_hour,
    with_feature_vector,
)
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import DISTANCE_MILES, DURATION_MINUTES, PICKUP_AT, ROUTE
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize_with_metrics, store

logger = logging.getLogger(__name__)

_FALLBACK_MINUTES = 12.0

# Bin width for log distance, about 4% per bin.
_MILES_STEP = 0.04


@dataclass(frozen=True)
class DurationRange:
    """Bounds for log-transformed values. Use the same range for training and prediction.

    Labels and predictions are clamped between `least_minutes` and `most_minutes`, which defaults
    to the maximum duration of a clean trip. Positive distances are floored at `least_miles`.
    """

    least_minutes: float = 0.5
    most_minutes: float = 1440
    least_miles: float = 0.05

    def held(self, log_minutes: Column) -> Column:
        """Clamp a log duration to this range."""
        return clamp(
            log_minutes, math.log(self.least_minutes), math.log(self.most_minutes)
        )


def fit_duration_model(
    trips: DataFrame, path: str, limits: DurationRange = DurationRange()
) -> LinearRegressionModel | None:
    """Fit the model to clean trips and save it. Return None if there are no trips."""
    label = F.avg(limits.held(F.log(DURATION_MINUTES))).alias("label")
    aggregated = trips.groupBy(_build_features(limits)).agg(
        label, F.count("*").alias("count")
    )
    training_data, metrics = materialize_with_metrics(
        aggregated, "duration-cells", trips=F.sum("count")
    )
    if not metrics["rows"]:
        logger.warning("no trips to learn durations from")
        return None
    # Empty hash buckets make the system singular; a nonzero L1 ratio selects a solver that handles it.
    estimator = LinearRegression(
        solver="normal", elasticNetParam=0.001, **get_ridge_params(metrics["trips"])
    )
    model = estimator.fit(_encode_features(training_data))
    model.write().overwrite().save(path)
    return model


def predict_durations(
    trips: DataFrame,
    model: LinearRegressionModel | None,
    limits: DurationRange = DurationRange(),
) -> DataFrame:
    """Add `predicted_minutes`, which is always finite and positive."""
    if model is None:
        return trips.withColumn("predicted_minutes", F.lit(_FALLBACK_MINUTES))
    minutes = F.exp(limits.held(F.col("prediction")))
    predictions = model.transform(
        _encode_features(trips.select("*", _build_features(limits)))
    )
    return predictions.select(*trips.columns, minutes.alias("predicted_minutes"))


def evaluate_duration_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Return the trip count and the median and mean absolute error of `predicted_minutes`."""
    error = F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))
    summary = scored.agg(
        F.count("*").alias("trips"),
        F.percentile_approx(error, 0.5).alias("median_absolute_error"),
        F.avg(error).alias("mean_absolute_error"),
    )
    return summary.first().asDict()


@job
def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2023, 3, 1),
    lake: Lake | None = None,
) -> DataFrame:
    """Train a duration model on trips before a cutoff, save it and score the later trips."""
    trips = read_clean_trips(spark, data_dir)
    lake = get_or_create_lake(spark, lake)
    is_train = F.col(PICKUP_AT) < clock.timestamp_literal(cutoff)
    model = fit_duration_model(trips.filter(is_train), lake.model("trip_duration"))
    scored = predict_durations(trips.filter(~is_train), model).select(
        "trip_id", F.col(DURATION_MINUTES).alias("actual_minutes"), "predicted_minutes"
    )
    scored = store(scored, lake.aggregate("duration_predictions"))
    logger.info(
        "duration model on trips since %s: %s",
        cutoff,
        evaluate_duration_predictions(scored),
    )
    return scored


def _build_features(limits: DurationRange) -> Column:
    """Build the feature struct. `log_miles` is null unless the distance is positive."""
    log_miles = F.when(
        F.col(DISTANCE_MILES) > 0,
        F.log(F.greatest(DISTANCE_MILES, F.lit(limits.least_miles))),
    )
    return F.struct(
        round_to_step(log_miles, _MILES_STEP).alias("log_miles"),
        traffic_hour().alias("hour"),
        *ROUTE,
    ).alias("traits")


def _encode_features(df: DataFrame) -> DataFrame:
    features = F.col("traits")
    log_miles = F.coalesce(features["log_miles"], F.lit(0))
    numeric_features = [log_miles, log_miles**2, features["log_miles"].isNull()]
    return with_feature_vector(
        df, numeric_features, [features[name] for name in ("hour", *ROUTE)]
    )
