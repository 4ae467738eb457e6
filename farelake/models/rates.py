"""Least-squares estimates of each vendor's effective fare rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.schemas import FARE, DISTANCE_MILES, DURATION_MINUTES, PICKUP_AT, VENDOR
from farelake.sources.dataset import read_clean_trips

# Miles and minutes are treated as collinear when 1 - r^2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_rates(
    trips: DataFrame, min_trips: int = 30, max_minutes: float = 180
) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each vendor and month.

    With two predictors the normal equations have a closed form in the covariances, so all fits
    come from one aggregation. Estimates are null where miles and minutes are collinear. Trips
    over `max_minutes` are excluded on the assumption that the meter was left running.
    """
    valid_trips = trips.filter(
        F.col(VENDOR).isNotNull()
        & (F.col(DISTANCE_MILES) > 0)
        & (F.col(DURATION_MINUTES) <= max_minutes)
    )
    var_miles = F.var_pop(DISTANCE_MILES)
    var_minutes = F.var_pop(DURATION_MINUTES)
    cov_miles_minutes = F.covar_pop(DISTANCE_MILES, DURATION_MINUTES)
    cov_fare_miles = F.covar_pop(FARE, DISTANCE_MILES)
    cov_fare_minutes = F.covar_pop(FARE, DURATION_MINUTES)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    per_mile = F.try_divide(
        var_minutes * cov_fare_miles - cov_miles_minutes * cov_fare_minutes, determinant
    )
    per_minute = F.try_divide(
        var_miles * cov_fare_minutes - cov_miles_minutes * cov_fare_miles, determinant
    )
    residual_variance = (
        F.var_pop(FARE) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    estimates: dict[str, Column] = {
        "base_fare": F.avg(FARE)
        - per_mile * F.avg(DISTANCE_MILES)
        - per_minute * F.avg(DURATION_MINUTES),
        "per_mile": per_mile,
        "per_minute": per_minute,
        "rmse": F.sqrt(F.greatest(residual_variance, F.lit(0.0))),
    }
    is_full_rank = determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    return (
        valid_trips.groupBy(VENDOR, month_start(PICKUP_AT).alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            *(
                F.when(is_full_rank, value).alias(name)
                for name, value in estimates.items()
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
    )


@job
def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare and per-mile and per-minute rates by month."""
    return fit_rates(read_clean_trips(spark, data_dir))
