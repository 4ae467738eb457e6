"""A week-ahead forecast of hourly pickups per zone.

The baseline is a zone's mean for the same hour of the week over recent weeks, which is noisy for
low-volume zones. The forecast shrinks it towards a pooled estimate: citywide demand in that hour,
times the zone's share for that hour of day and day type (weekday or weekend). This is the posterior
mean of a Poisson rate under a gamma prior, so busier zones give more weight to their own history.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.analytics.demand import hourly_pickups
from farelake.catalog import job
from farelake.functions import clock
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import PICKUP_AT, PICKUP_ID
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import store_with_metrics

logger = logging.getLogger(__name__)

# Gamma prior shape: a zone's hourly rate is expected within about 20% of the pooled estimate.
_PRIOR_SHAPE = 25


def forecast_week(
    trips: DataFrame, first_day: dt.date, history_weeks: int = 4
) -> DataFrame:
    """Return forecast, baseline and actual pickups for the 168 hours from `first_day`.

    Covers every zone with a pickup before that day. Later trips only populate `actual_pickups`.
    """
    grid = _build_history_grid(trips, first_day, history_weeks)
    history = F.col("history")
    city_total = F.col("city")
    hour_start = F.col("hour_start")
    share_window = Window.partitionBy(
        PICKUP_ID, clock.is_weekend(hour_start), F.hour(hour_start)
    )
    zone_share = F.coalesce(
        F.try_divide(
            F.sum(history).over(share_window), F.sum(city_total).over(share_window)
        ),
        F.lit(0),
    )
    pooled = F.col("pooled")
    forecast = (
        pooled * (history + _PRIOR_SHAPE) / (pooled + _PRIOR_SHAPE) / history_weeks
    )
    return (
        grid.withColumn("city", F.sum(history).over(Window.partitionBy(hour_start)))
        .withColumn("pooled", city_total * zone_share)
        .select(
            PICKUP_ID,
            hour_start,
            "actual_pickups",
            forecast.alias("forecast_pickups"),
            (history / history_weeks).alias("baseline_pickups"),
        )
    )


def publish_forecast(forecast: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Write a forecast and return it with the total squared error of `forecast` and `baseline`."""
    errors = {
        name: F.sum((F.col(f"{name}_pickups") - F.col("actual_pickups")) ** 2)
        for name in ("forecast", "baseline")
    }
    stored, metrics = store_with_metrics(forecast, path, **errors)
    logger.info("squared error: forecast %(forecast)s, baseline %(baseline)s", metrics)
    return stored, metrics


@job
def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2023, 3, 25),
    lake: Lake | None = None,
) -> DataFrame:
    """Forecast a week of hourly pickups for every zone, alongside the actuals."""
    forecast = forecast_week(read_clean_trips(spark, data_dir), first_day)
    path = get_or_create_lake(spark, lake).aggregate("demand_forecast")
    stored, _ = publish_forecast(forecast, path)
    return stored.drop("baseline_pickups")


def _build_history_grid(
    trips: DataFrame, first_day: dt.date, history_weeks: int
) -> DataFrame:
    """Return one row per zone and forecast hour, with actuals and prior-week totals in `history`."""
    start = clock.timestamp_literal(first_day)
    end = clock.timestamp_literal(first_day + dt.timedelta(weeks=1))
    offset = F.col("hour") - clock.to_micros(start)
    pickups = F.col("pickups")
    counts = hourly_pickups(
        trips.filter(F.col(PICKUP_ID).isNotNull() & (F.col(PICKUP_AT) < end))
    )
    slot_counts = (
        counts.filter(offset >= -history_weeks * clock.WEEK)
        .groupBy(PICKUP_ID, F.pmod(offset, F.lit(clock.WEEK)).alias("slot"))
        .agg(
            F.sum(F.when(offset < 0, pickups)).alias("history"),
            F.sum(F.when(offset >= 0, pickups)).alias("actual_pickups"),
        )
    )
    all_slots = F.sequence(F.lit(0), F.lit(clock.WEEK - clock.HOUR), F.lit(clock.HOUR))
    zones = trips.filter(F.col(PICKUP_AT) < start).select(PICKUP_ID).dropna().distinct()
    return (
        zones.withColumn("slot", F.explode(all_slots))
        .join(slot_counts, [PICKUP_ID, "slot"], "left")
        .fillna(0)
        .withColumn("hour_start", F.timestamp_add("MICROSECOND", "slot", start))
    )
