"""Route volume, travel time and congestion reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.functions.trips import (
    NIGHT,
    duration_micros,
    hour_to_day_period,
    time_of_day,
)
from farelake.operators.ranks import exact_percentiles
from farelake.schemas import (
    FARE,
    DISTANCE_MILES,
    DURATION_MINUTES,
    PICKUP_AT,
    PICKUP_ID,
    ROUTE,
)
from farelake.sources.dataset import derive_silver, read_clean_trips, read_routed_trips


def compute_duration_percentiles(
    trips: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute `trip_count`, `average_fare` and exact duration percentiles in minutes per group."""
    group_stats = exact_percentiles(
        trips,
        keys,
        duration_micros(),
        percentiles,
        clock.MINUTE,
        sums={"fares": F.col(FARE)},
    )
    return group_stats.select(
        *keys,
        F.col("group_size").alias("trip_count"),
        (F.col("fares") / F.col("group_size")).alias("average_fare"),
        *(clock.micros_to_minutes(F.col(name)).alias(name) for name in percentiles),
    )


def build_travel_time_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare, and median and p95 minutes per route and time of day."""
    return compute_duration_percentiles(
        trips.withColumn("time_of_day", time_of_day()),
        [*ROUTE, "time_of_day"],
        {"median_minutes": 0.5, "p95_minutes": 0.95},
    )


def find_busiest_routes(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` zone name pairs by trip count for each pickup borough and month."""
    keys = ("pickup_month", "pickup_borough")
    zone_cols = ("pickup_zone", "dropoff_zone")
    route_counts = (
        silver.dropna(subset=["pickup_borough", *zone_cols])
        .withColumn("pickup_month", clock.month_start(PICKUP_AT))
        .groupBy(*keys, *zone_cols)
        .agg(F.count("*").alias("trip_count"))
    )
    borough_window = Window.partitionBy(*keys)
    return route_counts.select(
        *keys,
        F.row_number()
        .over(borough_window.orderBy(F.desc("trip_count"), *zone_cols))
        .alias("place"),
        *zone_cols,
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(borough_window)).alias("share"),
    ).filter(F.col("place") <= top_n)


def build_congestion_profile(trips: DataFrame) -> DataFrame:
    """Compare each pickup zone's speed by hour of the week with its nighttime speed.

    Speed is total miles divided by total hours, so that short trips are not overweighted.
    """
    hourly_totals = (
        trips.filter((F.col(DISTANCE_MILES) > 0) & F.col(PICKUP_ID).isNotNull())
        .groupBy(
            PICKUP_ID,
            (F.weekday(PICKUP_AT) + 1).alias("weekday"),
            F.hour(PICKUP_AT).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(DISTANCE_MILES).alias("miles"),
            (F.sum(DURATION_MINUTES) / 60).alias("hours"),
        )
    )
    is_night = hour_to_day_period(F.col("hour_of_day")) == NIGHT
    night_miles, night_hours = (
        F.sum(F.when(is_night, F.col(name))).over(Window.partitionBy(PICKUP_ID))
        for name in ("miles", "hours")
    )
    speed_cols = {
        "speed_mph": F.col("miles") / F.col("hours"),
        "night_speed_mph": night_miles / night_hours,
    }
    return (
        hourly_totals.withColumns(speed_cols)
        .withColumn("slowdown", F.try_divide("night_speed_mph", "speed_mph"))
        .drop("miles", "hours")
    )


@job
def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone matrix of median and p95 travel times by time of day."""
    return build_travel_time_matrix(read_routed_trips(spark, data_dir))


@job
def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest routes for each pickup borough and month."""
    return find_busiest_routes(derive_silver(spark, data_dir))


@job
def weekly_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the slowdown relative to nighttime speed by pickup zone and hour of the week."""
    return build_congestion_profile(read_clean_trips(spark, data_dir))
