"""Hourly demand per zone. Trips are pre-aggregated by zone and hour before any window function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.schemas import DROPOFF_AT, DROPOFF_ID, PICKUP_AT, PICKUP_ID
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count `pickups` by pickup zone (including null) and `hour` (start time in microseconds)."""
    hour = clock.floor_to_bucket(clock.to_micros(PICKUP_AT), clock.HOUR)
    return trips.groupBy(PICKUP_ID, hour.alias("hour")).agg(
        F.count("*").alias("pickups")
    )


def trip_ends(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each trip into a pickup and a dropoff event, dropping events with a null location.

    Each event has `location_id`, `at` (in microseconds), `is_pickup` and the `passthrough_cols`.
    """
    events = [
        F.struct(
            F.col(zone_col).alias("location_id"),
            clock.to_micros(time_col).alias("at"),
            F.lit(time_col == PICKUP_AT).alias("is_pickup"),
        )
        for zone_col, time_col in ((PICKUP_ID, PICKUP_AT), (DROPOFF_ID, DROPOFF_AT))
    ]
    return trips.select(*passthrough_cols, F.inline(F.array(*events))).dropna(
        subset="location_id"
    )


def compute_hourly_net_inflow(trips: DataFrame) -> DataFrame:
    """Compute each zone's net inflow since midnight for all 24 hours of each day it has trips."""
    event_time = F.col("at")
    hourly_counts = (
        trip_ends(trips)
        .groupBy(
            "location_id", clock.floor_to_bucket(event_time, clock.HOUR).alias("hour")
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    map_entry = F.struct("hour", F.struct("pickups", "dropoffs"))
    day = clock.floor_to_bucket(F.col("hour"), clock.DAY)
    counts_by_day = hourly_counts.groupBy("location_id", day.alias("day")).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("counts")
    )
    all_hours = F.sequence("day", F.col("day") + 23 * clock.HOUR, F.lit(clock.HOUR))
    gap_filled = (
        counts_by_day.withColumn("hour", F.explode(all_hours))
        .withColumn("counts", F.try_element_at("counts", "hour"))
        .select("location_id", "day", "hour", "counts.*")
        .fillna(0, ["pickups", "dropoffs"])
    )
    day_window = Window.partitionBy("location_id", "day").orderBy("hour")
    return gap_filled.select(
        "location_id",
        clock.from_micros("hour").alias("hour_start"),
        "pickups",
        "dropoffs",
        F.sum(F.col("dropoffs") - F.col("pickups"))
        .over(day_window)
        .alias("running_balance"),
    )


def find_demand_spikes(
    trips: DataFrame,
    lookback_weeks: int = 4,
    spike_factor: float = 3,
    min_pickups: int = 8,
) -> DataFrame:
    """Find hours in which a zone's pickups exceed `spike_factor` times its baseline.

    The baseline is the mean for the same hour of the week over the previous `lookback_weeks`.
    A day is evaluated only if the same weekday of each of those weeks has trips in some zone, so
    that the start of the dataset or a missing batch is not mistaken for low demand.
    """
    hour = F.col("hour")
    hourly_counts = materialize(hourly_pickups(trips), "hourly-pickups").withColumns(
        {
            "day": clock.floor_to_bucket(hour, clock.DAY),
            "week": F.floor(hour / clock.WEEK),
        }
    )

    def lookback_window(*partition_cols: object) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("week")
            .rangeBetween(-lookback_weeks, -1)
        )

    weeks_covered = F.count("*").over(lookback_window(F.pmod("day", F.lit(clock.WEEK))))
    eligible_days = (
        hourly_counts.select("day", "week")
        .distinct()
        .withColumn("covered", weeks_covered)
        .filter(F.col("covered") == lookback_weeks)
    )
    prior_pickups = F.sum("pickups").over(
        lookback_window(PICKUP_ID, F.pmod(hour, F.lit(clock.WEEK)))
    )
    pickups = F.col("pickups")
    return (
        hourly_counts.dropna(subset=PICKUP_ID)
        .withColumn("baseline", F.coalesce(prior_pickups, F.lit(0)) / lookback_weeks)
        .filter((pickups >= min_pickups) & (pickups > spike_factor * F.col("baseline")))
        .join(eligible_days, "day", "left_semi")
        .select(
            PICKUP_ID,
            clock.from_micros(hour).alias("hour_start"),
            "pickups",
            "baseline",
        )
    )


@job
def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's running surplus or deficit of taxis by hour."""
    return compute_hourly_net_inflow(read_clean_trips(spark, data_dir))


@job
def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes per zone relative to the same hour in the previous four weeks."""
    return find_demand_spikes(read_clean_trips(spark, data_dir))
