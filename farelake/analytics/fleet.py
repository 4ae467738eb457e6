"""Fleet utilization: peak trip concurrency and idle time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.analytics.demand import trip_ends
from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.running import with_previous_max
from farelake.schemas import DROPOFF_AT, DROPOFF_ID, PICKUP_AT, VENDOR
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize

# Width of the time buckets that partition each vendor's events for the sweep.
_SWEEP_BUCKET_MICROS = clock.MINUTE


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each vendor's daily peak of concurrent trips and when it is first reached.

    Uses a sweep line over +1 and -1 events. Each minute is swept independently and reduced to its
    net change and local peak, so the final window has at most 1,440 rows per vendor and day.
    """
    start = clock.to_micros(PICKUP_AT)
    end = clock.to_micros(DROPOFF_AT)
    day = F.col("day")
    first_day, last_day = (
        clock.floor_to_bucket(time, clock.DAY) for time in (start, end - 1)
    )
    events = F.array(
        _make_sweep_event(F.greatest(start, day), 1), _make_sweep_event(end, -1)
    )
    deltas = (
        trips.withColumn(
            "day", F.explode(F.sequence(first_day, last_day, F.lit(clock.DAY)))
        )
        .select(VENDOR, day, F.inline(events))
        .filter(F.col("at") < day + clock.DAY)
        .groupBy(VENDOR, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("block", clock.floor_to_bucket(F.col("at"), _SWEEP_BUCKET_MICROS))
    )

    earliest_peak = F.max_by("at", F.struct("level", -F.col("at"))).alias("at")
    bucket_window = Window.partitionBy(VENDOR, "block").orderBy("at")
    bucket_stats = (
        deltas.withColumn("level", F.sum("change").over(bucket_window))
        .groupBy(VENDOR, "block")
        .agg(
            F.sum("change").alias("change"),
            F.max("level").alias("level"),
            earliest_peak,
        )
        .withColumn("service_date", F.to_date(clock.from_micros("block")))
    )

    day_window = Window.partitionBy(VENDOR, "service_date").orderBy("block")
    starting_concurrency = F.sum("change").over(day_window) - F.col("change")
    return (
        bucket_stats.withColumn("level", starting_concurrency + F.col("level"))
        .groupBy(VENDOR, "service_date")
        .agg(F.max("level").alias("peak_trips"), earliest_peak)
        .select(
            VENDOR,
            "service_date",
            "peak_trips",
            clock.from_micros("at").alias("peak_at"),
        )
    )


def compute_idle_times(trips: DataFrame, max_wait_seconds: int = 3600) -> DataFrame:
    """Compute the wait from a dropoff to the vendor's next same-zone pickup, by zone and hour of day.

    Implements an as-of join as a single reverse scan over combined pickups and dropoffs. Timestamps
    are negated so that the next pickup is the maximum over the preceding rows.
    """
    negated_time = F.col("countdown")
    partition_keys = ("location_id", VENDOR)
    events_by_time = (
        trip_ends(trips.dropna(subset=VENDOR), VENDOR)
        .groupBy(*partition_keys, (-F.col("at")).alias("countdown"))
        .agg(
            F.max("is_pickup").alias("has_pickup"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    matched = with_previous_max(
        materialize(events_by_time, "instants"),
        "next_countdown",
        F.when(F.col("has_pickup"), negated_time),
        order="countdown",
        keys=partition_keys,
    )
    wait_seconds = (negated_time - F.col("next_countdown")) / clock.SECOND
    matched_dropoffs = F.when(wait_seconds <= max_wait_seconds, F.col("dropoffs"))
    return (
        matched.filter(F.col("dropoffs") > 0)
        .groupBy(
            F.col("location_id").alias(DROPOFF_ID),
            F.hour(clock.from_micros(-negated_time)).alias("hour_of_day"),
        )
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.coalesce(F.sum(matched_dropoffs), F.lit(0)).alias("served"),
            (F.sum(matched_dropoffs * wait_seconds) / F.sum(matched_dropoffs)).alias(
                "average_wait_seconds"
            ),
        )
    )


@job
def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's daily peak of concurrent trips, a lower bound on its fleet size."""
    return compute_daily_peak_concurrency(read_clean_trips(spark, data_dir))


@job
def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long a taxi waits for its next pickup in its dropoff zone."""
    return compute_idle_times(read_clean_trips(spark, data_dir))


def _make_sweep_event(event_time: Column, delta: int) -> Column:
    return F.struct(event_time.alias("at"), F.lit(delta).alias("change"))
