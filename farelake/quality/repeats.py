"""Deduplication of redelivered trips, double-metering detection and refund matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.chains import with_session_start
from farelake.operators.running import with_running_sum
from farelake.operators.salting import skew_join
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import DROPOFF_AT, FARE, DISTANCE_MILES, PICKUP_AT, ROUTE, VENDOR
from farelake.sources.dataset import read_clean_trips, read_table
from farelake.sources.scratch import materialize, store
from farelake.sources.storage import join


def get_latest_records(trips: DataFrame) -> DataFrame:
    """Return each trip's latest record, with its number of `copies` and its `first_delivery`.

    Ties on delivery date are broken column by column, so the result is independent of input order.
    An aggregate is used instead of a window so that duplicates are combined before the shuffle.
    """
    value_columns = [
        F.col(f"`{name}`") for name in trips.drop("trip_id", "delivery_date").columns
    ]
    latest_records = trips.groupBy("trip_id").agg(
        F.max(F.struct("delivery_date", *value_columns)).alias("record"),
        F.count("*").alias("copies"),
        F.min("delivery_date").alias("first_delivery"),
    )
    return latest_records.select("*", "record.*").select(
        *(f"`{name}`" for name in trips.columns), "copies", "first_delivery"
    )


def find_double_metering(trips: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Sessionize matching trips by pickup time and return the sessions with multiple trip ids."""
    gap = max_gap_seconds * clock.SECOND
    ride_keys = (DISTANCE_MILES, FARE, *ROUTE, VENDOR)
    records = trips.withColumn(
        "slot", clock.floor_to_bucket(clock.to_micros(PICKUP_AT), gap)
    )
    buckets = records.groupBy(*ride_keys, "slot").agg(
        F.min(PICKUP_AT).alias("first"),
        F.max(PICKUP_AT).alias("last"),
        (F.min("trip_id") < F.max("trip_id")).alias("several_ids"),
    )
    session_start = F.col("first_pickup")
    session_continues = (
        F.lead(session_start).over(Window.partitionBy(*ride_keys).orderBy("first"))
        == session_start
    )
    # Wrap the columns in a struct to get a single null-safe join key.
    join_key = F.struct(*ride_keys, "slot")
    candidates = (
        with_session_start(buckets, "first_pickup", ride_keys, "first", "last", gap)
        .withColumn(
            "suspect",
            F.col("several_ids") | (session_start < F.col("first")) | session_continues,
        )
        .filter("suspect")
        .select(join_key.alias("cell"), session_start)
    )
    # Only the few candidate sessions need a distinct id count, which takes a second scan of trips.
    return (
        skew_join(
            records.withColumn("cell", join_key),
            materialize(candidates, "suspects"),
            ["cell"],
        )
        .groupBy(VENDOR, *ROUTE, DISTANCE_MILES, FARE, session_start)
        .agg(
            F.min("trip_id").alias("first_trip_id"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
        .filter(F.col("trip_count") > 1)
    )


def pair_reversals(trips: DataFrame) -> DataFrame:
    """Pair the k-th refund with the k-th charge for each ride and amount, ordered by trip id."""
    ride_key = F.struct(
        VENDOR, PICKUP_AT, DROPOFF_AT, *ROUTE, F.abs(FARE).alias("amount")
    )
    records = trips.filter((F.col(FARE) != 0) & ~F.isnan(FARE)).select(
        ride_key.alias("ride"), (F.col(FARE) < 0).alias("is_refund"), "trip_id"
    )
    # Refunds are rare, so filter down to refunded rides before ranking.
    refunded_rides = (
        trips.filter(F.col(FARE) < 0).select(ride_key.alias("ride")).distinct()
    )
    candidates = skew_join(
        records, materialize(refunded_rides, "refunded-rides"), ["ride"], "left_semi"
    )
    deduplicated = materialize(candidates.distinct(), "refunded-records")
    ranked = with_running_sum(
        deduplicated, "turn", F.lit(1), order="trip_id", keys=["ride", "is_refund"]
    )
    return (
        ranked.groupBy("ride", "turn")
        .agg(
            F.max(F.when(F.col("is_refund"), F.col("trip_id"))).alias("reversal_id"),
            F.max(F.when(~F.col("is_refund"), F.col("trip_id"))).alias("charge_id"),
        )
        .dropna(subset="reversal_id")
        .select("reversal_id", "charge_id", F.col("ride.amount").alias("refunded"))
    )


@job
def deduplicate_trips(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the deduplicated trips, keeping the latest delivered record for each trip id."""
    path = join(get_or_create_lake(spark, lake).bronze, "deduplicated/trips")
    return store(get_latest_records(read_table(spark, data_dir, "trips")), path)


@job
def double_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that were metered again within a minute, under a new trip id."""
    return find_double_metering(read_clean_trips(spark, data_dir))


@job
def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, which is still present in silver."""
    return pair_reversals(read_table(spark, data_dir, "trips"))
