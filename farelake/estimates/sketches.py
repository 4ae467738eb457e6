"""Approximate quantiles, distinct counts and heavy hitters using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, DURATION_MINUTES, PICKUP_AT, PICKUP_ID, ROUTE, SPEED
from farelake.sources.dataset import read_clean_trips, read_routed_trips
from farelake.sources.scratch import store

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = {"fare_amount": FARE, "minutes": DURATION_MINUTES, "speed": SPEED}

# The count error of a frequent-items sketch with m entries is at most this factor * row count / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def estimate_zone_quantiles(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p50, p90 and p99 of each measure per pickup zone, within a relative `rank_error`."""
    probabilities = list(QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    zone_stats = trips.groupBy(PICKUP_ID).agg(
        F.count("*").alias("trip_count"),
        *(
            F.percentile_approx(column, probabilities, accuracy).alias(name)
            for name, column in QUANTILE_MEASURES.items()
        ),
    )
    measures = zone_stats.unpivot([PICKUP_ID, "trip_count"], None, "measure", "values")
    quantiles = [F.col("values")[i].alias(name) for i, name in enumerate(QUANTILES)]
    return measures.select(PICKUP_ID, "measure", "trip_count", *quantiles)


def build_daily_route_sketches(trips: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute the trip count and a HyperLogLog route sketch (8 KB by default) per pickup date."""
    return trips.groupBy(F.to_date(PICKUP_AT).alias("pickup_date")).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE), lg_config_k).alias("sketch"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to trip counts and distinct route estimates by day, month and `all`."""
    day = F.col("pickup_date").cast("string")
    periods = F.array(day, F.regexp_replace(day, r"-\d\d$", ""), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all routes whose fraction of trips is at least `min_support`.

    False positives are possible, but none has support below `min_support / 2`. Counts come from a
    frequent-items sketch, with an error of at most `min_support / 4` of the total trip count.
    Per-task sketches are merged in two stages, so no single task receives all of them.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("route"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_routes = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_support))
    )
    summary = (
        trips.select(
            F.concat_ws(",", *ROUTE).alias("route"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("trips"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(top_routes.alias("leaders"), F.sum("trips").alias("total_trips"))
    )
    location_ids = F.split("item", ",")
    return (
        summary.select(F.inline("leaders"), "total_trips")
        .filter(F.col("count") >= 0.75 * min_support * F.col("total_trips"))
        .select(
            *(location_ids[i].cast("long").alias(name) for i, name in enumerate(ROUTE)),
            F.col("count").alias("estimated_trips"),
            "total_trips",
        )
    )


@job
def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, duration and speed per pickup zone."""
    return estimate_zone_quantiles(read_clean_trips(spark, data_dir))


@job
def approx_distinct_routes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct route counts."""
    sketches = build_daily_route_sketches(read_routed_trips(spark, data_dir))
    path = get_or_create_lake(spark, lake).aggregate("route_sketches")
    return estimate_distinct_routes(store(sketches, path))


@job
def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.2% of trips."""
    return find_frequent_routes(read_routed_trips(spark, data_dir))
