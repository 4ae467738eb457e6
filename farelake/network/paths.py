"""All-pairs shortest paths between zones, weighted by the travel time of observed routes.

Each join extends the paths by one edge until none improves. Every iteration is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.analytics.routes import compute_duration_percentiles
from farelake.catalog import job
from farelake.network.flows import filter_interzone_trips
from farelake.schemas import DROPOFF_ID, PICKUP_ID, ROUTE
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize, materialize_with_metrics

_PAIR_KEYS = ["origin_id", "destination_id"]


def build_travel_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return `origin_id`, `destination_id` and median `minutes` for routes meeting `min_trips`."""
    medians = compute_duration_percentiles(
        filter_interzone_trips(trips), ROUTE, {"minutes": 0.5}
    )
    return medians.filter(F.col("trip_count") >= min_trips).select(
        F.col(PICKUP_ID).alias("origin_id"),
        F.col(DROPOFF_ID).alias("destination_id"),
        "minutes",
    )


def find_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return `fastest_minutes` per reachable pair, plus `direct_minutes` where an edge exists."""
    edges = materialize(edges, "legs")
    return (
        _find_paths_by_joins(edges)
        .withColumnRenamed("minutes", "fastest_minutes")
        .join(edges.withColumnRenamed("minutes", "direct_minutes"), _PAIR_KEYS, "left")
    )


@job
def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix, including zone pairs with no direct trips."""
    return find_fastest_paths(
        build_travel_time_edges(read_clean_trips(spark, data_dir))
    )


def _find_paths_by_joins(edges: DataFrame) -> DataFrame:
    """Extend only newly improved paths per iteration; partial aggregation keeps the fastest."""
    next_edges = edges.select(
        F.col("origin_id").alias("via"),
        "destination_id",
        F.col("minutes").alias("leg_minutes"),
    )
    minutes = F.col("minutes")
    is_new = F.col("is_new")
    paths = edges.withColumn("is_new", F.lit(True))
    improved = True
    while improved:
        extended = (
            paths.filter(is_new)
            .withColumnRenamed("destination_id", "via")
            .join(next_edges, "via")
            .filter(F.col("origin_id") != F.col("destination_id"))
            .select(
                *_PAIR_KEYS, (minutes + F.col("leg_minutes")).alias("minutes"), is_new
            )
        )
        is_faster = ~F.min(F.when(~is_new, minutes)).eqNullSafe(F.min(minutes))
        fastest = (
            extended.unionByName(paths.withColumn("is_new", F.lit(False)))
            .groupBy(*_PAIR_KEYS)
            .agg(F.min(minutes).alias("minutes"), is_faster.alias("is_new"))
        )
        paths, metrics = materialize_with_metrics(
            fastest, "paths", improved=F.count_if(is_new)
        )
        improved = metrics["improved"] > 0
    return paths.drop("is_new")
