"""K-means clustering of zones by their hourly pickup profiles."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.schemas import PICKUP_AT, PICKUP_ID
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize_with_metrics

_HOURS = range(24)

# Floating-point tolerance for comparing hourly shares.
_TOLERANCE = 1e-10


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute `profile`, the share of pickups per hour, for zones with at least `min_trips`."""
    pickups = trips.dropna(subset=PICKUP_ID)
    hourly_counts = pickups.groupBy(PICKUP_ID, F.hour(PICKUP_AT).alias("hour")).count()
    zones = hourly_counts.groupBy(PICKUP_ID).agg(
        F.sum("count").alias("trip_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("counts"),
    )
    profile = F.transform(
        F.sequence(F.lit(_HOURS[0]), F.lit(_HOURS[-1])),
        lambda hour: F.coalesce(F.try_element_at("counts", hour), F.lit(0))
        / F.col("trip_count"),
    )
    return zones.filter(F.col("trip_count") >= min_trips).select(
        PICKUP_ID, "trip_count", profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means. `cluster_id` is the lowest zone id in each cluster."""
    profiles, metrics = materialize_with_metrics(profiles, "profiles")
    centroids = [[0.0] * len(_HOURS)]
    if metrics["rows"]:
        centroids = _refine_centroids(profiles, centroids, n_clusters)
    assignments = _assign_clusters(profiles, centroids)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min(PICKUP_ID).alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        PICKUP_ID, "trip_count", "cluster_id", "squared_distance"
    )


@job
def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile, such as commuter and nightlife."""
    return cluster_profiles(build_hourly_profiles(read_clean_trips(spark, data_dir)))


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the `squared_distance` to it."""
    distances = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        lambda centroid, index: F.struct(
            F.aggregate(
                F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)),
                F.lit(0.0),
                lambda acc, x: acc + x,
            ).alias("squared_distance"),
            index.alias("cluster"),
        ),
    )
    with_nearest = profiles.withColumn("nearest", F.array_min(distances))
    return with_nearest.select(*profiles.columns, "nearest.*")


def _refine_centroids(
    profiles: DataFrame, centroids: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence, adding centroids up to `n_clusters` where possible.

    Each new centroid is seeded from the zone with the largest trip-weighted squared distance. The
    weighting keeps a noisy, low-volume zone from getting its own cluster.
    """
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("mean")
    distance = F.col("squared_distance")
    weighted_error = F.when(
        distance > _TOLERANCE**2, distance * F.col("trip_count")
    ).otherwise(0.0)
    worst_fit = F.max(F.struct(weighted_error, "profile")).alias("worst")
    while True:
        cluster_stats = sorted(
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(mean, worst_fit)
            .collect()
        )
        means = [cluster["mean"] for cluster in cluster_stats]
        max_error, seed_profile = max(cluster["worst"] for cluster in cluster_stats)
        converged = len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=_TOLERANCE
        )
        if len(means) < n_clusters and max_error and any(centroids[0]):
            means.append(seed_profile)
        elif converged:
            return centroids
        centroids = means
