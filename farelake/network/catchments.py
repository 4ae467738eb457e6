"""Catchment areas: connected components of zones linked to their main destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.network.flows import (
    filter_interzone_trips,
    count_trips_by_route,
    to_bidirectional_edges,
)
from farelake.sources.dataset import read_clean_trips
from farelake.sources.scratch import materialize_with_metrics


def find_main_destinations(trips: DataFrame) -> DataFrame:
    """Return each zone's top destination (lowest id on ties, null if it has no outbound trips)."""
    sort_key = F.when(F.col("outbound"), F.struct(-F.col("trips"), "neighbour"))
    return (
        to_bidirectional_edges(count_trips_by_route(filter_interzone_trips(trips)))
        .groupBy("zone")
        .agg(F.min_by("neighbour", sort_key).alias("main_destination"))
    )


def find_catchments(edges: DataFrame) -> DataFrame:
    """Find connected components in a graph where each `zone` has at most one `main_destination`.

    All paths in a component lead to the same cycle, so the cycle's lowest id identifies the
    component. Each self-join doubles the path length (pointer jumping), so even a single chain
    through all zones takes a logarithmic number of iterations.
    """
    initial_state = {
        "ahead": F.coalesce("main_destination", "zone"),
        "lowest": F.col("zone"),
    }
    pointers, metrics = materialize_with_metrics(
        edges.withColumns(initial_state), "walks"
    )
    for _ in range(metrics["rows"].bit_length() + 1):
        pointers, metrics = materialize_with_metrics(
            _double_pointers(pointers), "walks", moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            break
    components = pointers.groupBy("cycle").agg(
        F.min("zone").alias("catchment_id"), F.count("*").alias("catchment_size")
    )
    return pointers.join(components, "cycle").select(
        F.col("zone").alias("location_id"),
        "main_destination",
        "catchment_id",
        "catchment_size",
    )


@job
def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by linking each to its main destination."""
    return find_catchments(find_main_destinations(read_clean_trips(spark, data_dir)))


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. `lowest` tracks the minimum zone id visited."""
    successors = pointers.select(
        F.col("zone").alias("ahead"),
        F.col("ahead").alias("beyond"),
        F.col("lowest").alias("cycle"),
    )
    joined = pointers.select("zone", "main_destination", "ahead", "lowest").join(
        successors, "ahead"
    )
    return joined.select(
        "zone",
        "main_destination",
        F.col("beyond").alias("ahead"),
        F.least("lowest", "cycle").alias("lowest"),
        "cycle",
        (F.col("beyond") != F.col("ahead")).alias("moved"),
    )
