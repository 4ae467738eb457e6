"""Build the zone graph. Trips are scanned once into route counts, which iterations then reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import DROPOFF_ID, PICKUP_ID


def filter_interzone_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup and dropoff location ids are non-null and different."""
    return trips.filter(F.col(PICKUP_ID) != F.col(DROPOFF_ID))


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Return directed edges with `origin`, `destination` and a `trips` count."""
    return trips.groupBy(
        F.col(PICKUP_ID).alias("origin"), F.col(DROPOFF_ID).alias("destination")
    ).agg(F.count("*").alias("trips"))


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows of `zone`, `neighbour`, an `outbound` flag and `trips`."""
    directions = [
        F.struct(
            F.col(zone_col).alias("zone"),
            F.col(neighbour_col).alias("neighbour"),
            F.lit(zone_col == "origin").alias("outbound"),
        )
        for zone_col, neighbour_col in (
            ("origin", "destination"),
            ("destination", "origin"),
        )
    ]
    return edges.select(F.inline(F.array(*directions)), "trips")
