"""Data quality issues in the zone lookup, with counts of the affected trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.operators.sizing import broadcast_if_small
from farelake.operators.zones import TRIP_ENDS, count_lookup_entries
from farelake.sources.dataset import read_lookup, read_table


def find_lookup_gaps(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find referenced location ids whose lookup entry is missing, duplicated or has no borough."""
    location_columns = [F.col(id_column).alias(end) for end, id_column, _ in TRIP_ENDS]
    trip_counts = (
        trips.unpivot([], location_columns, "trip_end", "location_id")
        .groupBy("trip_end", "location_id")
        .agg(F.count("*").alias("trip_count"))
    )
    lookup_counts = broadcast_if_small(count_lookup_entries(lookup))
    problem = (
        F.when(F.col("lookup_rows").isNull(), "unmatched")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("boroughs") == 0, "no_borough")
    )
    return (
        trip_counts.join(
            lookup_counts, F.col("location_id").eqNullSafe(F.col("zone_id")), "left"
        )
        .select(
            "trip_end",
            "location_id",
            problem.alias("problem"),
            F.coalesce("lookup_rows", F.lit(0)).alias("lookup_rows"),
            "trip_count",
        )
        .dropna(subset="problem")
    )


@job
def zone_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List location ids that cause missing names or join fan-out in silver, with trip counts."""
    return find_lookup_gaps(
        read_table(spark, data_dir, "trips"), read_lookup(spark, data_dir)
    )
