"""Readers for the input tables. Each is a `<name>.parquet` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas
from farelake.functions.trips import has_route
from farelake.operators.cleaning import filter_valid_trips
from farelake.operators.silver import to_silver
from farelake.operators.sizing import repartition_if_small
from farelake.operators.zones import normalize_lookup
from farelake.sources.arrivals import read_parquet_stream
from farelake.sources.storage import Storage, join, literal

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
    "trip_events": schemas.MESSAGES_SCHEMA,
    "trip_revisions": schemas.REVISIONS_SCHEMA,
    "text_trips": schemas.TEXT_TRIPS_SCHEMA,
    "source_files": schemas.DOWNLOADS_SCHEMA,
    "zone_editions": schemas.ZONE_EDITIONS_SCHEMA,
    "fare_counters": schemas.COUNTERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema, failing on missing columns."""
    df = spark.read.parquet(literal(table_path(data_dir, name)))
    return schemas.conform_to_schema(df, TABLE_SCHEMAS[name], f"the table {name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_order: bool = False
) -> DataFrame:
    """Read a table in place as a file stream. See `read_parquet_stream` for `in_order`."""
    return read_parquet_stream(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], in_order=in_order
    )


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup with normalized column names and types."""
    return normalize_lookup(read_table(spark, data_dir, "zones"))


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trips with their duration and speed, without zone names."""
    return filter_valid_trips(read_table(spark, data_dir, "trips"))


def read_routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clean trips that have both a pickup and a dropoff location id."""
    return read_clean_trips(spark, data_dir).filter(has_route())


def derive_silver(
    spark: SparkSession, data_dir: str, for_writing: bool = False
) -> DataFrame:
    """Compute silver rows on the fly, so that reports benefit from column pruning.

    Writing all columns costs far more than a report, so `for_writing` uses every core.
    """
    trips = read_table(spark, data_dir, "trips")
    return to_silver(
        repartition_if_small(trips) if for_writing else trips,
        read_lookup(spark, data_dir),
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded topic as a batch DataFrame."""
    return repartition_if_small(read_table(spark, data_dir, "trip_events"))


def stream_messages(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> DataFrame:
    """Read the recorded topic as a stream. Offsets may appear in any order in its files."""
    size = Storage(spark).size(table_path(data_dir, "trip_events"))
    return repartition_if_small(
        stream_table(spark, data_dir, "trip_events", in_order), size
    )
