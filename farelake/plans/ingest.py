"""Ingestion jobs that land, validate and parse downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.trips import duration_minutes
from farelake.operators.silver import to_silver
from farelake.operators.text_times import coerce_text_times, text_time_status
from farelake.plans.lake import Lake, build_silver, get_or_create_lake, publish_summary
from farelake.schemas import DROPOFF_AT, DURATION_MINUTES, PICKUP_AT
from farelake.sources.dataset import read_lookup, read_table
from farelake.sources.landing import (
    land_downloads,
    get_landed_files,
    get_latest_downloads,
    is_successful_download,
)
from farelake.sources.scratch import store
from farelake.sources.storage import join
from farelake.sources.trip_files import validate_files, load_files

LOADED_FILES_TABLE = "trip_files"


def text_time_report(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Return each trip's timestamps, parse status and duration. `strict` fails on invalid input."""
    parsed = coerce_text_times(trips.withColumn("status", text_time_status()), strict)
    return parsed.select(
        "trip_id",
        F.col(PICKUP_AT).alias("pickup_at"),
        F.col(DROPOFF_AT).alias("dropoff_at"),
        "status",
        duration_minutes().alias(DURATION_MINUTES),
    )


@job
def bronze_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the latest successful download of each file unchanged, and count failed downloads."""
    downloads = read_table(spark, data_dir, "source_files")
    return land_downloads(downloads, get_or_create_lake(spark, lake).bronze)


@job
def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each successful download as input for silver and report any rejection reason."""
    downloads = read_table(spark, data_dir, "source_files").filter(
        is_successful_download()
    )
    return validate_files(downloads.select("fetch_id", "file_name", "body"))


@job
def read_trip_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the latest download of every trip file into one table, handling schema drift."""
    files = get_latest_downloads(read_table(spark, data_dir, "source_files"))
    return load_files(
        files, join(get_or_create_lake(spark, lake).bronze, LOADED_FILES_TABLE)
    ).trips


@job
def parse_text_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse string timestamps, distinguishing missing values from invalid ones."""
    return text_time_report(read_table(spark, data_dir, "text_trips"), strict)


@job
def text_trips_to_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build silver from the feed with string timestamps, dropping trips that fail to parse."""
    trips = coerce_text_times(read_table(spark, data_dir, "text_trips"), strict=False)
    path = get_or_create_lake(spark, lake).processed("text_trips")
    return store(to_silver(trips, read_lookup(spark, data_dir)), path)


@job
def downloads_to_gold(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land the downloads, build silver from the valid files and publish the hourly summary."""
    lake = get_or_create_lake(spark, lake)
    downloads = read_table(spark, data_dir, "source_files")
    manifest = land_downloads(downloads, lake.bronze, verify=False)
    loaded = load_files(
        get_landed_files(manifest, lake.bronze), join(lake.bronze, LOADED_FILES_TABLE)
    )
    build_silver(loaded.trips, read_lookup(spark, data_dir), lake)
    return publish_summary(spark, lake, "hourly_summary")
