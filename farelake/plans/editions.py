"""Effective-dated editions of the zone lookup and their point-in-time join to trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.operators.summaries import borough_summary
from farelake.operators.zones import with_zones
from farelake.schemas import PICKUP_AT
from farelake.sources.dataset import read_clean_trips, read_table
from farelake.sources.scratch import scratch_folder
from farelake.sources.storage import Storage
from farelake.sources.zone_files import read_edition_files, write_edition_files


def list_edition_dates(spark: SparkSession, folder: str) -> list[dt.date]:
    """Return the effective dates of all editions in `folder`, even empty ones, oldest first."""
    paths = Storage(spark).matching(folder, "edition_date=*")
    return [dt.date.fromisoformat(path.rpartition("=")[2]) for path in paths]


def effective_edition_date(as_of: Column, dates: Sequence[dt.date]) -> Column:
    """Return the latest of `dates` on or before `as_of`, falling back to the earliest.

    `dates` must be sorted ascending. Builds a binary search expression to avoid a range join.
    """
    if len(dates) <= 1:
        return F.lit(dates[0].isoformat() if dates else None).cast("date")
    middle = len(dates) // 2
    is_earlier = as_of < F.lit(dates[middle].isoformat()).cast("date")
    return F.when(is_earlier, effective_edition_date(as_of, dates[:middle])).otherwise(
        effective_edition_date(as_of, dates[middle:])
    )


def with_edition_zones(trips: DataFrame, folder: str) -> DataFrame:
    """Add `edition_date` and the zone names from the edition in effect on the pickup date."""
    spark = trips.sparkSession
    edition_date = effective_edition_date(
        F.to_date(PICKUP_AT), list_edition_dates(spark, folder)
    )
    dated_trips = trips.withColumn("edition_date", edition_date)
    return with_zones(
        dated_trips, read_edition_files(spark, folder), also_on=["edition_date"]
    )


@job
def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV file of every edition of the zone lookup into typed rows."""
    return read_edition_files(spark, _stage_edition_files(spark, data_dir))


@job
def borough_flows_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and average fare per borough pair and the edition in effect at pickup."""
    trips = with_edition_zones(
        read_clean_trips(spark, data_dir), _stage_edition_files(spark, data_dir)
    )
    return borough_summary(trips, also_by=["edition_date"])


def _stage_edition_files(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "zone-editions")
    write_edition_files(read_table(spark, data_dir, "zone_editions"), folder)
    return folder
