"""Serving view of fare totals that combines batch history with recent stream messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.messages import accepted
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, PICKUP_AT, VENDOR
from farelake.sources.dataset import read_clean_trips, read_messages
from farelake.sources.scratch import store


def combined_fares(trips: DataFrame, messages: DataFrame, cutoff: dt.date) -> DataFrame:
    """Sum fares per vendor from clean trips before `cutoff` and messages on or after it.

    Both sources are filtered on pickup time, so a trip present in both is not double-counted.
    """
    cutoff_ts = clock.timestamp_literal(cutoff)
    batch_fares = trips.filter(
        (F.col(PICKUP_AT) < cutoff_ts) & (F.col(VENDOR) != 0)
    ).select(
        F.col(VENDOR).cast("string").alias("vendor"),
        F.col(FARE).alias("batch_fare"),
        F.lit(0.0).alias("speed_fare"),
    )
    speed_fares = (
        accepted(messages, times=[PICKUP_AT])
        .filter(F.col(PICKUP_AT) >= cutoff_ts)
        .select(
            "vendor", F.lit(0.0).alias("batch_fare"), F.col("fare").alias("speed_fare")
        )
    )
    return (
        batch_fares.unionByName(speed_fares)
        .groupBy("vendor")
        .agg(
            F.sum("batch_fare").alias("batch_fare"),
            F.sum("speed_fare").alias("speed_fare"),
        )
        .withColumn("total_fare", F.col("batch_fare") + F.col("speed_fare"))
    )


@job
def batch_speed_serving_view(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2023, 3, 1),
    lake: Lake | None = None,
) -> DataFrame:
    """Publish fare totals per vendor: batch trips before the cutoff, stream messages from then."""
    view = combined_fares(
        read_clean_trips(spark, data_dir), read_messages(spark, data_dir), cutoff
    )
    return store(
        view, get_or_create_lake(spark, lake).aggregate("vendor_fares.parquet")
    )
