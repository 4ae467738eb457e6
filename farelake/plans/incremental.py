"""Incrementally refresh the hourly gold summary, one delivery month at a time."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from farelake.catalog import job
from farelake.plans.backfill import delivered_in, list_delivery_months
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, DURATION_MINUTES, PICKUP_AT, VENDOR, struct
from farelake.sources.dataset import derive_silver, read_clean_trips
from farelake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

HISTORY_TABLE = "hourly_history"

# Averages are not additive, so store the underlying counts and sums.
_TOTALS_SCHEMA = struct(
    as_of_month=DateType(),
    hour_of_day=IntegerType(),
    rows=LongType(),
    total_trips=LongType(),
    fares=DoubleType(),
    minutes=DoubleType(),
)


class HourlyHistory:
    """Cumulative snapshots of the hourly summary, one per delivery month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)
        if not self._table.exists():
            self._table.create(_TOTALS_SCHEMA, months=[])

    def add_month(self, silver: DataFrame, month: dt.date) -> None:
        """Add one delivery month to the running totals, reading only that month of `silver`.

        Months must be added in chronological order. Re-adding the latest month replaces its
        snapshot, since its data may have been incomplete. Re-adding an earlier month is a no-op.
        """
        month = month.replace(day=1)
        version = self._table.version()
        applied_months = version.note["months"]
        parts = version.parts
        if applied_months and str(month) == applied_months[-1]:
            applied_months = applied_months[:-1]
            parts = parts[:-1]
        elif str(month) in applied_months:
            logger.info("deliveries of %s are already in the hourly summary", month)
            return
        elif applied_months and str(month) < applied_months[-1]:
            raise ValueError(
                f"{month} comes before {applied_months[-1]}, which has been added already"
            )

        contributions = silver.filter(delivered_in(month)).select(
            F.hour(PICKUP_AT).alias("hour_of_day"),
            F.lit(1).cast("long").alias("rows"),
            F.col(VENDOR).isNotNull().cast("long").alias("total_trips"),
            F.col(FARE).alias("fares"),
            F.col(DURATION_MINUTES).alias("minutes"),
        )
        if applied_months:
            prev_totals = self._table.read(version).filter(
                F.col("as_of_month") == applied_months[-1]
            )
            contributions = contributions.unionByName(prev_totals.drop("as_of_month"))
        totals = contributions.groupBy(
            F.lit(str(month)).cast("date").alias("as_of_month"), "hour_of_day"
        ).agg(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names[2:]))
        self._table.commit(totals, keep=parts, months=[*applied_months, str(month)])

    def read(self) -> DataFrame:
        """Read all snapshots of the summary, identified by `as_of_month`."""
        return self._table.read().select(
            "as_of_month",
            "hour_of_day",
            "total_trips",
            (F.col("fares") / F.col("rows")).alias("average_fare"),
            (F.col("minutes") / F.col("rows")).alias("average_duration_mins"),
        )


@job
def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Refresh the hourly summary month by month, without reprocessing earlier months."""
    history = HourlyHistory(
        spark, get_or_create_lake(spark, lake).aggregate(HISTORY_TABLE)
    )
    silver = derive_silver(spark, data_dir)
    for month in list_delivery_months(read_clean_trips(spark, data_dir)):
        history.add_month(silver, month)
    return history.read()
