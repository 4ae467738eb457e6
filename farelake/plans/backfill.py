"""Backfill the silver table one delivery month at a time."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import FARE, PICKUP_AT
from farelake.sources.dataset import derive_silver, read_table
from farelake.sources.scratch import read_with_schema_of
from farelake.sources.storage import Storage, base_name, join

logger = logging.getLogger(__name__)

MONTHLY_TABLE = "trips_by_month"
MONTH_PARTITION_COLUMNS = ("pickup_month", "delivery_month")


def list_delivery_months(trips: DataFrame) -> list[dt.date]:
    """Return the first day of each distinct delivery month, in ascending order."""
    months = trips.select(month_start("delivery_date")).distinct()
    return sorted(month for (month,) in months.collect())


def delivered_in(month: dt.date) -> Column:
    """Return a `delivery_date` range predicate for `month`, which allows file skipping."""
    first_day = F.lit(month.replace(day=1).isoformat()).cast("date")
    return F.col("delivery_date").between(first_day, F.last_day(first_day))


class MonthlySilver:
    """A silver table partitioned by pickup month, then by delivery month.

    Readers prune by pickup month. Late-arriving trips are written under their pickup month, and
    reloading a delivery month overwrites only that month's subpartitions.
    """

    def __init__(self, silver: DataFrame, path: str) -> None:
        self.path = path
        self._storage = Storage(silver.sparkSession)
        self._rows = silver.withColumns(
            {
                "pickup_month": month_start(PICKUP_AT),
                "delivery_month": month_start("delivery_date"),
            }
        )
        self._storage.make_folder(path)

    def load(self, month: dt.date) -> None:
        """Load or reload the trips delivered in the calendar month containing `month`."""
        month = month.replace(day=1)
        metrics = Observation()
        month_df = self._rows.filter(delivered_in(month)).observe(
            metrics,
            F.count("*").alias("rows"),
            F.concat_ws(",", F.collect_set(F.col("pickup_month").cast("string"))).alias(
                "months"
            ),
        )
        writer = month_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*MONTH_PARTITION_COLUMNS).parquet(self.path)
        self._empty_stale_folders(month, metrics.get["months"].split(","))
        if month not in self.loaded_months():
            self._storage.create_text(join(self.path, "_loaded", month.isoformat()), "")
        logger.info(
            "loaded %d silver rows delivered in %s",
            metrics.get["rows"],
            f"{month:%Y-%m}",
        )

    def catch_up(self, months: list[dt.date]) -> list[dt.date]:
        """Load any of `months` that are not yet loaded, oldest first, and return them."""
        pending = sorted(
            {month.replace(day=1) for month in months} - set(self.loaded_months())
        )
        for month in pending:
            self.load(month)
        return pending

    def loaded_months(self) -> list[dt.date]:
        """Return the delivery months that have a load completion marker."""
        markers = self._storage.matching(join(self.path, "_loaded"), "[0-9]*")
        return [dt.date.fromisoformat(base_name(marker)) for marker in markers]

    def read(self) -> DataFrame:
        """Read the table, including the `pickup_month` and `delivery_month` partition columns."""
        return read_with_schema_of(self._rows, self.path)

    def _empty_stale_folders(self, month: dt.date, pickup_months: list[str]) -> None:
        """Truncate partitions of `month` with no new rows, since dynamic overwrite skips them."""
        for folder in self._storage.matching(
            self.path, f"pickup_month=*/delivery_month={month}"
        ):
            if folder.split("/")[-2].partition("=")[2] not in pickup_months:
                self._rows.drop(*MONTH_PARTITION_COLUMNS).limit(0).write.mode(
                    "overwrite"
                ).parquet(folder)


@job
def backfill_silver_by_month(
    spark: SparkSession,
    data_dir: str,
    reload_month: dt.date = dt.date(2023, 2, 1),
    lake: Lake | None = None,
) -> DataFrame:
    """Backfill silver by month, reload one month, and report row and fare totals per partition."""
    path = get_or_create_lake(spark, lake).processed(MONTHLY_TABLE)
    table = MonthlySilver(derive_silver(spark, data_dir, for_writing=True), path)
    table.catch_up(list_delivery_months(read_table(spark, data_dir, "trips")))
    table.load(reload_month)
    return (
        table.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"), F.sum(FARE).alias("total_fare"))
    )
