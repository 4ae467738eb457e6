"""Gold-layer summaries aggregated from silver trips.

Two conventions apply throughout. Trip counts include only rows with a non-null vendor, while
averages include every row. Rows with a null grouping key are excluded, so totals may differ
between summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import payment_name
from farelake.schemas import (
    BOROUGH_PAIR,
    FARE,
    DURATION_MINUTES,
    PAYMENT,
    PICKUP_AT,
    VENDOR,
)


def hourly_measures() -> list[Column]:
    """Return aggregate expressions for trip count, mean fare and mean duration of silver rows."""
    return [
        F.count(VENDOR).alias("total_trips"),
        F.avg(FARE).alias("average_fare"),
        F.avg(DURATION_MINUTES).alias("average_duration_mins"),
    ]


def hourly_summary(silver: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and mean duration by hour of day, across all dates."""
    return silver.groupBy(F.hour(PICKUP_AT).alias("hour_of_day")).agg(
        *hourly_measures()
    )


def filter_known_boroughs(silver: DataFrame) -> DataFrame:
    """Keep rows whose pickup and dropoff boroughs are both non-null."""
    return silver.dropna(subset=list(BOROUGH_PAIR))


def borough_summary(silver: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute trip count and mean fare for each directed pair of boroughs."""
    return (
        filter_known_boroughs(silver)
        .groupBy(*also_by, *BOROUGH_PAIR)
        .agg(
            F.count(VENDOR).alias("number_of_trips"), F.avg(FARE).alias("average_fare")
        )
    )


def with_payment_type_name(trips: DataFrame) -> DataFrame:
    """Add `payment_type_name` and drop rows with an unmapped payment code."""
    return trips.withColumn("payment_type_name", payment_name()).dropna(
        subset="payment_type_name"
    )


def payment_type_summary(silver: DataFrame) -> DataFrame:
    """Compute trip count and mean tip percentage for each known payment type."""
    return (
        with_payment_type_name(silver)
        .groupBy("payment_type_name")
        .agg(
            F.count(VENDOR).alias("total_trips"),
            F.avg("tip_percentage").alias("average_tip_percentage"),
        )
    )


def build_trip_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of totals over pickup borough, time of day and payment code.

    `rolled_up` is the grouping id, with bits 4, 2 and 1 marking which of these are rolled up. It
    distinguishes a subtotal from a null-key group. Trips are pre-aggregated so that only the
    finest-grain groups are expanded eightfold.
    """
    dimensions = ("pickup_borough", "time_of_day", PAYMENT)
    preaggregated = silver.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.count(VENDOR).alias("trips"),
        F.sum(FARE).alias("fare"),
        F.sum(DURATION_MINUTES).alias("minutes"),
    )
    totals = preaggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("total_trips"),
        F.sum("fare").alias("total_fare"),
        (F.sum("minutes") / F.sum("rows")).alias("average_duration_mins"),
    )
    return totals.select("rolled_up", *totals.drop("rolled_up").columns)


@dataclass(frozen=True)
class SummarySpec:
    """Defines how a published summary is computed from silver and how its output is sorted."""

    compute: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    largest_first: str | None = None

    def order(self) -> list[Column]:
        """Return the output sort order. The keys break ties, so reruns are deterministic."""
        primary_sort = [F.desc(self.largest_first)] if self.largest_first else []
        return [*primary_sort, *map(F.asc, self.keys)]


SUMMARIES = {
    "hourly_summary": SummarySpec(hourly_summary, ("hour_of_day",)),
    "borough_summary": SummarySpec(
        borough_summary, BOROUGH_PAIR, largest_first="number_of_trips"
    ),
    "payment_type_summary": SummarySpec(payment_type_summary, ("payment_type_name",)),
}


def get_summary(name: str) -> SummarySpec:
    """Look up a summary; raises `ValueError` for a name that is not one of `SUMMARIES`."""
    if name not in SUMMARIES:
        raise ValueError(
            f"unknown summary {name!r}; choose one of {', '.join(SUMMARIES)}"
        )
    return SUMMARIES[name]
