"""Vendor revenue and tip distribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.functions.trips import rounded_tip_percentage, time_of_day
from farelake.operators.summaries import with_payment_type_name
from farelake.schemas import FARE, PICKUP_AT, TIP, VENDOR
from farelake.sources.dataset import read_clean_trips


def compute_vendor_revenue(trips: DataFrame) -> DataFrame:
    """Compute each vendor's daily fare revenue, share of the daily total and trend metrics.

    The windows run over one row per vendor and day, with frames in calendar days rather than rows.
    """
    daily_revenue = (
        trips.filter(F.col(VENDOR) != 0)
        .groupBy(VENDOR, F.to_date(PICKUP_AT).alias("pickup_date"))
        .agg(F.sum(FARE).alias("revenue"))
    )
    revenue = F.col("revenue")
    total_revenue = F.sum("revenue")
    vendor_window = Window.partitionBy(VENDOR).orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy(VENDOR, month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    return daily_revenue.withColumns(
        {
            "day_share": revenue
            / total_revenue.over(Window.partitionBy("pickup_date")),
            "trailing_week": total_revenue.over(vendor_window.rangeBetween(-6, 0)),
            "month_to_date": total_revenue.over(month_window),
            "week_ratio": revenue
            / total_revenue.over(vendor_window.rangeBetween(-7, -7)),
        }
    )


def count_trips_by_tip_band(trips: DataFrame) -> DataFrame:
    """Count trips in each tip percentage band, by payment type and time of day."""
    tip_pct = F.col("percent")
    bands = {
        "missing": tip_pct.isNull(),
        "no_tip": tip_pct <= 0,
        "under_15": (tip_pct > 0) & (tip_pct < 15),
        "from_15": (tip_pct >= 15) & (tip_pct < 25),
        "from_25": tip_pct >= 25,
    }
    total_tips, total_fares = (
        F.sum(F.when(tip_pct.isNotNull(), F.col(name))) for name in (TIP, FARE)
    )
    return (
        with_payment_type_name(trips)
        .withColumn("percent", rounded_tip_percentage())
        .groupBy("payment_type_name", time_of_day().alias("time_of_day"))
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in bands.items()),
            (100 * total_tips / total_fares).alias("weighted_percentage"),
        )
    )


@job
def daily_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily revenue per vendor: market share, trailing week, month to date and growth."""
    return compute_vendor_revenue(read_clean_trips(spark, data_dir))


@job
def tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of tip percentages by payment type and time of day."""
    return count_trips_by_tip_band(read_clean_trips(spark, data_dir))
