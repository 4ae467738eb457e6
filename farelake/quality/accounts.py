"""Reconcile receipt totals and gross-to-net revenue."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.functions.numbers import nan_to_null
from farelake.operators.cleaning import filter_valid_trips
from farelake.operators.salting import skew_join
from farelake.operators.stacking import stack
from farelake.plans.revisions import winning_revisions
from farelake.quality.repeats import get_latest_records, pair_reversals
from farelake.schemas import FARE, TIP, TRIPS_SCHEMA, VENDOR
from farelake.sources.dataset import read_clean_trips, read_table
from farelake.sources.scratch import materialize

RECEIPT_COMPONENTS = (FARE, "extra", TIP, "tolls_amount")


def check_receipts(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Reconcile receipt totals against the sum of their components, per vendor and delivery month.

    A receipt with a missing component or total is counted as `incomplete` and is not compared.
    """
    expected_total = reduce(operator.add, map(F.col, RECEIPT_COMPONENTS))
    gap = nan_to_null(F.col("total_amount") - expected_total)
    return trips.groupBy(
        VENDOR, month_start("delivery_date").alias("delivery_month")
    ).agg(
        F.count("*").alias("trip_count"),
        F.count_if(gap.isNull()).alias("incomplete"),
        F.count_if(gap > tolerance).alias("overstated"),
        F.count_if(gap < -tolerance).alias("understated"),
        F.sum(F.when(F.abs(gap) > tolerance, gap).otherwise(0.0)).alias("net_gap"),
    )


def build_revenue_bridge(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Sum each vendor's valid fares as delivered and after each of three cumulative adjustments.

    The adjustments are: deduplicating to each trip's latest record, applying its latest revision,
    and excluding charges reversed by a refund.
    """
    deduplicated = materialize(
        get_latest_records(trips.select(*TRIPS_SCHEMA.names)), "latest"
    ).select(*TRIPS_SCHEMA.names)
    latest_revisions = materialize(winning_revisions(revisions), "revisions")
    revised = _exclude_trip_ids(
        deduplicated, latest_revisions.select("trip_id")
    ).unionByName(
        latest_revisions.filter(~F.col("withdrawn")).select(*TRIPS_SCHEMA.names)
    )
    refunded_ids = pair_reversals(revised).select(F.col("charge_id").alias("trip_id"))
    stages = {
        "gross_fare": trips,
        "after_repeats": deduplicated,
        "after_revisions": revised,
        "net_fare": _exclude_trip_ids(revised, materialize(refunded_ids, "cancelled")),
    }
    fares = [
        filter_valid_trips(df).select(VENDOR, F.col(FARE).alias(name))
        for name, df in stages.items()
    ]
    unioned = stack(fares)
    return unioned.groupBy(VENDOR).agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in stages)
    )


@job
def receipt_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean trips whose total is not the sum of fare, extras, tip and tolls."""
    return check_receipts(read_clean_trips(spark, data_dir))


@job
def vendor_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's revenue after deduplication, revisions and refunds."""
    revisions = read_table(spark, data_dir, "trip_revisions")
    return build_revenue_bridge(read_table(spark, data_dir, "trips"), revisions)


def _exclude_trip_ids(trips: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_join(trips, ids.dropna(), ["trip_id"], "left_anti")
