"""Quarantine and reporting for trips rejected by cleaning, by rule and vendor delivery."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions.trips import PAYMENT_NAMES
from farelake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    with_rejection_reasons,
)
from farelake.operators.zones import count_lookup_entries, with_zones
from farelake.plans.lake import Lake, get_or_create_lake
from farelake.schemas import DROPOFF_AT, PAYMENT, VENDOR
from farelake.sources.dataset import read_lookup, read_table
from farelake.sources.scratch import store
from farelake.sources.storage import join

logger = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The quarantined rows, with the counts of kept and rejected trips."""

    rows: DataFrame
    kept: int
    rejected: int


def quarantine_trips(
    trips: DataFrame, path: str, rules: CleaningRules = DEFAULT_RULES
) -> QuarantineResult:
    """Write rejected trips with all their columns and their `reasons`, in a single pass."""
    is_rejected = F.col("reasons") != ""
    observation = Observation()
    flagged_trips = with_rejection_reasons(trips, rules).observe(
        observation,
        F.count_if(~is_rejected).alias("kept"),
        F.count_if(is_rejected).alias("rejected"),
    )
    result = QuarantineResult(
        store(flagged_trips.filter(is_rejected), path), **observation.get
    )
    logger.info("cleaning kept %d trips and rejected %d", result.kept, result.rejected)
    return result


def score_deliveries(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count failures by rule, valid rows and rows over a day late, per delivery date and vendor."""
    valid_count = F.count_if(rules.passed())
    return trips.groupBy("delivery_date", VENDOR).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(failed).alias(f"bad_{name}")
            for name, failed in rules.failures().items()
        ),
        valid_count.alias("kept"),
        (valid_count / F.count("*")).alias("kept_share"),
        F.count_if(F.datediff("delivery_date", F.to_date(DROPOFF_AT)) > 1).alias(
            "late_rows"
        ),
    )


def count_rows_by_stage(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows at each stage of a refresh in a single pass over the trips.

    Each trip is weighted by its join fan-out, so the duplicate rows are never produced.
    """
    enriched_trips = with_zones(trips, count_lookup_entries(lookup)).withColumn(
        "passed", rules.passed()
    )
    pickup_fanout = F.coalesce("lookup_rows_x", F.lit(1))
    total_fanout = pickup_fanout * F.coalesce("lookup_rows_y", F.lit(1))
    is_clean = F.col("passed").eqNullSafe(True)
    is_counted = is_clean & F.col(VENDOR).isNotNull()
    has_payment_name = F.col(PAYMENT).isin(*PAYMENT_NAMES)
    weights: dict[str, Column] = {
        "bronze": F.lit(1),
        "pickup_joined": pickup_fanout,
        "joined": total_fanout,
        "silver": F.when(is_clean, total_fanout),
        "rejected": F.when(~is_clean, total_fanout),
        "hourly_summary": F.when(is_counted, total_fanout),
        "borough_summary": F.when(
            is_counted, F.col("boroughs_x") * F.col("boroughs_y")
        ),
        "payment_type_summary": F.when(is_counted & has_payment_name, total_fanout),
    }
    totals = [
        F.coalesce(F.sum(weight), F.lit(0)).alias(name)
        for name, weight in weights.items()
    ]
    return enriched_trips.agg(*totals).unpivot([], list(weights), "stage", "row_count")


@job
def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine the trips rejected by cleaning, listing every rule that each one fails."""
    path = join(get_or_create_lake(spark, lake).silver, "quarantine/trips")
    rejected = quarantine_trips(read_table(spark, data_dir, "trips"), path).rows
    return rejected.select("trip_id", VENDOR, "delivery_date", "reasons")


@job
def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and late-arriving row counts per vendor and delivery date."""
    return score_deliveries(read_table(spark, data_dir, "trips"))


@job
def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts from bronze to each summary, showing the effect of joins and filters."""
    return count_rows_by_stage(
        read_table(spark, data_dir, "trips"), read_lookup(spark, data_dir)
    )
