"""Audits of the recorded message feed: decoded content, latency, and batch reconciliation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.messages import (
    ACCEPTED,
    JsonDialect,
    accepted,
    counter_key,
    decode,
)
from farelake.operators.ranks import nearest_rank, values_at_ranks
from farelake.operators.running import with_previous_max, with_running_sum
from farelake.schemas import DROPOFF_AT, FARE
from farelake.sources.dataset import read_clean_trips, read_messages
from farelake.sources.scratch import materialize

# Width of the histogram buckets used to compute exact delay percentiles.
_DELAY_BAND = 5 * clock.SECOND


def compute_running_totals(messages: DataFrame) -> DataFrame:
    """Return the vendor's inclusive running fare total at each accepted message, by offset."""
    fares = materialize(
        accepted(messages).select("msg_offset", "vendor", "fare"), "fares"
    )
    totals = with_running_sum(
        fares, "total_fare", F.col("fare"), order="msg_offset", keys=["vendor"]
    )
    return totals.select("msg_offset", counter_key().alias("key"), "fare", "total_fare")


def measure_delays(
    messages: DataFrame, late_seconds: int = 3600, out_of_order_seconds: int = 600
) -> DataFrame:
    """Compute delay percentiles and late and out-of-order message counts per vendor and day.

    Delay is measured in seconds from dropoff to send time. A message is out of order if any message
    at a lower offset, accepted or not, was sent more than `out_of_order_seconds` after it.
    """
    delay = F.when(
        F.col("status") == ACCEPTED, clock.micros_between(DROPOFF_AT, "sent_at")
    )
    delays = decode(messages, times=[DROPOFF_AT]).select(
        "msg_offset", "sent_at", "vendor", delay.alias("delay")
    )
    previous_max_df = with_previous_max(
        materialize(delays, "delays"),
        "newest_before",
        F.col("sent_at"),
        order="msg_offset",
    )
    lag = clock.micros_between("sent_at", "newest_before")
    ranks = {
        "median_delay": nearest_rank(Fraction(1, 2)),
        "p99_delay": nearest_rank(Fraction(99, 100)),
    }
    counters = {
        "late": (F.col("delay") > late_seconds * clock.SECOND).cast("long"),
        "out_of_order": (lag > out_of_order_seconds * clock.SECOND)
        .eqNullSafe(True)
        .cast("long"),
    }
    dated_delays = previous_max_df.dropna(subset="delay").withColumn(
        "sent_date", F.to_date("sent_at")
    )
    daily_stats = values_at_ranks(
        dated_delays,
        ["vendor", "sent_date"],
        F.col("delay"),
        ranks,
        _DELAY_BAND,
        counters,
    )
    return daily_stats.select(
        "vendor",
        "sent_date",
        F.col("group_size").alias("messages"),
        *((F.col(name) / clock.SECOND).alias(name) for name in ranks),
        *counters,
    )


def reconcile(
    trips: DataFrame, messages: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile clean trips with accepted messages by trip id.

    Both sides are unioned and aggregated, which needs one shuffle and pre-aggregates duplicates.
    """
    batch = trips.select("trip_id", F.col(FARE).alias("batch"))
    stream = (
        accepted(messages, integers=["trip_id"])
        .dropna(subset="trip_id")
        .select("trip_id", F.col("fare").alias("stream"))
    )
    trip_totals = (
        batch.unionByName(stream, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            F.count("batch").alias("batch_rows"),
            F.count("stream").alias("messages"),
            F.coalesce(F.sum("batch"), F.lit(0.0)).alias("batch_fare"),
            F.coalesce(F.sum("stream"), F.lit(0.0)).alias("stream_fare"),
        )
    )
    status = (
        F.when(F.col("messages") == 0, "not_streamed")
        .when(F.col("batch_rows") == 0, "not_in_batch")
        .when(F.col("batch_rows") != F.col("messages"), "count_differs")
        .when(
            F.abs(F.col("batch_fare") - F.col("stream_fare")) > tolerance,
            "fare_differs",
        )
        .otherwise("same")
    )
    return trip_totals.withColumn("status", status)


@job
def decode_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as accepted, skipped or broken, and extract its vendor and fare.

    Values are shown as a Python consumer would parse them, so the unquoted vendor `1.50` is `1.5`.
    """
    decoded = decode(
        read_messages(spark, data_dir), dialect=JsonDialect(python_values=True)
    )
    return decoded.select("msg_offset", "status", "vendor", "fare")


@job
def vendor_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total after each message, as an audit trail for the live totals."""
    return compute_running_totals(read_messages(spark, data_dir))


@job
def event_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message delays and out-of-order counts per vendor and day."""
    return measure_delays(read_messages(spark, data_dir))


@job
def batch_speed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips that are missing, extra, duplicated or priced differently in stream vs. batch."""
    return reconcile(read_clean_trips(spark, data_dir), read_messages(spark, data_dir))
