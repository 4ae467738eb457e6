"""Streaming aggregations of accepted messages, each upserted into a serving table.

None uses a watermark, so a late message still updates its group and an erroneous future timestamp
cannot cause others to be dropped. State grows with vendors, zones and time windows, not with
message volume, and partial aggregation reduces skewed vendor or zone keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.messages import accepted
from farelake.operators.summaries import borough_summary
from farelake.operators.zones import with_zones
from farelake.schemas import BOROUGH_PAIR, FARE, PICKUP_AT, PICKUP_ID, ROUTE, VENDOR
from farelake.sources.dataset import read_lookup, stream_messages
from farelake.streaming.runner import StreamWorkspace

# 2^14 registers: about 8 KB per vendor, for a standard error under 1%.
_SKETCH_BITS = 14


def message_measures() -> list[Column]:
    """Return the aggregate expressions for message count and total fare."""
    return [F.count("*").alias("messages"), F.sum("fare").alias("total_fare")]


def serve_borough_flows(
    messages: DataFrame, lookup: DataFrame, home: StreamWorkspace
) -> StreamingQuery:
    """Upsert trip count and mean fare per borough pair, using the same lookup join as silver."""
    trips = accepted(messages, integers=ROUTE).withColumnsRenamed(
        {"vendor": VENDOR, "fare": FARE}
    )
    return home.serve(borough_summary(with_zones(trips, lookup)), BOROUGH_PAIR)


def serve_hourly_fares(messages: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Upsert message count and total fare per vendor and pickup hour."""
    hourly_df = (
        accepted(messages, times=[PICKUP_AT])
        .dropna(subset=PICKUP_AT)
        .groupBy("vendor", clock.hour_start(PICKUP_AT).alias("hour_start"))
        .agg(*message_measures())
    )
    return home.serve(hourly_df, ["vendor", "hour_start"])


def serve_sliding_demand(
    messages: DataFrame,
    home: StreamWorkspace,
    step_minutes: int = 15,
    steps_per_window: int = 4,
) -> StreamingQuery:
    """Upsert message count and total fare per pickup zone over sliding windows on `sent_at`."""
    window = F.window(
        "sent_at",
        f"{step_minutes * steps_per_window} minutes",
        f"{step_minutes} minutes",
    )
    demand_df = (
        accepted(messages, integers=[PICKUP_ID])
        .dropna(subset=PICKUP_ID)
        .select(PICKUP_ID, window["start"].alias("window_start"), "fare")
        .groupBy(PICKUP_ID, "window_start")
        .agg(*message_measures())
    )
    return home.serve(demand_df, [PICKUP_ID, "window_start"])


def serve_distinct_trips(messages: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Upsert each vendor's exact message count and a HyperLogLog estimate of its distinct trips."""
    distinct_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", _SKETCH_BITS))
    per_vendor_df = (
        accepted(messages, integers=["trip_id"])
        .dropna(subset="trip_id")
        .groupBy("vendor")
        .agg(
            F.count("*").alias("messages"),
            F.least(distinct_estimate, F.count("*")).alias("distinct_trips"),
        )
    )
    return home.serve(per_vendor_df, ["vendor"])


@job
def stream_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live trip counts and mean fares between boroughs."""
    workspace = StreamWorkspace.in_scratch(spark, "borough-flows")
    lookup = read_lookup(spark, data_dir)
    serve_borough_flows(
        stream_messages(spark, data_dir), lookup, workspace
    ).awaitTermination()
    return workspace.served(spark).read()


@job
def stream_vendor_hourly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live fare totals per vendor and pickup hour; late messages update past hours."""
    workspace = StreamWorkspace.in_scratch(spark, "hourly-fares")
    serve_hourly_fares(stream_messages(spark, data_dir), workspace).awaitTermination()
    return workspace.served(spark).read()


@job
def stream_zone_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain demand per pickup zone over one-hour windows that slide every 15 minutes."""
    workspace = StreamWorkspace.in_scratch(spark, "sliding-demand")
    serve_sliding_demand(stream_messages(spark, data_dir), workspace).awaitTermination()
    return workspace.served(spark).read()


@job
def stream_approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct trip counts per vendor, to show duplication from retries."""
    workspace = StreamWorkspace.in_scratch(spark, "distinct-trips")
    serve_distinct_trips(stream_messages(spark, data_dir), workspace).awaitTermination()
    return workspace.served(spark).read()
