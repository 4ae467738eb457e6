"""Streaming vendor totals, deduplicated by trip id.

Duplicates can arrive arbitrarily late, so the state store keeps one small row per trip on disk.
This uses an aggregation rather than `dropDuplicates`, which would keep an arbitrary message
within a batch and would shuffle all retries of a trip to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from farelake.catalog import job
from farelake.operators.messages import accepted
from farelake.schemas import struct
from farelake.sources.dataset import stream_messages
from farelake.streaming.runner import StreamWorkspace

# `known_trips` and `known_fares` are running totals for messages that have a trip id.
_TOTALS_SCHEMA = struct(
    vendor=StringType(),
    counted=LongType(),
    dropped=LongType(),
    total_fare=DoubleType(),
    known_trips=LongType(),
    known_fares=DoubleType(),
)


def serve_deduplicated_totals(
    messages: DataFrame, home: StreamWorkspace
) -> StreamingQuery:
    """Upsert vendor totals over each trip's first accepted message and all without a trip id."""
    totals_table = home.served(messages.sparkSession)
    totals_table.create(_TOTALS_SCHEMA, ["vendor"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(
            _update_totals(totals_table.read_before(batch_id), batch_df), batch_id
        )

    return home.on_each_batch(
        _aggregate_by_trip_and_vendor(messages), upsert_batch, large_state=True
    )


def read_deduplicated_totals(spark: SparkSession, home: StreamWorkspace) -> DataFrame:
    """Return each vendor's number of counted and dropped messages and deduplicated fare total."""
    return (
        home.served(spark).read().select("vendor", "counted", "dropped", "total_fare")
    )


@job
def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain vendor totals, deduplicating retries and republished trips."""
    workspace = StreamWorkspace.in_scratch(spark, "deduplicated-totals")
    messages = stream_messages(spark, data_dir, in_order=True)
    serve_deduplicated_totals(messages, workspace).awaitTermination()
    return read_deduplicated_totals(spark, workspace)


def _aggregate_by_trip_and_vendor(messages: DataFrame) -> DataFrame:
    """Aggregate accepted messages at two grains: one row per trip and one row per vendor."""
    # In a stream, `current_timestamp` is the batch timestamp, which is stable across replays.
    accepted_df = accepted(messages, integers=["trip_id"]).withColumns(
        {"anonymous": F.col("trip_id").isNull(), "batch_time": F.current_timestamp()}
    )
    grouping_keys = F.array(
        F.struct(
            F.col("trip_id").alias("trip"), F.lit(None).cast("string").alias("tally")
        ),
        F.struct(
            F.lit(None).cast("long").alias("trip"), F.col("vendor").alias("tally")
        ),
    )
    return (
        accepted_df.select("*", F.inline(grouping_keys))
        .dropna(how="all", subset=["trip", "tally"])
        .groupBy("trip", "tally")
        .agg(
            F.min(F.struct("batch_time", "msg_offset", "vendor", "fare")).alias(
                "first"
            ),
            F.max("batch_time").alias("last_batch_time"),
            F.count("*").alias("messages"),
            F.count_if("anonymous").alias("anonymous"),
            F.sum(F.when(F.col("anonymous"), F.col("fare"))).alias("anonymous_fares"),
        )
    )


def _update_totals(totals_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add trips first seen in this batch to the totals. Per-vendor rows are already cumulative."""
    is_vendor_total = F.col("tally").isNotNull()
    is_new_trip = ~is_vendor_total & (
        F.col("first.batch_time") == F.col("last_batch_time")
    )
    updates_df = batch_df.filter(is_vendor_total | is_new_trip)
    per_vendor_df = updates_df.groupBy(F.col("first.vendor").alias("vendor")).agg(
        F.count_if(is_new_trip).alias("new_trips"),
        F.sum(F.when(is_new_trip, F.col("first.fare"))).alias("new_fares"),
        *(
            F.max(F.when(is_vendor_total, F.col(name))).alias(name)
            for name in ("messages", "anonymous", "anonymous_fares")
        ),
    )
    known_trips = F.col("known_trips") + F.col("new_trips")
    known_fares = F.col("known_fares") + F.col("new_fares")
    deduplicated_count = known_trips + F.col("anonymous")
    return (
        per_vendor_df.join(
            totals_df.select("vendor", "known_trips", "known_fares"), "vendor", "left"
        )
        .fillna(0)
        .select(
            "vendor",
            deduplicated_count.alias("counted"),
            (F.col("messages") - deduplicated_count).alias("dropped"),
            (known_fares + F.col("anonymous_fares")).alias("total_fare"),
            known_trips.alias("known_trips"),
            known_fares.alias("known_fares"),
        )
    )
