"""Incremental processing of raw trip files into the silver layer and an hourly gold summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.silver import to_silver
from farelake.operators.summaries import hourly_measures
from farelake.schemas import FARE, DURATION_MINUTES, PICKUP_AT, VENDOR, select_fields
from farelake.sources.arrivals import read_parquet_stream
from farelake.sources.dataset import read_lookup, stream_table
from farelake.streaming.runner import StreamWorkspace

SILVER, GOLD = "silver", "gold"


def follow_trips(
    trips: DataFrame,
    lookup: DataFrame,
    workspace: StreamWorkspace,
    rules: CleaningRules = DEFAULT_RULES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start one stream from raw trips to silver and one from silver to a summary by date and hour.

    The summary reads only committed silver files, so it never includes a row missing from silver.
    The streams use `workspace.child(SILVER)` and `workspace.child(GOLD)`.
    """
    silver_df = to_silver(trips, lookup, rules)
    silver_workspace = workspace.child(SILVER)
    silver_query = silver_workspace.append(silver_df)
    if workspace.interval is None:
        silver_query.awaitTermination()

    read_schema = select_fields(
        silver_df.schema, (PICKUP_AT, VENDOR, FARE, DURATION_MINUTES)
    )
    hourly_df = (
        read_parquet_stream(trips.sparkSession, silver_workspace.output, read_schema)
        .groupBy(clock.hour_start(PICKUP_AT).alias("hour_start"))
        .agg(*hourly_measures())
    )
    return silver_query, workspace.child(GOLD).serve(hourly_df, ["hour_start"])


@job
def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver layer and the hourly summary as trip files arrive."""
    workspace = StreamWorkspace.in_scratch(spark, "live-layers")
    trips = stream_table(spark, data_dir, "trips")
    lookup = read_lookup(spark, data_dir)
    for query in follow_trips(trips, lookup, workspace):
        query.awaitTermination()
    return workspace.child(GOLD).served(spark).read()
