"""A live leaderboard of each day's busiest pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from farelake.catalog import job
from farelake.operators.messages import accepted
from farelake.schemas import PICKUP_ID, struct
from farelake.sources.dataset import stream_messages
from farelake.streaming.runner import StreamWorkspace
from farelake.streaming.views import message_measures

_LEADERBOARD_SCHEMA = struct(
    sent_date=DateType(),
    place=IntegerType(),
    PULocationID=LongType(),
    messages=LongType(),
    total_fare=DoubleType(),
)


def serve_leaderboard(
    messages: DataFrame, home: StreamWorkspace, places: int = 10
) -> StreamingQuery:
    """Upsert the top `places` zones, keyed by date and rank so displaced zones are overwritten."""
    daily_counts_df = (
        accepted(messages, integers=[PICKUP_ID])
        .dropna(subset=PICKUP_ID)
        .groupBy(F.to_date("sent_at").alias("sent_date"), PICKUP_ID)
        .agg(*message_measures())
    )
    table = home.served(messages.sparkSession)
    table.create(_LEADERBOARD_SCHEMA, ["sent_date", "place"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _update_leaderboards(table.read_before(batch_id), batch_df, places),
            batch_id,
        )

    return home.on_each_batch(daily_counts_df, upsert_batch)


@job
def stream_daily_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ranking of each day's top ten pickup zones by message count."""
    workspace = StreamWorkspace.in_scratch(spark, "leaderboard")
    serve_leaderboard(stream_messages(spark, data_dir), workspace).awaitTermination()
    return workspace.served(spark).read()


def _update_leaderboards(
    leaderboard_df: DataFrame, batch_df: DataFrame, top_n: int
) -> DataFrame:
    """Recompute the leaderboards for the dates updated in this batch.

    Counts only increase, so the only candidates are previously ranked zones and updated zones.
    """
    date_window = Window.partitionBy("sent_date")
    candidates_df = (
        batch_df.withColumn("changed", F.lit(True))
        .unionByName(leaderboard_df.drop("place").withColumn("changed", F.lit(False)))
        .repartition("sent_date")
        .groupBy("sent_date", PICKUP_ID)
        .agg(
            *(F.max(name).alias(name) for name in ("messages", "total_fare", "changed"))
        )
    )
    ranked_df = candidates_df.withColumns(
        {
            "place": F.row_number().over(
                date_window.orderBy(F.desc("messages"), PICKUP_ID)
            ),
            "changed": F.max("changed").over(date_window),
        }
    )
    return ranked_df.filter(F.col("changed") & (F.col("place") <= top_n)).drop(
        "changed"
    )
