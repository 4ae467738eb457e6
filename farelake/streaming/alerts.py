"""Alerts on fares far above the rolling mean for their pickup zone.

Keyed state would send all messages for a hot key, such as an airport zone, to one task. To avoid
that skew, each batch is unioned with every zone's stored fare history and processed in offset
ranges, entirely in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType, LongType

from farelake.catalog import job
from farelake.functions.numbers import to_cents
from farelake.operators.messages import accepted
from farelake.operators.running import with_trailing_sum
from farelake.schemas import PICKUP_ID, struct
from farelake.sources.dataset import stream_messages
from farelake.sources.storage import Storage, join
from farelake.streaming.runner import StreamWorkspace

ALERTS_SCHEMA = struct(
    msg_offset=LongType(),
    PULocationID=LongType(),
    fare_cents=LongType(),
    recent_mean_cents=DoubleType(),
)
_HISTORY_SCHEMA = struct(PULocationID=LongType(), fares=ArrayType(LongType()))

# Historical fares get synthetic offsets starting here, so that they sort before any new batch.
_MIN_OFFSET = -(2**63)


@dataclass(frozen=True)
class AlertRule:
    """Alert when a fare exceeds `factor` times the mean of the previous `history` fares.

    At least `min_history` previous fares are required.
    """

    factor: float = 4
    history: int = 20
    min_history: int = 5


DEFAULT_RULE = AlertRule()


def append_fare_alerts(
    messages: DataFrame, home: StreamWorkspace, rule: AlertRule = DEFAULT_RULE
) -> StreamingQuery:
    """Append alerts to the workspace's output table, ordering messages by batch and then offset.

    This supports topics with multiple partitions, whose offsets are not comparable.
    """
    spark = messages.sparkSession
    Storage(spark).make_folder(home.output)
    history_table = home.child("history").served(spark)
    history_table.create(_HISTORY_SCHEMA, [PICKUP_ID])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = history_table.read_before(batch_id).select(
            PICKUP_ID, F.posexplode("fares")
        )
        history_df = exploded_df.select(
            PICKUP_ID,
            (F.col("pos") + _MIN_OFFSET).alias("msg_offset"),
            F.col("col").alias("fare_cents"),
        )
        fares_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            history_df.withColumn("is_new", F.lit(False))
        )
        fares_df.persist()
        try:
            alerts_writer = _detect_alerts(fares_df, rule).write.mode("overwrite")
            alerts_writer.parquet(join(home.output, f"batch={batch_id}"))
            history_table.upsert(_get_latest_fares(fares_df, rule.history), batch_id)
        finally:
            fares_df.unpersist()

    offset = F.coalesce(
        "msg_offset", F.raise_error(F.lit("fare alerts need numbered messages"))
    )
    fares_df = (
        accepted(messages, integers=[PICKUP_ID])
        .dropna(subset=PICKUP_ID)
        .select(
            PICKUP_ID,
            offset.alias("msg_offset"),
            to_cents(F.col("fare")).alias("fare_cents"),
        )
    )
    return home.on_each_batch(fares_df, process_batch)


def read_alerts(spark: SparkSession, home: StreamWorkspace) -> DataFrame:
    """Read the alerts raised so far."""
    return home.appended(spark, ALERTS_SCHEMA).drop("batch")


@job
def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each fare above four times the mean of its pickup zone's previous twenty fares."""
    workspace = StreamWorkspace.in_scratch(spark, "fare-alerts")
    append_fare_alerts(
        stream_messages(spark, data_dir, in_order=True), workspace
    ).awaitTermination()
    return read_alerts(spark, workspace)


def _detect_alerts(fares_df: DataFrame, rule: AlertRule) -> DataFrame:
    fare_cents = F.col("fare_cents").cast("double")
    rolling_df = with_trailing_sum(
        fares_df, fare_cents, rule.history, order="msg_offset", keys=[PICKUP_ID]
    )
    eligible_df = rolling_df.filter(
        F.col("is_new") & (F.col("trailing_rows") >= rule.min_history)
    )
    return (
        eligible_df.withColumn(
            "recent_mean_cents", F.try_divide("trailing_sum", "trailing_rows")
        )
        .filter(fare_cents > rule.factor * F.col("recent_mean_cents"))
        .select(*ALERTS_SCHEMA.names)
    )


def _get_latest_fares(fares_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` fares per zone with new messages. Tasks keep only their local top N."""
    recency_rank = F.row_number().over(
        Window.partitionBy(PICKUP_ID).orderBy(F.desc("msg_offset"))
    )
    sorted_fares = F.sort_array(F.collect_list(F.struct("msg_offset", "fare_cents")))
    return (
        fares_df.withColumn("age", recency_rank)
        .filter(F.col("age") <= limit)
        .groupBy(PICKUP_ID)
        .agg(
            sorted_fares["fare_cents"].alias("fares"), F.max("is_new").alias("changed")
        )
        .filter("changed")
        .drop("changed")
    )
