"""Archive the raw topic by date, so that totals can be rebuilt after broker retention expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from farelake.catalog import job
from farelake.functions.clock import month_start
from farelake.operators.messages import accepted, counter_key, encode
from farelake.schemas import FARE, MESSAGES_SCHEMA, struct
from farelake.session import overridden
from farelake.sources.dataset import derive_silver, stream_table
from farelake.sources.scratch import scratch_folder
from farelake.sources.storage import Storage
from farelake.sources.topics import MESSAGE_COMPRESSION, FolderTopic
from farelake.sources.versioned import VersionedTable
from farelake.streaming.counters import FareCounters
from farelake.streaming.runner import StreamWorkspace

_ARCHIVE_SCHEMA = StructType([*MESSAGES_SCHEMA, *struct(sent_date=DateType())])

# Each task keeps one file open per month partition instead of sorting its rows, which would spill.
# A task only falls back to sorting its remaining rows once it reaches this many open writers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def archive_messages(messages: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Append each raw message to the archive exactly once, partitioned by `sent_date`."""
    dated_df = messages.withColumn("sent_date", F.to_date("sent_at"))
    return home.append(dated_df, partition_by=["sent_date"], **MESSAGE_COMPRESSION)


def read_archive(spark: SparkSession, home: StreamWorkspace) -> DataFrame:
    """Read the archived messages, including the `sent_date` partition column."""
    Storage(spark).make_folder(home.output)
    return home.appended(spark, _ARCHIVE_SCHEMA)


def archive_inventory(archive_df: DataFrame) -> DataFrame:
    """Summarize the archive by day. Payloads are compared by SHA-256 to avoid shuffling them."""
    return archive_df.groupBy("sent_date").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
        F.count_distinct(F.sha2("payload", 256)).alias("distinct_payloads"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def monthly_offsets(archive_df: DataFrame) -> DataFrame:
    """Aggregate the message counts, offsets and fares of archived trips by delivery month.

    Distinct offsets are counted exactly with 64-bit bitmaps, so adjacent offsets shuffle as one row.
    """
    trip = F.from_json(
        F.col("payload").cast("string"), f"delivery_date date, {FARE} double"
    )
    parsed_df = archive_df.select("msg_offset", trip.alias("trip"))
    month = month_start("trip.delivery_date").alias("delivery_month")
    bitmaps_df = parsed_df.groupBy(month, F.shiftright("msg_offset", 6)).agg(
        F.count("*").alias("messages"),
        F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))")).alias("seen"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(f"trip.{FARE}").alias("total_fare"),
    )
    return bitmaps_df.groupBy("delivery_month").agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum(F.bit_count("seen")), F.lit(0)).alias("distinct_offsets"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("total_fare").alias("total_fare"),
    )


def restore_counters(archive_df: DataFrame, counters: FareCounters) -> None:
    """Seed a new counter store with the totals of all archived messages, in one batch aggregation.

    To avoid double counting, the stream must then receive only messages that are not in the archive.
    """
    totals_df = accepted(archive_df).groupBy("vendor").agg(F.sum("fare").alias("total"))
    counters.start_from_totals(
        totals_df.select(counter_key().alias("counter_key"), "total")
    )


@job
def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic into date partitions and summarize each day."""
    workspace = StreamWorkspace.in_scratch(spark, "archive")
    archive_messages(
        stream_table(spark, data_dir, "trip_events"), workspace
    ).awaitTermination()
    return archive_inventory(read_archive(spark, workspace))


@job
def silver_feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and archive the silver table one month at a time, and report the offsets per month."""
    silver_table = VersionedTable(spark, scratch_folder(spark, "silver"))
    partition_columns = {"month": month_start("delivery_date")}
    with overridden(spark, _CONCURRENT_WRITER_SETTINGS):
        version = silver_table.commit(
            derive_silver(spark, data_dir, for_writing=True), folders=partition_columns
        )
    topic = FolderTopic.in_scratch(spark)
    workspace = StreamWorkspace.in_scratch(spark, "archive")
    for month_partition in version.parts:
        topic.publish(
            encode(silver_table.read_parts([month_partition], version.schema))
        )
        archive_messages(topic.subscribe(spark), workspace).awaitTermination()
    return monthly_offsets(read_archive(spark, workspace))


@job
def rebuild_totals_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vendor totals from the archive, simulating recovery from a lost counter store."""
    workspace = StreamWorkspace.in_scratch(spark, "archive")
    archive_messages(
        stream_table(spark, data_dir, "trip_events"), workspace
    ).awaitTermination()
    counters = FareCounters(spark, StreamWorkspace.in_scratch(spark, "fare-totals"))
    restore_counters(read_archive(spark, workspace), counters)
    return counters.totals()
