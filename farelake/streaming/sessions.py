"""Sessionization of each vendor's messages; the gaps between sessions are feed outages.

Spark's session windows either drop late messages or emit every session in every batch, and they
shuffle a vendor's messages to one task. Instead the stream aggregates into time buckets as wide
as the session gap. Messages in a bucket always share a session, so buckets are merged into
sessions at read time, and a late message that bridges two sessions needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import job
from farelake.functions import clock
from farelake.operators.chains import with_session_start
from farelake.operators.messages import accepted
from farelake.sources.dataset import stream_messages
from farelake.streaming.runner import StreamWorkspace
from farelake.streaming.views import message_measures

SESSION_GAP = 30 * clock.MINUTE


def serve_activity(messages: DataFrame, home: StreamWorkspace) -> StreamingQuery:
    """Upsert the first and last send time, message count and fare total per vendor and bucket."""
    time_bucket = clock.floor_to_bucket(clock.to_micros("sent_at"), SESSION_GAP)
    buckets_df = (
        accepted(messages)
        .groupBy("vendor", time_bucket.alias("slot"))
        .agg(
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
            *message_measures(),
        )
    )
    return home.serve(buckets_df, ["vendor", "slot"])


def read_sessions(spark: SparkSession, home: StreamWorkspace) -> DataFrame:
    """Return all sessions so far, including each vendor's open session."""
    buckets_df = home.served(spark).read()
    sessionized_df = with_session_start(
        buckets_df, "first_sent", ["vendor"], "first", "last", SESSION_GAP
    )
    return sessionized_df.groupBy("vendor", "first_sent").agg(
        F.max("last").alias("last_sent"),
        F.sum("messages").alias("messages"),
        F.sum("total_fare").alias("total_fare"),
    )


@job
def stream_vendor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vendor's messages with a 30-minute inactivity gap."""
    workspace = StreamWorkspace.in_scratch(spark, "sessions")
    serve_activity(stream_messages(spark, data_dir), workspace).awaitTermination()
    return read_sessions(spark, workspace)
