"""Streaming consumer that maintains a running fare total per vendor in a serving table.

Each batch is parsed once and pre-aggregated by vendor before the shuffle. Totals are stored in the
serving table itself, so the stream can increment totals that existed before it started. Late and
duplicate messages are all counted.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType

from farelake.catalog import job
from farelake.functions import clock
from farelake.functions.numbers import parse_plain_number, plain_text
from farelake.operators.messages import (
    ACCEPTED,
    DECODE_ERRORS,
    COUNTER_PREFIX,
    counter_key,
    decode,
    repair_and_decode,
    encode,
)
from farelake.operators.sizing import repartition_if_small
from farelake.operators.stacking import stack
from farelake.plans.lake import Lake, read_silver
from farelake.plans.layers import lake_with_silver
from farelake.schemas import struct
from farelake.sources.dataset import read_table, stream_messages
from farelake.sources.key_value import KeyValueSink
from farelake.sources.scratch import store, store_with_metrics
from farelake.sources.storage import Storage, join, literal
from farelake.sources.topics import FolderTopic, Topic
from farelake.streaming.quarantine import Quarantine
from farelake.streaming.runner import StreamWorkspace

logger = logging.getLogger(__name__)

_KEY_COLUMN = "counter_key"
_STORE_SCHEMA = struct(
    counter_key=StringType(),
    counter_value=StringType(),
    total=DoubleType(),
    outcome=StringType(),
)


class FareCounters:
    """A counter store and the streaming query that adds accepted fares to it.

    Each counter has a string `counter_value`, its numeric equivalent `total`, and an `outcome`:
    `inserted` if the stream created it, `updated` if the stream incremented an existing counter,
    `refused` if a non-numeric value prevented the increment, and `untouched` otherwise.

    A new store with a `mirror` is seeded from the mirror's existing vendor counters. From then on
    it must be the only writer to those counters.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: StreamWorkspace,
        mirror: KeyValueSink | None = None,
    ) -> None:
        self.quarantine = Quarantine(spark, join(home.root, "quarantine"))
        self._spark = spark
        self._home = home
        self._table = home.served(spark)
        self._mirror = mirror

    def start_from(self, counters_df: DataFrame) -> None:
        """Seed the store with `counter_key` and `counter_value` rows, unless it already exists."""
        self._start(
            counters_df.withColumn("total", parse_plain_number(F.col("counter_value")))
        )

    def start_from_totals(self, totals_df: DataFrame) -> None:
        """Seed the store with `counter_key` and numeric `total` rows, unless it already exists."""
        self._start(totals_df.withColumn("counter_value", plain_text(F.col("total"))))

    def consume(self, messages_df: DataFrame) -> StreamingQuery:
        """Start consuming a message stream, resuming from the workspace's checkpoint."""
        if self._mirror:
            mirror_df = self._mirror.read(self._spark, COUNTER_PREFIX)
            self.start_from(mirror_df.toDF(_KEY_COLUMN, "counter_value"))
        self._table.create(_STORE_SCHEMA, [_KEY_COLUMN])
        malformed_payload = F.when(
            F.col("status").isin(*DECODE_ERRORS), F.col("payload")
        )
        decoded_df = decode(messages_df).withColumn("payload", malformed_payload)
        return self._home.on_each_batch(decoded_df, self._apply)

    def redrive(self) -> DataFrame:
        """Repair the quarantined messages and add their fares. The stream must be stopped.

        Returns the output of `repair_and_decode`; only messages that are still malformed stay
        quarantined. The fares are committed atomically with a label identifying that output, and
        the quarantine is reconciled with it afterwards, so an interrupted run is safe to retry.
        """
        self._release_repaired()
        batch_id = self._table.last_batch()
        label = f"{batch_id}_{uuid.uuid4().hex}"
        repaired_df = repair_and_decode(self.quarantine.read(batch_id))
        repaired_df = store(repaired_df, join(self._home.root, "repairs", label))
        self._table.amend(_increment_counters(self.read(), repaired_df), label)
        self._release_repaired()
        self._send(self.read().filter(F.col("outcome") != "untouched"))
        return repaired_df

    def changes(self) -> DataFrame:
        """Return the change log: the resulting state of each counter a `batch` changed or refused."""
        path = join(self._home.root, "changes")
        Storage(self._spark).make_folder(path)
        return self._spark.read.schema(f"{_STORE_SCHEMA.toDDL()}, batch long").parquet(
            literal(path)
        )

    def read(self) -> DataFrame:
        """Return all counters in the store."""
        return self._table.read()

    def totals(self) -> DataFrame:
        """Return all counters as `key` and `total_fare` columns."""
        return self.read().select(
            F.col(_KEY_COLUMN).alias("key"), F.col("total").alias("total_fare")
        )

    def _start(self, counters_df: DataFrame) -> None:
        initial_df = counters_df.withColumn("outcome", F.lit("untouched"))
        self._table.create_from(initial_df.select(*_STORE_SCHEMA.names), [_KEY_COLUMN])

    def _apply(self, decoded_df: DataFrame, batch_id: int) -> None:
        if self._table.is_final(batch_id):
            return
        decoded_df.persist()
        try:
            self.quarantine.add(decoded_df, batch_id)
            changes_df = _increment_counters(
                self._table.read_before(batch_id), decoded_df
            )
            stored_changes_df = self._report(changes_df, batch_id)
        finally:
            decoded_df.unpersist()
        self._send(self._table.upsert(stored_changes_df, batch_id))

    def _report(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes, which may be large, to storage and log their count and path."""
        path = join(self._home.root, "changes", f"batch={batch_id}")
        stored_changes_df, metrics = store_with_metrics(
            changes_df, path, refused=F.count_if(F.isnull("total"))
        )
        refused_count = metrics["refused"]
        logger.info(
            "batch %d: %d totals changed; see %s",
            batch_id,
            metrics["rows"] - refused_count,
            path,
        )
        if refused_count:
            logger.error(
                "batch %d: %d counters are not numbers; see %s",
                batch_id,
                refused_count,
                path,
            )
        return stored_changes_df

    def _send(self, counters_df: DataFrame) -> None:
        if self._mirror:
            self._mirror.write(
                counters_df.dropna(subset="total"), _KEY_COLUMN, "counter_value"
            )

    def _release_repaired(self) -> None:
        if label := self._table.last_amendment():
            repaired_df = self._spark.read.parquet(
                literal(join(self._home.root, "repairs", label))
            )
            self.quarantine.keep_only(
                repaired_df, through_batch=int(label.partition("_")[0])
            )


def publish_and_count_fares(
    spark: SparkSession, lake: Lake, topic: Topic, home: StreamWorkspace
) -> FareCounters:
    """Publish all of a lake's complete silver table and consume the topic to its end."""
    topic.publish(encode(read_silver(spark, lake)))
    counters = FareCounters(spark, home)
    counters.consume(topic.subscribe(spark)).awaitTermination()
    return counters


@job
def vendor_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's running fare total, quarantining malformed messages."""
    counters = FareCounters(spark, StreamWorkspace.in_scratch(spark, "fare-totals"))
    counters.consume(stream_messages(spark, data_dir)).awaitTermination()
    return counters.totals()


@job
def upsert_fare_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed fare totals into an existing store that also holds unrelated counters."""
    counters = FareCounters(spark, StreamWorkspace.in_scratch(spark, "fare-counters"))
    counters.start_from(read_table(spark, data_dir, "fare_counters"))
    counters.consume(stream_messages(spark, data_dir)).awaitTermination()
    return counters.read().select(_KEY_COLUMN, "outcome", "total")


@job
def redrive_quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the topic's fares, then redrive quarantined messages and report the outcome of each."""
    counters = FareCounters(spark, StreamWorkspace.in_scratch(spark, "fare-totals"))
    counters.consume(stream_messages(spark, data_dir)).awaitTermination()
    is_recovered = F.col("status") == ACCEPTED
    outcome = F.when(is_recovered, "recovered").when(
        F.col("status").isin(*DECODE_ERRORS), "broken"
    )
    return counters.redrive().select(
        "msg_offset",
        outcome.otherwise("skipped").alias("outcome"),
        *(F.when(is_recovered, F.col(name)).alias(name) for name in ("vendor", "fare")),
    )


@job
def vendor_totals_restart(
    spark: SparkSession, data_dir: str, stop_on: dt.date = dt.date(2023, 2, 15)
) -> DataFrame:
    """Simulate recovery and return the totals after a stop, a restart and a run with no new data."""
    events_df = read_table(spark, data_dir, "trip_events")
    offset = F.col("msg_offset")
    (stop_offset,) = (
        events_df.filter(F.col("sent_at") >= clock.timestamp_literal(stop_on))
        .agg(F.min(offset))
        .first()
    )
    is_before_stop = F.lit(True) if stop_offset is None else offset < stop_offset
    events_by_run = {
        1: events_df.filter(is_before_stop),
        2: events_df.filter(~is_before_stop),
        3: None,
    }

    topic = FolderTopic.in_scratch(spark)
    workspace = StreamWorkspace.in_scratch(spark, "fare-totals")
    snapshots = []
    for run_no, new_events_df in events_by_run.items():
        if new_events_df is not None:
            topic.add(repartition_if_small(new_events_df))
        counters = FareCounters(spark, workspace)
        counters.consume(topic.subscribe(spark)).awaitTermination()
        snapshots.append(counters.totals().select(F.lit(run_no).alias("run_no"), "*"))
    return stack(snapshots)


@job
def trips_to_vendor_totals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the pipeline end to end: raw trips to silver, silver to messages, messages to totals."""
    lake = lake_with_silver(spark, data_dir, lake)
    topic = FolderTopic.in_scratch(spark)
    return publish_and_count_fares(
        spark, lake, topic, StreamWorkspace.in_scratch(spark, "fare-totals")
    ).totals()


def _increment_counters(counters_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return the counter rows to upsert for vendors with accepted messages in the batch."""
    increments_df = (
        decoded_df.filter(F.col("status") == ACCEPTED)
        .groupBy("vendor")
        .agg(F.sum("fare").alias("fares"))
        .select(counter_key().alias(_KEY_COLUMN), "fares")
    )
    is_new = F.col("outcome").isNull()
    total = F.when(is_new, F.col("fares")).otherwise(F.col("total") + F.col("fares"))
    outcome = (
        F.when(is_new | (F.col("outcome") == "inserted"), "inserted")
        .when(total.isNull(), "refused")
        .otherwise("updated")
    )
    return increments_df.join(counters_df, _KEY_COLUMN, "left").select(
        _KEY_COLUMN,
        F.coalesce(plain_text(total), "counter_value").alias("counter_value"),
        total.alias("total"),
        outcome.alias("outcome"),
    )
