"""A quarantine table that stores malformed messages with their raw payloads for repair and replay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampNTZType

from farelake.catalog import job
from farelake.operators.messages import broken, decode
from farelake.schemas import struct
from farelake.sources.dataset import stream_messages
from farelake.sources.scratch import store_with_metrics
from farelake.sources.storage import Storage, join, literal
from farelake.sources.versioned import VersionedTable
from farelake.streaming.runner import StreamWorkspace

logger = logging.getLogger(__name__)

_PARTITIONED_SCHEMA = struct(
    msg_offset=LongType(),
    sent_at=TimestampNTZType(),
    reason=StringType(),
    payload=BinaryType(),
).add("batch", LongType())


class Quarantine:
    """A dead-letter table partitioned by batch; a replayed batch overwrites its own partition.

    After a repair, a snapshot of the remaining messages supersedes the batches up to that point.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._remaining = VersionedTable(spark, join(path, "_remaining"))
        Storage(spark).make_folder(path)

    def add(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write the malformed messages in a decoded batch to that batch's partition."""
        _, metrics = store_with_metrics(
            broken(decoded_df), join(self.path, f"batch={batch_id}")
        )
        if metrics["rows"]:
            logger.warning(
                "batch %d: quarantined %d messages", batch_id, metrics["rows"]
            )

    def read(self, through_batch: int | None = None) -> DataFrame:
        """Return the quarantined messages, optionally only up to `through_batch` (inclusive)."""
        batches_df = self._spark.read.schema(_PARTITIONED_SCHEMA).parquet(
            literal(self.path)
        )
        if through_batch is not None:
            batches_df = batches_df.filter(F.col("batch") <= through_batch)
        if not self._remaining.exists():
            return batches_df.drop("batch")
        snapshot = self._remaining.version()
        newer_df = batches_df.filter(
            F.col("batch") > snapshot.note["through_batch"]
        ).drop("batch")
        return self._remaining.read(snapshot).unionByName(newer_df)

    def keep_only(self, decoded_df: DataFrame, through_batch: int) -> None:
        """Replace all batches up to `through_batch` with the malformed rows of `decoded_df`."""
        self._remaining.commit(broken(decoded_df), through_batch=through_batch)


@job
def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route malformed messages to a quarantine table, along with the rejection reason."""
    workspace = StreamWorkspace.in_scratch(spark, "quarantine")
    quarantine = Quarantine(spark, workspace.output)
    workspace.on_each_batch(
        decode(stream_messages(spark, data_dir)), quarantine.add
    ).awaitTermination()
    return quarantine.read()
