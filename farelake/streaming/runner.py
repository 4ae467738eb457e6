"""Helpers for starting streaming queries with a checkpoint location, output path and trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.session import is_local, overridden, get_shuffle_partitions
from farelake.sources.scratch import scratch_folder
from farelake.sources.serving import ServingTable
from farelake.sources.storage import Storage, join, literal

# For state with a row per trip or per message, which would not fit on the executors' heaps.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A mounted file system has atomic renames and its own checksums. Spark's default checkpoint
# file manager would spawn several shell commands for each checkpoint file there.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamWorkspace:
    """The directory for one stream's checkpoint and output. Reusing it resumes the stream.

    With a trigger `interval` such as "30 seconds" the stream runs until it is stopped. Without
    one it processes all available data and then terminates.
    """

    root: str
    interval: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> StreamWorkspace:
        """Create a workspace in the scratch directory."""
        return cls(scratch_folder(spark, label))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, where Spark stores the stream's offsets and state."""
        return join(self.root, "checkpoint")

    @property
    def output(self) -> str:
        """The path of the stream's output table."""
        return join(self.root, "table")

    def child(self, name: str) -> StreamWorkspace:
        """Return a nested workspace, for a job that runs several streams."""
        return replace(self, root=join(self.root, name))

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start a streaming query with this workspace's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_SETTINGS) if large_state else {}
        if Storage(spark).qualified(self.checkpoint).startswith("file:"):
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local(spark):
            # Every shuffle partition becomes a state store with files to commit in each batch.
            num_partitions = min(
                get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
            )
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        with overridden(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def append(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> StreamingQuery:
        """Append a stream to this workspace's Parquet table with exactly-once semantics.

        `options` are passed to the Parquet writer.
        """
        Storage(rows.sparkSession).make_folder(self.output)
        writer = rows.writeStream.format("parquet").options(**options, path=self.output)
        return self.start(rows.sparkSession, writer.partitionBy(*partition_by))

    def appended(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the rows that `append` has committed."""
        return spark.read.schema(schema).parquet(literal(self.output))

    def on_each_batch(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], object],
        large_state: bool = False,
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch's new or updated rows and its batch id."""
        writer = rows.writeStream.outputMode("update").foreachBatch(handler)
        return self.start(rows.sparkSession, writer, large_state)

    def serve(self, aggregated_df: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert each micro-batch's updated groups into this workspace's serving table."""
        table = self.served(aggregated_df.sparkSession)
        table.create(aggregated_df.schema, keys)
        return self.on_each_batch(aggregated_df, table.upsert)

    def served(self, spark: SparkSession) -> ServingTable:
        """Return this workspace's serving table."""
        return ServingTable(spark, self.output)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
