"""A keyed table that a stream upserts into and that other applications read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farelake.sources.versioned import Version, VersionedTable

# Holds the table version that wrote each row, not the streaming batch ID.
_BATCH_ID_COLUMN = "_batch"
_BEFORE_FIRST_BATCH = -1


class ServingTable:
    """A merge-on-read table that serves the latest row for each key.

    Each batch writes only its changed rows as a new delta layer, and reads deduplicate by key.
    Layers are compacted into one once there are `max_layers` of them. Upserts are idempotent: a
    batch replayed after a crash is applied to the snapshot that preceded it.
    """

    def __init__(self, spark: SparkSession, root: str, max_layers: int = 16) -> None:
        self.root = root
        self._table = VersionedTable(spark, root)
        self._max_layers = max_layers

    def create(self, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty table if it does not exist."""
        if not self._table.exists():
            table_schema = StructType(
                [*schema, StructField(_BATCH_ID_COLUMN, LongType())]
            )
            self._table.create(
                table_schema, keys=list(keys), batch=_BEFORE_FIRST_BATCH, layers=0
            )

    def create_from(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Create the table from `df` if it does not exist. Keys must be unique."""
        if not self._table.exists():
            versioned_df = _with_batch_id(df, 0)
            self._table.commit(
                versioned_df, keys=list(keys), batch=_BEFORE_FIRST_BATCH, layers=1
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._resolved(self._table.version()).drop(_BATCH_ID_COLUMN)

    def read_before(self, batch_id: int) -> DataFrame:
        """Return the snapshot that precedes a batch, whether the batch is new or replayed."""
        return self._resolved(self._version_before(batch_id)).drop(_BATCH_ID_COLUMN)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert `changes_df`, which must have one row per key, and return the rows as stored."""
        base_version = self._folded(self._version_before(batch_id))
        return self._add_layer(
            changes_df, base_version, batch=batch_id, base=base_version.number
        )

    def amend(self, changes_df: DataFrame, label: str) -> DataFrame:
        """Upsert rows while the stream is stopped. The previous batch can no longer be replayed.

        `label` is committed with the rows, so that a job can tell whether its change took effect.
        """
        return self._add_layer(
            changes_df, self._folded(self._table.version()), amendment=label
        )

    def last_amendment(self) -> str | None:
        """Return the label of the latest amendment, if any."""
        return self._table.version().note.get("amendment")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch."""
        return self._table.version().note["batch"]

    def is_final(self, batch_id: int) -> bool:
        """Return whether the last batch is `batch_id` and a later commit rules out replaying it."""
        metadata = self._table.version().note
        return metadata["batch"] == batch_id and "base" not in metadata

    def unused_folders(self) -> list[str]:
        """List folders not needed by the current snapshot or by a replay of the last batch."""
        latest = self._table.version()
        oldest_needed = latest.note.get("base", latest.number)
        return self._table.unused_folders(
            keep_versions=1 + latest.number - oldest_needed
        )

    def _add_layer(
        self, changes_df: DataFrame, base_version: Version, **overrides: object
    ) -> DataFrame:
        metadata = (
            _inheritable_metadata(base_version)
            | {"layers": base_version.note["layers"] + 1}
            | overrides
        )
        versioned_df = _with_batch_id(changes_df, base_version.number + 1).select(
            *base_version.schema.names
        )
        version = self._table.commit(versioned_df, keep=base_version.parts, **metadata)
        return self._table.read_parts(version.parts[-1:], version.schema).drop(
            _BATCH_ID_COLUMN
        )

    def _version_before(self, batch_id: int) -> Version:
        latest = self._table.version()
        last_batch_id = latest.note["batch"]
        if batch_id == last_batch_id + 1:
            return latest
        if batch_id == last_batch_id and "base" in latest.note:
            return self._table.version(latest.note["base"])
        raise RuntimeError(
            f"{self.root} holds batch {last_batch_id} but was given batch {batch_id}; "
            "the table and the stream's checkpoint do not belong together"
        )

    def _resolved(self, version: Version) -> DataFrame:
        df = self._table.read(version)
        keys = version.note["keys"]
        if version.note["layers"] <= 1:
            return df
        latest_values = [
            F.max_by(name, _BATCH_ID_COLUMN).alias(name)
            for name in df.columns
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*latest_values).select(*df.columns)

    def _folded(self, version: Version) -> Version:
        """Compact layers at the limit. Old files stay until the next compaction, for slow readers."""
        if version.note["layers"] < self._max_layers:
            return version
        compacted = self._table.commit(
            self._resolved(version), **_inheritable_metadata(version) | {"layers": 1}
        )
        self._table.expire_before(version)
        return compacted


def _inheritable_metadata(version: Version) -> dict:
    """Return the metadata to carry forward. `base` only applies to replaying this version's batch."""
    return {key: value for key, value in version.note.items() if key != "base"}


def _with_batch_id(df: DataFrame, version_number: int) -> DataFrame:
    return df.withColumn(_BATCH_ID_COLUMN, F.lit(version_number).cast("long"))
