"""Size-based heuristics for broadcasting and repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEGABYTE = 1024 * 1024
BROADCAST_LIMIT_BYTES = 16 * MEGABYTE
BROADCAST_LIMIT_ROWS = 1_000_000

# The on-disk size that justifies a separate task, and the per-core size from which a table is
# assumed to have enough row groups to keep every core busy.
_BYTES_PER_TASK = MEGABYTE // 3
_REPARTITION_THRESHOLD_BYTES = 2 * MEGABYTE


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a stored table, very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a table is known to be small enough to broadcast.

    On-disk data is compressed, so the row count is also checked above one megabyte.
    """
    size = estimate_size_bytes(rows)
    return size <= limit_bytes and (
        size <= MEGABYTE or rows.count() <= BROADCAST_LIMIT_ROWS
    )


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the input `is_small`; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if is_small(rows, limit_bytes) else rows


def repartition_if_small(rows: DataFrame, stored_bytes: int | None = None) -> DataFrame:
    """Repartition a table with few row groups across the cores before expensive per-row work.

    A large table already has enough splits and is not shuffled. Streams must pass `stored_bytes`.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(rows) if stored_bytes is None else stored_bytes
    if not 3 * _BYTES_PER_TASK <= size < cores * _REPARTITION_THRESHOLD_BYTES:
        return rows
    return rows.repartition(min(cores, size // _BYTES_PER_TASK))
