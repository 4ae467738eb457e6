"""Gap-based sessionization of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import clock


def with_session_start(
    buckets: DataFrame,
    output_col: str,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add each time bucket's session start time; a gap over `max_gap` starts a new session.

    Each row aggregates a key's events in one time bucket, from `start_col` to `end_col`. Buckets no
    wider than `max_gap` microseconds cannot contain such a gap, so sessionizing them is equivalent
    to sessionizing the events, and rows per key are bounded by the time range, not the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    gap = clock.micros_between(F.lag(end_col).over(window), start_col)
    session_start = F.when(gap <= max_gap, None).otherwise(F.col(start_col))
    return buckets.withColumn(output_col, session_start).withColumn(
        output_col, F.max(output_col).over(window)
    )
