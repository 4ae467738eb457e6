"""Running aggregates that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here each key's rows are range-partitioned into
blocks along the sort order. Each block is aggregated independently, and a second window, over one
summary row per block, adds the contribution of the preceding blocks.

`order` names a numeric column that is unique within a key. Neither it nor the keys may be null.
The input is read several times, so pass a DataFrame that is materialized or cached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.sizing import MEGABYTE, estimate_size_bytes
from farelake.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 1000
_FULL_SCAN_MAX_BYTES = 4 * MEGABYTE


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    order: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value` per key, including the current row."""
    aggregated = _with_block_aggregates(
        df, F.sum, value, order, keys, through=Window.currentRow
    )
    total = F.coalesce(F.col("_earlier") + F.col("_within"), "_earlier", "_within")
    return aggregated.select(*df.columns, total.alias(output_col))


def with_previous_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    order: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum `value` over a key's strictly preceding rows, or null if there is none."""
    aggregated = _with_block_aggregates(df, F.max, value, order, keys, through=-1)
    return aggregated.select(
        *df.columns, F.greatest("_earlier", "_within").alias(output_col)
    )


def with_trailing_sum(
    df: DataFrame, value: Column, length: int, *, order: str, keys: Sequence[str]
) -> DataFrame:
    """Add `trailing_sum` and `trailing_rows` over the preceding `length` rows of each key.

    An interior row's window frame lies entirely within its block. The leading rows of a block are
    handled by a second window, which reads only the first and last `length` rows of each block.
    """

    def with_trailing_aggregates(source: DataFrame, *partition_cols: str) -> DataFrame:
        frame = (
            Window.partitionBy(*partition_cols).orderBy(order).rowsBetween(-length, -1)
        )
        return source.withColumns(
            {
                "trailing_sum": F.sum(value).over(frame),
                "trailing_rows": F.count("*").over(frame),
            }
        )

    block_window = Window.partitionBy(*keys, "_block")
    numbered = with_block_id(df, order).withColumns(
        {
            "_place": F.row_number().over(block_window.orderBy(order)),
            "_size": F.count("*").over(block_window),
        }
    )
    at_start = F.col("_place") <= length
    at_end = F.col("_place") > F.col("_size") - length
    interior = with_trailing_aggregates(numbered, *keys, "_block").filter(~at_start)
    leading = with_trailing_aggregates(
        numbered.filter(at_start | at_end), *keys
    ).filter(at_start)
    return interior.unionByName(leading).drop("_block", "_place", "_size")


def with_block_id(df: DataFrame, order: str) -> DataFrame:
    """Add `_block` by bucketing `order` at approximate quantiles to balance the block sizes."""
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample = df.select(order)
    if estimate_size_bytes(df) > _FULL_SCAN_MAX_BYTES:
        # Sampling is safe because the boundaries affect only load balancing, not the results.
        sample = sample.sample(
            min(1.0, _SAMPLES_PER_BLOCK * num_blocks / (df.count() + 1)), seed=0
        )
    boundaries = sample.approxQuantile(
        order, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-float("inf"), *(sorted(set(boundaries)) or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_block").transform(
        df
    )
    return bucketed.withColumn("_block", F.col("_block").cast("int"))


def _with_block_aggregates(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    order: str,
    keys: Sequence[str],
    through: int,
) -> DataFrame:
    """Add `_within` (running aggregate in the block) and `_earlier` (aggregate of prior blocks)."""
    bucketed = with_block_id(df, order)
    frame_start = Window.unboundedPreceding
    prefix_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(frame_start, -1)
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_whole"))
        .select(
            *keys,
            "_block",
            agg_func(F.col("_whole")).over(prefix_window).alias("_earlier"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(frame_start, through)
    )
    aggregated = bucketed.withColumn("_within", agg_func(value).over(block_window))
    # Every block has a match, but only a left join is optimized away when its columns are unused.
    return aggregated.join(prefix_aggregates, [*keys, "_block"], "left")
