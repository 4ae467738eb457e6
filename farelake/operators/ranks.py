"""Exact order statistics per group, without shuffling a whole group to one task.

Spark's exact `percentile` keeps every distinct value of a group in one buffer. Here a coarse
histogram first locates the bucket containing each target rank, and only those buckets are sorted.
The values are integers, so the number of distinct values in a bucket is bounded by its width.

The input is read twice, so pass a DataFrame that is materialized or cheap to compute.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a group size to the target rank (1-based, ascending).
RankFunction = Callable[[Column], Column]


def nearest_rank(quantile: Fraction) -> RankFunction:
    """Return a rank function computing `ceil(size * quantile)` in exact integer arithmetic."""
    numerator = quantile.numerator
    denominator = quantile.denominator
    return lambda size: F.call_function(
        "div", size * numerator + (denominator - 1), F.lit(denominator)
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    ranks: Mapping[str, RankFunction],
    bucket_width: int,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with its keys, `group_size` and the value at each named rank.

    Neither the keys nor the integer `value` may be null. `sums` maps output column names to
    additional expressions to sum per group in the same pass.
    """
    sums = sums or {}
    bucketed = df.withColumns({"_value": value, "_band": F.floor(value / bucket_width)})
    target_ranks = {name: rank(F.col("group_size")) for name, rank in ranks.items()}

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "_band").agg(
        F.count("*").alias("_rows"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
    )
    cumulative = histogram.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_band"))
            - F.col("_rows"),
            "group_size": F.sum("_rows").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )
    contains_rank = [
        (rank - F.col("_before")).between(1, F.col("_rows"))
        for rank in target_ranks.values()
    ]
    target_buckets = cumulative.filter(reduce(operator.or_, contains_rank))

    value_counts = bucketed.groupBy(*keys, "_band", "_value").agg(
        F.count("*").alias("_copies")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    ranked = value_counts.join(target_buckets, [*keys, "_band"]).withColumn(
        "_last_rank", F.col("_before") + F.sum("_copies").over(bucket_window)
    )
    return ranked.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in ("group_size", *sums)),
        *(
            F.min(F.when(F.col("_last_rank") >= rank, F.col("_value"))).alias(name)
            for name, rank in target_ranks.items()
        ),
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    bucket_width: int,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact percentiles per group with linear interpolation. See `values_at_ranks`."""
    ranks: dict[str, RankFunction] = {}
    percentiles = {}
    for name, quantile in quantiles.items():
        lower_col = f"_below_{name}"
        upper_col = f"_above_{name}"
        ranks[lower_col] = (
            lambda size, quantile=quantile: F.floor((size - 1) * quantile) + 1
        )
        ranks[upper_col] = (
            lambda size, quantile=quantile: F.ceil((size - 1) * quantile) + 1
        )
        fraction = (F.col("group_size") - 1) * quantile % 1
        percentiles[name] = (
            F.col(lower_col) + (F.col(upper_col) - F.col(lower_col)) * fraction
        )
    bounds = values_at_ranks(df, keys, value, ranks, bucket_width, sums)
    return bounds.withColumns(percentiles).drop(*ranks)
