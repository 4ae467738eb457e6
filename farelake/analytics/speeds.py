"""Compute each route's typical speed by sigma clipping (iterative outlier removal).

A naive implementation scans the trips once per iteration. Clipping only trims the tails of a
route's speed distribution, so it can instead run on a histogram that stores each bin's count,
range, mean and variance. The result is exact as long as no clipping threshold falls inside a bin.
Such boundary bins are split in an extra pass over only their trips, and the affected routes are
clipped again. Histograms stay small regardless of trip count, and all routes converge in a few
passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructType

from farelake.catalog import job
from farelake.operators.salting import skew_join
from farelake.operators.stacking import stack
from farelake.schemas import ROUTE, SPEED, struct
from farelake.sources.dataset import read_routed_trips
from farelake.sources.scratch import materialize, materialize_with_metrics

# Initial bins are about 0.1% wide; each boundary bin is split into `_BINS_PER_SPLIT` sub-bins.
_HISTOGRAM_RESOLUTION = 1024
_BINS_PER_SPLIT = 64

# Prevents identical values from being clipped due to floating-point error in their mean.
_TOLERANCE = 1e-6

_BIN_COLUMNS = ("band", "low", "high", "rows", "mean", "variance")
_CLIP_RESULT_SCHEMA = struct(
    is_cut=BooleanType(),
    is_settled=BooleanType(),
    group_size=LongType(),
    kept=LongType(),
    kept_mean=DoubleType(),
    steps=IntegerType(),
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3
) -> DataFrame:
    """Clip each group until convergence and return `group_size`, `kept`, `kept_mean` and `steps`.

    Each iteration removes all values more than `sigmas` population standard deviations from the
    mean of the remaining values. Keys and values must be non-null.
    """
    bin_id = F.floor(F.asinh(value_col) * _HISTOGRAM_RESOLUTION).alias("band")
    values = materialize(
        df.select(*keys, bin_id, F.col(value_col).alias("value")), "clipped-values"
    )
    bins = _summarize_bins(values, keys, F.col("band").alias("part"))
    converged_dfs = []
    while True:
        clipped, metrics = materialize_with_metrics(
            _clip_groups(bins, keys, sigmas), "clipping", cuts=F.count_if("is_cut")
        )
        converged_dfs.append(clipped.filter("is_settled"))
        if not metrics["cuts"]:
            break
        boundary_bins = materialize(
            clipped.filter("is_cut").select(*keys, "band", "low", "high"), "cuts"
        )
        unsplit_bins = clipped.filter(~F.col("is_settled") & ~F.col("is_cut")).select(
            *keys, *_BIN_COLUMNS
        )
        bins = unsplit_bins.unionByName(
            _split_boundary_bins(values, boundary_bins, keys)
        )
    results = stack(converged_dfs)
    return results.select(*keys, "group_size", "kept", "kept_mean", "steps")


@job
def clipped_route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean speed after iteratively removing outliers."""
    clipped = sigma_clip(read_routed_trips(spark, data_dir), ROUTE, SPEED)
    return clipped.toDF(*ROUTE, "trip_count", "kept", "mean_speed_mph", "rounds")


def _summarize_bins(
    values: DataFrame, keys: Sequence[str], *bin_keys: Column
) -> DataFrame:
    bins = values.groupBy(*keys, *bin_keys).agg(
        F.min("band").alias("band"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    return bins.select(*keys, *_BIN_COLUMNS)


def _split_boundary_bins(
    values: DataFrame, boundary_bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Re-aggregate the values in each boundary bin into equal-width sub-bins."""
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    bin_ranges = boundary_bins.withColumnsRenamed({"low": "start", "high": "end"})
    joined = skew_join(values, bin_ranges, [*keys, "band"])
    in_range = joined.filter(value.between(start, end))
    return _summarize_bins(
        in_range,
        keys,
        start,
        F.floor((value - start) / (end - start) * _BINS_PER_SPLIT),
    )


def _clip_groups(bins: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Clip each group's histogram, returning one row if it converged and all its bins otherwise."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["cells"].value_parent_indices().to_numpy()
            flat_bins = batch["cells"].flatten()
            bin_stats = {
                name: flat_bins.field(name).to_numpy() for name in _BIN_COLUMNS
            }
            result = _clip_histograms(group_ids, bin_stats, sigmas)
            key_columns = {key: batch[key].take(group_ids) for key in keys}
            output_mask = ~result["is_settled"] | (np.diff(group_ids, prepend=-1) > 0)
            yield pa.record_batch({**key_columns, **bin_stats, **result}).filter(
                output_mask
            )

    histograms = bins.groupBy(*keys).agg(
        F.collect_list(F.struct(*_BIN_COLUMNS)).alias("cells")
    )
    return histograms.mapInArrow(
        clip_batches, StructType([*bins.schema, *_CLIP_RESULT_SCHEMA]).toNullable()
    )


def _clip_histograms(
    group_ids: np.ndarray, bin_stats: dict[str, np.ndarray], sigmas: float
) -> dict[str, np.ndarray]:
    """Clip a batch of histograms. `group_ids` maps each bin to its histogram, in ascending order.

    A boundary bin is kept or dropped based on its mean. This approximation is close enough to also
    locate the thresholds of later iterations, so all of them can be resolved in the same pass.
    """
    num_bins = len(group_ids)
    is_boundary = np.zeros(num_bins, bool)
    iterations = np.zeros(num_bins, np.int32)
    inlier_count = np.zeros(num_bins, np.int64)
    inlier_mean = np.zeros(num_bins)

    # Indices of the remaining bins in histograms that dropped a bin in the previous iteration.
    active = np.arange(num_bins)
    while len(active):
        active_groups = group_ids[active]
        low, high, counts, mean, variance = (
            bin_stats[name][active] for name in _BIN_COLUMNS[1:]
        )
        with np.errstate(invalid="ignore", over="ignore"):
            inlier_count[active_groups] = group_count = _group_total(
                active_groups, counts
            )
            inlier_mean[active_groups] = group_mean = (
                _group_total(active_groups, counts * mean) / group_count
            )
            sum_squares = _group_total(
                active_groups, counts * (variance + (mean - group_mean) ** 2)
            )
            max_deviation = sigmas * np.sqrt(sum_squares / group_count) + _TOLERANCE
            lower, upper = group_mean - max_deviation, group_mean + max_deviation
        is_boundary[active] |= ((low < lower) != (high < lower)) | (
            (low > upper) != (high > upper)
        )
        is_outlier = (mean < lower) | (mean > upper)
        iterations[np.unique(active_groups[is_outlier])] += 1
        active = active[~is_outlier & (_group_total(active_groups, is_outlier) > 0)]

    return {
        "is_cut": is_boundary,
        "is_settled": _group_total(group_ids, is_boundary) == 0,
        "group_size": _group_total(group_ids, bin_stats["rows"]).astype(np.int64),
        "kept": inlier_count[group_ids],
        "kept_mean": inlier_mean[group_ids],
        "steps": iterations[group_ids],
    }


def _group_total(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of `values` over its group."""
    return np.bincount(group_ids, values)[group_ids]
