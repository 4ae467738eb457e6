"""Tests for the operators that split skewed keys, compared with naive per-group implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.analytics.pooling import count_shareable_trips
from farelake.analytics.speeds import clipped_route_speeds, sigma_clip
from farelake.operators.ranks import exact_percentiles, nearest_rank, values_at_ranks
from farelake.operators.running import (
    with_previous_max,
    with_running_sum,
    with_trailing_sum,
)
from farelake.schemas import DISTANCE_MILES, PASSENGERS, PICKUP_AT, PICKUP_ID
from farelake.session import overridden
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import at, make_df, trip


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return data with one hot key (half the rows), some rare keys and uneven `position` gaps."""
    rng = random.Random(5)
    positions = [number**3 for number in rng.sample(range(-900, 900), 800)]
    keys = [0 if rng.random() < 0.5 else int(rng.paretovariate(0.8)) for _ in positions]
    values = [
        rng.choice((7, rng.randint(-50, 50), rng.randint(0, 10**6))) for _ in positions
    ]
    return spark.createDataFrame(
        pa.table({"key": keys, "position": positions, "value": values})
    )


def values_by_key(rows) -> dict:
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def ordered_window(start: int, end: int) -> Window:
    return Window.partitionBy("key").orderBy("position").rowsBetween(start, end)


def test_running_sum(skewed):
    actual_df = with_running_sum(
        skewed, "sum", F.col("value"), order="position", keys=["key"]
    )
    expected_col = F.sum("value").over(ordered_window(Window.unboundedPreceding, 0))
    assert_same_rows(actual_df, collect_rows(skewed.select("*", expected_col)))


def test_previous_max_skips_nulls(skewed):
    value = F.when(F.col("value") % 5 == 0, F.col("value"))
    actual_df = with_previous_max(skewed, "max", value, order="position", keys=["key"])
    expected_col = F.max(value).over(ordered_window(Window.unboundedPreceding, -1))
    assert_same_rows(actual_df, collect_rows(skewed.select("*", expected_col)))


@pytest.mark.parametrize("length", [1, 6, 50])
def test_trailing_sum(skewed, length):
    actual_df = with_trailing_sum(
        skewed, F.col("value"), length, order="position", keys=["key"]
    )
    expected_cols = [
        agg.over(ordered_window(-length, -1)) for agg in (F.sum("value"), F.count("*"))
    ]
    assert_same_rows(actual_df, collect_rows(skewed.select("*", *expected_cols)))


@pytest.mark.parametrize("band_width", [1, 16, 10**9])
def test_order_statistics_do_not_depend_on_the_band_width(skewed, band_width):
    groups = values_by_key(collect_rows(skewed.select("key", "value")))
    quantiles = [Fraction(1, 100), Fraction(1, 2), Fraction(1)]
    ranks = {f"r{index}": nearest_rank(q) for index, q in enumerate(quantiles)}
    assert_same_rows(
        values_at_ranks(
            skewed, ["key"], F.col("value"), ranks, band_width, {"s": F.col("value")}
        ),
        [
            (*key, len(v), sum(v), *(v[math.ceil(q * len(v)) - 1] for q in quantiles))
            for key, v in groups.items()
        ],
    )
    assert_same_rows(
        exact_percentiles(
            skewed, ["key"], F.col("value"), {"a": 0.5, "b": 0.95}, band_width
        ),
        [
            (*key, len(v), *np.quantile(v, [0.5, 0.95]).tolist())
            for key, v in groups.items()
        ],
    )


def reference_clipping(groups: dict) -> list[tuple]:
    results = []
    for key, values in groups.items():
        inliers, iterations = np.array(values), 0
        while (
            outliers := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~outliers]
            iterations = iterations + 1
        results.append(
            (*key, len(values), len(inliers), inliers.mean().item(), iterations)
        )
    return results


def test_sigma_clip_is_exact_when_thresholds_fall_inside_bins(spark):
    rng = np.random.default_rng(11)
    groups = [
        12 + 3 * rng.standard_t(2, 60_000),
        20 + 1e-3 * rng.standard_cauchy(5_000),
        np.round(rng.laplace(0, 4, 5_000), 1),
        np.full(40, 0.1),
        np.array([-480.0]),
    ]
    keys = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    df = spark.createDataFrame(pa.table({"key": keys, "speed": np.concatenate(groups)}))
    expected = reference_clipping({(key,): group for key, group in enumerate(groups)})
    assert_same_rows(sigma_clip(df, ["key"], "speed"), expected)


def test_clipped_route_speeds(spark, data_dir):
    speeds = fetch_sql_rows(
        data_dir, "SELECT PULocationID, DOLocationID, speed FROM routed_trips"
    )
    expected = reference_clipping(values_by_key(speeds))
    assert_same_rows(clipped_route_speeds(spark, data_dir), expected)


def test_shareable_trips_match_brute_force(spark):
    rng = random.Random(9)
    minutes = (
        "00:00",
        "04:59.999999",
        "05:00",
        "05:00.000001",
        "09:00",
        "10:00",
        "15:00",
        "21:00",
    )
    trips_by_origin = {
        origin: [
            trip(
                rng.randrange(3),
                route=(origin, 1),
                pickup=at(f"10:{rng.choice(minutes[: 1 + origin % 8])}"),
                passengers=rng.choice((1, 1.5, 3, 4.5, 5, 5, 6)),
                miles=rng.randint(1, 99),
            )
            for _ in range(rng.randint(1, 8))
        ]
        for origin in range(1500)
    }

    def can_share(left: dict, right: dict) -> bool:
        within_window = abs((left[PICKUP_AT] - right[PICKUP_AT]).total_seconds()) <= 300
        within_capacity = left[PASSENGERS] + right[PASSENGERS] <= 6
        return within_window and within_capacity and left["trip_id"] != right["trip_id"]

    expected = []
    for trips in trips_by_origin.values():
        miles = [
            left[DISTANCE_MILES]
            for left in trips
            if any(can_share(left, right) for right in trips)
        ]
        expected.append((trips[0][PICKUP_ID], 1, len(trips), len(miles), sum(miles)))
    all_trips = [record for trips in trips_by_origin.values() for record in trips]
    assert_same_rows(
        count_shareable_trips(make_df(spark, "trips", all_trips)), expected
    )


def test_hot_key_is_distributed_across_tasks_and_summed_exactly(spark):
    df = spark.range(1, 700_001).withColumn("key", F.signum("id"))
    is_mismatch = F.col("sum") != F.col("id") * (F.col("id") + 1) / 2
    # AQE would otherwise coalesce partitions this small into one task, regardless of the operator.
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, no_coalesce_conf):
        summed_df = with_running_sum(df, "sum", F.col("id"), order="id", keys=["key"])
        partition_stats = collect_rows(
            summed_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.count_if(is_mismatch)
            )
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 700_000 / 5
    assert sum(mismatch_count for *_, mismatch_count in partition_stats) == 0
