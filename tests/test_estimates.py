"""Approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.estimates.samples import sampled_hourly_estimate, stratified_trip_sample
from farelake.estimates.sketches import (
    approx_distinct_routes,
    approx_heavy_routes,
    approx_trip_quantiles,
    find_frequent_routes,
)
from farelake.schemas import ROUTE
from farelake.session import overridden
from farelake.streaming.views import stream_approx_distinct_trips
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import trip, write_tables


def assert_close_counts(estimates_df, expected: list[tuple]) -> None:
    actual = {
        key: (row_count, distinct)
        for key, row_count, distinct in collect_rows(estimates_df)
    }
    assert actual.keys() == {key for key, *_ in expected}
    for key, row_count, distinct in expected:
        assert actual[key] == (row_count, pytest.approx(distinct, rel=0.05, abs=2))


def assert_heavy_hitters(estimates_df, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    actual = {
        (pickup, dropoff): (count, row_count)
        for pickup, dropoff, count, row_count in collect_rows(estimates_df)
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= actual.keys()
    for route, estimate in actual.items():
        assert exact_counts[route] >= 0.001 * total
        assert estimate == (
            pytest.approx(exact_counts[route], abs=0.0005 * total),
            total,
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        """SELECT PULocationID, measure, list(value ORDER BY value)
        FROM clean_trips UNPIVOT (value FOR measure IN (fare_amount, minutes, speed))
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:] for row in collect_rows(approx_trip_quantiles(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for zone, measure, values in expected:
        count, *quantiles = actual[zone, measure]
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * count, probability * count - max_rank)
                <= 0.005 * count + 1
            )


def test_approx_distinct_routes_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT (PULocationID, DOLocationID))
        FROM (
            SELECT *, tpep_pickup_datetime::VARCHAR AS text,
                unnest([text[:10], text[:7], 'all']) AS period
            FROM routed_trips
        ) GROUP BY ALL
    """
    assert_close_counts(
        approx_distinct_routes(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    )


def test_streaming_approx_distinct_trips_are_within_tolerance(spark, sample_dir):
    exact_sql = """SELECT vendor, count(*), count(DISTINCT trip_id)
        FROM accepted_messages WHERE trip_id IS NOT NULL GROUP BY ALL"""
    estimates_df = stream_approx_distinct_trips(spark, sample_dir)
    assert_close_counts(estimates_df, fetch_sql_rows(sample_dir, exact_sql))


def test_approx_heavy_routes_finds_heavy_hitters(spark, data_dir):
    routes = fetch_sql_rows(
        data_dir, "SELECT PULocationID, DOLocationID FROM routed_trips"
    )
    assert_heavy_hitters(approx_heavy_routes(spark, data_dir), Counter(routes))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_pickup = F.floor(F.pow(100_000, F.rand(1)))
    trips_df = (
        spark.range(0, 300_000, 1, 5)
        .select(skewed_pickup, F.col("id") % 2)
        .toDF(*ROUTE)
    )
    exact_counts = {
        (pickup, dropoff): count
        for pickup, dropoff, count in collect_rows(trips_df.groupBy(*ROUTE).count())
    }
    assert len(exact_counts) > 50_000
    assert_heavy_hitters(find_frequent_routes(trips_df), exact_counts)


def test_sampled_hourly_estimates_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT hour(tpep_pickup_datetime), count(*), avg(fare_amount), stddev_pop(fare_amount)
        FROM clean_trips GROUP BY ALL"""
    estimates_by_hour = {
        row.hour_of_day: row
        for row in sampled_hourly_estimate(spark, data_dir).collect()
    }
    for hour, trip_count, mean, stddev in fetch_sql_rows(data_dir, exact_sql):
        row = estimates_by_hour.pop(hour)
        assert row.estimated_trips == 10 * row.sampled
        assert abs(row.estimated_trips - trip_count) <= 15 * math.sqrt(trip_count) + 30
        assert (row.average_fare is None) == (row.sampled == 0)
        assert (row.standard_error is None) == (row.sampled < 2)
        if row.sampled >= 30:
            assert abs(row.average_fare - mean) <= 6 * stddev / math.sqrt(row.sampled)
    assert not estimates_by_hour


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, files=4, trips=[trip()] * 5000)
    (estimate,) = collect_rows(sampled_hourly_estimate(spark, data_dir))
    assert 400 < estimate[1] < 600
    with overridden(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        assert_same_rows(sampled_hourly_estimate(spark, data_dir), [estimate])


def test_every_stratum_is_sampled_and_weighted(spark, data_dir):
    trips = fetch_sql_rows(
        data_dir, "SELECT PULocationID, trip_id, fare_amount FROM clean_trips"
    )
    sample = stratified_trip_sample(spark, data_dir).collect()
    assert Counter((row[0], row.trip_id, row.fare_amount) for row in sample) <= Counter(
        trips
    )
    assert_same_rows(
        [(row[0], row.draw_no, row.stratum_rows, row.weight) for row in sample],
        [
            (zone, index + 1, stratum_size, stratum_size / min(stratum_size, 20))
            for zone, stratum_size in Counter(zone for zone, *_ in trips).items()
            for index in range(min(stratum_size, 20))
        ],
    )
