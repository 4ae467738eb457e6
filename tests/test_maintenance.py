"""Tests for table maintenance: backfills, incremental aggregation and revision merges."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from farelake.operators.silver import to_silver
from farelake.plans.backfill import MonthlySilver
from farelake.plans.incremental import HourlyHistory
from farelake.plans.revisions import RevisableSilver
from farelake.plans.serving_view import batch_speed_serving_view
from farelake.sources.storage import Storage
from tests.comparison import assert_same_rows, collect_rows
from tests.records import (
    at,
    make_df,
    make_lookup_df,
    message,
    revision,
    trip,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (dt.date(2023, month, 1) for month in (1, 2, 3))
ON_TIME_TRIP = trip(1, pickup="2023-01-30 10:00", delivered="2023-01-31")
LATE_TRIP = trip(2, pickup="2023-01-31 10:00", delivered="2023-02-01", fare=20)
NEXT_MONTH_TRIP = trip(
    3, pickup="2023-02-27 11:00", delivered="2023-02-28", fare=40, vendor=None
)


def make_silver_df(spark, *trips: dict):
    return to_silver(make_df(spark, "trips", trips), make_lookup_df(spark))


def test_resumed_backfill_loads_only_missing_months(spark, tmp_path):
    silver_df = make_silver_df(spark, ON_TIME_TRIP, LATE_TRIP, NEXT_MONTH_TRIP)
    MonthlySilver(silver_df, str(tmp_path)).load(JANUARY)
    resumed = MonthlySilver(silver_df, str(tmp_path))
    assert resumed.catch_up([FEBRUARY, JANUARY]) == [FEBRUARY]
    assert_same_rows(
        resumed.read().select("trip_id", "pickup_month", "delivery_month"),
        [(1, JANUARY, JANUARY), (2, JANUARY, FEBRUARY), (3, FEBRUARY, FEBRUARY)],
    )


def test_reload_overwrites_exactly_its_delivery_month_partitions(spark, tmp_path):
    initial_load = MonthlySilver(
        make_silver_df(spark, ON_TIME_TRIP, LATE_TRIP, NEXT_MONTH_TRIP), str(tmp_path)
    )
    initial_load.catch_up([JANUARY, FEBRUARY])
    january_files = set(tmp_path.glob(f"*/delivery_month={JANUARY}/*"))
    corrected = MonthlySilver(
        make_silver_df(spark, NEXT_MONTH_TRIP | {"fare_amount": 45}), str(tmp_path)
    )
    corrected.load(FEBRUARY)
    assert_same_rows(
        corrected.read().select("trip_id", "fare_amount"), [(1, 10), (3, 45)]
    )
    assert set(tmp_path.glob(f"*/delivery_month={JANUARY}/*")) == january_files


def test_hourly_history_updates_incrementally_by_month(spark, tmp_path):
    history = HourlyHistory(spark, str(tmp_path))
    history.add_month(make_silver_df(spark, ON_TIME_TRIP), JANUARY)
    history.add_month(make_silver_df(spark, LATE_TRIP), FEBRUARY)
    for month in (FEBRUARY, FEBRUARY, JANUARY):
        HourlyHistory(spark, str(tmp_path)).add_month(
            make_silver_df(spark, LATE_TRIP, NEXT_MONTH_TRIP), month
        )
    assert_same_rows(
        history.read(),
        [
            (JANUARY, 10, 1, 10, 10),
            (FEBRUARY, 10, 2, 15, 10),
            (FEBRUARY, 11, 0, 40, 10),
        ],
    )
    with pytest.raises(ValueError, match="comes before"):
        history.add_month(make_silver_df(spark), dt.date(2022, 12, 1))


@pytest.fixture
def table(spark, tmp_path) -> RevisableSilver:
    """Create a silver table of trips 1 to 4, with trip 1 duplicated and one file per trip ID."""
    silver_table = RevisableSilver(spark, str(tmp_path))
    silver_df = make_silver_df(spark, *(trip(trip_id) for trip_id in (1, 1, 2, 3, 4)))
    silver_table.replace(silver_df.repartitionByRange(4, "trip_id"))
    return silver_table


def merge(spark, table: RevisableSilver, *revisions: dict) -> int:
    return table.merge(
        make_df(spark, "trip_revisions", revisions), make_lookup_df(spark)
    )


def fares(table: RevisableSilver) -> list[tuple]:
    return collect_rows(table.read().select("trip_id", "revision_id", "fare_amount"))


def test_merge_upserts_and_deletes_with_out_of_order_revisions(spark, table):
    original_columns = table.read().columns
    original_files = set(table.read().inputFiles())
    newer_revisions = [
        revision(11, "12:00", trip(1, fare=11)),
        revision(12, "12:00", trip(1, fare=12)),
        revision(13, "12:00", trip(2), withdrawn=True),
        revision(14, "12:00", trip(3, fare=-1)),
        revision(15, "12:00", trip(9, fare=90)),
    ]
    expected = [(1, 12, 12), (4, None, 10), (9, 15, 90)]
    assert merge(spark, table, *newer_revisions) == 4
    assert_same_rows(fares(table), expected)
    assert table.read().columns == original_columns
    assert len(original_files & set(table.read().inputFiles())) == 1

    stale_revisions = [
        revision(20 + trip_id, "11:00", trip(trip_id, fare=5)) for trip_id in (1, 2, 3)
    ]
    assert merge(spark, table, *newer_revisions, *stale_revisions) == 0
    assert merge(spark, table, revision(30, "13:00", trip(2, fare=22))) == 1
    assert_same_rows(fares(table), [*expected, (2, 30, 22)])


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupt(*_: object) -> None:
        raise KeyboardInterrupt

    original_fares = fares(table)
    fare_revision = revision(11, "12:00", trip(1, fare=11))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "create_text", raise_interrupt)
        merge(spark, table, fare_revision)
    assert_same_rows(fares(table), original_fares)
    assert merge(spark, table, fare_revision) == 1


def test_serving_view_counts_trips_exactly_once_at_cutoff(spark, tmp_path, lake):
    pickups = {1: at("2023-01-31 23:59:59.999999"), 2: at("2023-02-01 00:00")}
    data_dir = write_tables(
        tmp_path,
        trips=[trip(fare=fare, pickup=pickup) for fare, pickup in pickups.items()],
        trip_events=[
            message(n, fare=10 * n, tpep_pickup_datetime=pickups[n]) for n in pickups
        ],
    )
    for cutoff, expected in {FEBRUARY: ("1", 1, 20, 21), MARCH: ("1", 3, 0, 3)}.items():
        assert_same_rows(
            batch_speed_serving_view(spark, data_dir, cutoff, lake), [expected]
        )
    assert Path(lake.aggregate("vendor_fares.parquet")).is_dir()
