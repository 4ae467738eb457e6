"""Tests for the bronze, silver and gold layers, using boundary values for every cleaning rule."""

from __future__ import annotations

import csv
import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.operators.cleaning import CleaningRules
from farelake.operators.silver import to_silver
from farelake.plans.ingest import text_time_report
from farelake.plans.lake import (
    Lake,
    build_silver,
    publish_summary,
    read_silver,
    refresh,
)
from farelake.quality.rejections import quarantine_trips
from farelake.schemas import (
    DROPOFF_AT,
    DURATION_MINUTES,
    PICKUP_AT,
    SPEED,
    TRIPS_SCHEMA,
    SchemaError,
)
from tests.comparison import assert_same_rows
from tests.records import NAN, ZONES, add_file, make_df, make_lookup_df, trip, zone

VALID_TRIPS = [
    trip(1, pickup="05:00:00", tip=2),
    trip(
        2,
        vendor=2,
        pickup="11:59:59",
        seconds=1800,
        passengers=6,
        miles=10,
        fare=30,
        tip=3,
    ),
    trip(
        3,
        vendor=None,
        pickup="12:00:00",
        seconds=1200,
        miles=5,
        payment=2,
        fare=20,
        tip=0,
    ),
    trip(4, pickup="16:59:59", seconds=90, miles=0, route=(2, 1), payment=0, fare=5),
    trip(
        5,
        vendor=2,
        pickup="17:00:00",
        miles=-1,
        route=(99, 1),
        payment=3,
        fare=8,
        tip=NAN,
    ),
    trip(6, pickup="20:59:59", miles=3, route=(3, 1), payment=4, tip=-1),
    trip(
        7,
        vendor=0,
        pickup="21:00",
        seconds=86_397,
        passengers=1.5,
        route=(1, 4),
        payment=5,
        tip=15,
    ),
    trip(
        8,
        pickup="04:59:59",
        seconds=3600,
        miles=99.9,
        route=(2, 1),
        payment=6,
        fare=100,
        tip=0,
    ),
]
REJECTION_CASES = {
    9: ({"seconds": 0}, "duration,speed"),
    10: ({"seconds": -60}, "duration"),
    11: ({"seconds": 86_400}, "duration"),
    12: ({"fare": 0}, "fare"),
    13: ({"fare": -5}, "fare"),
    14: ({"fare": NAN}, "fare"),
    15: ({"passengers": 0}, "passengers"),
    16: ({"passengers": 6.5}, "passengers"),
    17: ({"passengers": NAN}, "passengers"),
    18: ({"seconds": 3600, "miles": 100}, "speed"),
    19: ({"miles": None}, "speed"),
    20: (
        {"pickup": None, "fare": None, "passengers": None},
        "duration,fare,passengers,speed",
    ),
}
TRIP_ROWS = VALID_TRIPS + [
    trip(trip_id, **overrides) for trip_id, (overrides, _) in REJECTION_CASES.items()
]

GOLD_FILES = {
    "gold_hourly_summary.csv": [
        "hour_of_day,total_trips,average_fare,average_duration_mins",
        *("4,1,100.0,60.0", "5,1,10.0,10.0", "11,1,30.0,30.0", "12,0,20.0,20.0"),
        *("16,1,5.0,1.5", "17,1,8.0,10.0", "20,1,10.0,10.0", "21,1,10.0,1439.95"),
    ],
    "gold_borough_summary.csv": [
        "pickup_borough,dropoff_borough,number_of_trips,average_fare",
        *("Alpha,Beta,2,20.0", "Beta,Alpha,2,52.5", "Unknown,Alpha,1,10.0"),
    ],
    "gold_payment_type_summary.csv": [
        "payment_type_name,total_trips,average_tip_percentage",
        *("Cash,0,0.0", "Credit card,2,15.0", "Dispute,1,-10.0"),
        *("No charge,1,", "Unknown,1,150.0", "Voided trip,1,0.0"),
    ],
}


@pytest.fixture
def zones_file(tmp_path) -> str:
    path = tmp_path / "lookup.csv"
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, ZONES[0])
        writer.writeheader()
        writer.writerows(ZONES)
    return str(path)


def read_gold_files(lake: Lake) -> dict[str, list[str]]:
    return {
        file.name: file.read_text().splitlines()
        for file in Path(lake.gold).glob("aggregates/[!.]*")
    }


def test_silver_keeps_valid_trips_and_adds_features(spark):
    silver_df = to_silver(make_df(spark, "trips", TRIP_ROWS), make_lookup_df(spark))
    assert_same_rows(
        silver_df.select(
            "trip_id",
            DURATION_MINUTES,
            SPEED,
            "tip_percentage",
            "time_of_day",
            "pickup_zone",
        ),
        [
            (1, 10, 12, 20, "Morning", 'A "one", north'),
            (2, 30, 20, 10, "Morning", 'A "one", north'),
            (3, 20, 15, 0, "Afternoon", 'A "one", north'),
            (4, 1.5, 0, 20, "Afternoon", "B1"),
            (5, 10, -6, None, "Evening", None),
            (6, 10, 18, -10, "Evening", None),
            (7, 1439.95, 120 / 1439.95, 150, "Night", 'A "one", north'),
            (8, 60, 99.9, 0, "Night", "B1"),
        ],
    )


def test_zone_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    zones = [zone(None, "Nowhere", "N"), zone(1, "A", "a"), zone(1, "B", "b")]
    trips_df = make_df(
        spark, "trips", [trip(1, route=(None, 7)), trip(2, route=(1, 1))]
    )
    silver_df = to_silver(trips_df, make_lookup_df(spark, zones))
    assert_same_rows(
        silver_df.select("trip_id", "pickup_borough", "dropoff_borough"),
        [
            (1, "Nowhere", None),
            (2, "A", "A"),
            (2, "A", "B"),
            (2, "B", "A"),
            (2, "B", "B"),
        ],
    )


def test_silver_preserves_extra_columns_and_widens_types(spark):
    trips_df = make_df(spark, "trips", VALID_TRIPS[:1]).withColumns(
        {"airport.fee": F.lit(NAN), "VendorID": F.lit(1), "passenger_count": F.lit(2)}
    )
    silver_df = to_silver(
        trips_df, make_lookup_df(spark).withColumn("area", F.lit(4.5))
    )
    assert silver_df.columns[len(TRIPS_SCHEMA) :] == [
        *("airport.fee", "pickup_borough", "pickup_zone", "service_zone_x", "area_x"),
        *("dropoff_borough", "dropoff_zone", "service_zone_y", "area_y"),
        *(DURATION_MINUTES, SPEED, "tip_percentage", "time_of_day"),
    ]
    assert silver_df.dtypes[: len(TRIPS_SCHEMA)] == make_df(spark, "trips", []).dtypes
    assert silver_df.first()["airport.fee"] is None


def test_cleaning_thresholds_are_configurable(spark):
    rules = CleaningRules(max_minutes=30, max_passengers=7, max_speed_mph=15)
    silver_df = to_silver(
        make_df(spark, "trips", TRIP_ROWS), make_lookup_df(spark), rules
    )
    assert_same_rows(silver_df.select("trip_id"), [(1,), (4,), (5,), (16,)])


def test_timestamp_strings_are_parsed_and_invalid_values_fail_the_load(spark):
    def make_trips_df(pickup: str):
        timestamps = {
            PICKUP_AT: F.lit(pickup),
            DROPOFF_AT: F.lit("2023-03-12T03:00:00"),
        }
        return make_df(spark, "trips", VALID_TRIPS[:1]).withColumns(timestamps)

    lookup_df = make_lookup_df(spark)
    assert (
        to_silver(make_trips_df(" 2023-03-12 02:30:00 "), lookup_df).first()[
            DURATION_MINUTES
        ]
        == 30
    )
    assert (
        text_time_report(make_trips_df("NaT"), strict=True).first().status == "missing"
    )
    assert text_time_report(make_trips_df("noon")).first().status == "invalid"
    with pytest.raises(PySparkException, match="not a valid time: noon"):
        text_time_report(make_trips_df("noon"), strict=True).collect()
    with pytest.raises(PySparkException, match="not a valid time: noon"):
        to_silver(make_trips_df("noon"), lookup_df).collect()


def test_rejected_trips_are_quarantined_with_all_columns_and_reasons(spark, tmp_path):
    result = quarantine_trips(
        make_df(spark, "trips", TRIP_ROWS), str(tmp_path / "rejected")
    )
    assert (result.kept, result.rejected) == (len(VALID_TRIPS), len(REJECTION_CASES))
    assert result.rows.columns == [*TRIPS_SCHEMA.names, "reasons"]
    expected = [(trip_id, reasons) for trip_id, (_, reasons) in REJECTION_CASES.items()]
    assert_same_rows(result.rows.select("trip_id", "reasons"), expected)


def test_missing_columns_raise_before_silver_is_overwritten(spark, lake):
    trips_df = make_df(spark, "trips", TRIP_ROWS)
    lookup_df = make_lookup_df(spark)
    assert build_silver(trips_df, lookup_df, lake) == len(VALID_TRIPS)
    with pytest.raises(SchemaError, match="trip_distance, tip_amount"):
        build_silver(trips_df.drop("trip_distance", "tip_amount"), lookup_df, lake)
    assert read_silver(spark, lake).count() == len(VALID_TRIPS)


def test_unknown_summary_is_rejected(spark, lake):
    with pytest.raises(ValueError, match="unknown summary 'daily_summary'"):
        publish_summary(spark, lake, "daily_summary")


def test_refresh_writes_sorted_gold_files_and_overwrites_on_rerun(
    spark, lake, tmp_path, zones_file, caplog
):
    for rows in (TRIP_ROWS, [trip(30, fare=999)]):
        initial_source_path = add_file(tmp_path / "earlier", "trips", rows)
    refresh(spark, lake, initial_source_path, zones_file)
    assert read_silver(spark, lake).count() == len(VALID_TRIPS) + 1

    with caplog.at_level(logging.INFO, "farelake"):
        refresh(
            spark, lake, add_file(tmp_path / "later", "trips", TRIP_ROWS), zones_file
        )
    assert f"silver has {len(VALID_TRIPS)} rows" in caplog.text
    assert read_gold_files(lake) == GOLD_FILES
    assert Path(lake.raw("zones.csv")).read_bytes() == Path(zones_file).read_bytes()


def test_refresh_preserves_source_partition_columns(spark, lake, tmp_path, zones_file):
    source_path = str(tmp_path / "by-day")
    make_df(spark, "trips", TRIP_ROWS).write.partitionBy("delivery_date").parquet(
        source_path
    )
    refresh(spark, lake, source_path, zones_file)
    assert dict(read_silver(spark, lake).dtypes)["delivery_date"] == "date"
    assert read_gold_files(lake) == GOLD_FILES


def test_landing_failure_blocks_downstream_layers(spark, lake, tmp_path, zones_file):
    with pytest.raises(FileNotFoundError, match="nothing to land"):
        refresh(spark, lake, str(tmp_path / "absent.parquet"), zones_file)
    assert not Path(lake.processed()).exists()
    with pytest.raises(FileNotFoundError, match="no complete silver table"):
        publish_summary(spark, lake, "hourly_summary")
    assert read_gold_files(lake) == {}
