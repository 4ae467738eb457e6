"""Tests for timestamp and numeric column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, numbers
from farelake.schemas import DROPOFF_AT, PICKUP_AT
from farelake.session import overridden
from tests.comparison import assert_same_rows, collect_rows
from tests.records import NAN, at, make_df, trip


def assert_parses(spark, parse, cases: dict) -> None:
    input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
    assert_same_rows(input_df.select("text", parse(F.col("text"))), cases.items())


@pytest.mark.parametrize("time_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time_zone):
    pickups = [
        at("2023-03-12 02:30:00.5"),
        at("2022-11-06 01:30"),
        at("1969-12-31 23:59:59.999999"),
    ]
    trips_df = make_df(
        spark, "trips", [trip(pickup=pickup, seconds=2400.25) for pickup in pickups]
    )
    with overridden(spark, {"spark.sql.session.timeZone": time_zone}):
        actual = collect_rows(
            trips_df.select(
                clock.to_micros(PICKUP_AT),
                clock.from_micros(clock.to_micros(PICKUP_AT)),
                clock.micros_between(PICKUP_AT, DROPOFF_AT),
                clock.hour_start(PICKUP_AT),
                clock.month_start(PICKUP_AT),
                clock.format_iso_timestamp(F.col(PICKUP_AT)),
            )
        )
    assert actual == [
        (
            (pickup - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1),
            pickup,
            2_400_250_000,
            pickup.replace(minute=0, second=0, microsecond=0),
            pickup.date().replace(day=1),
            pickup.isoformat(),
        )
        for pickup in pickups
    ]


def test_parse_meter_time_requires_valid_date_and_full_time(spark):
    valid = [
        "2023-03-12 02:30:00",
        "2024-02-29T23:59:59.999999",
        "2023-01-05 12:46:37.5",
    ]
    invalid = [
        *(
            "2023-02-29 10:00:00",
            "2023-01-05 24:00:00",
            "2023-01-05 23:59:60",
            "2023-01-05",
        ),
        *(
            "2023-01-05 12:46",
            "2023-1-5 12:46:37",
            "2023-01-05 12:46:37.1234567",
            "now",
        ),
        *("2023-01-05 12:46:37.", "2023-01-05 12:46:37Z", "2023-01-05 12:46:37\n"),
        "0000-01-01 00:00:00",
    ]
    cases = {text: at(text) for text in valid} | dict.fromkeys(invalid)
    assert_parses(spark, clock.parse_meter_time, cases)


def test_parse_iso_time_preserves_local_time(spark):
    cases = {
        "2023-03-12T02:30:00": at("2023-03-12 02:30"),
        "2023-03-12T02:30:00+05:00": at("2023-03-12 02:30"),
        "2023-03-12T02:30": at("2023-03-12 02:30"),
        "2023-03-12": at("2023-03-12 00:00"),
        "2023-03-12T02:30Z": at("2023-03-12 02:30"),
        "2023-03-12T02:30:07-0100": at("2023-03-12 02:30:07"),
        "20230312T023007": at("2023-03-12 02:30:07"),
        "2023-03-12T02:30:07,5": at("2023-03-12 02:30:07.5"),
        "2023-03-12T02:30:07.99999999999999+01": at("2023-03-12 02:30:07.999999"),
        "2023-071T02.5": at("2023-03-12 02:30"),
        "2020-W53-7T08": at("2021-01-03 08:00"),
        "2023-03-12T24:00:00": at("2023-03-13 00:00"),
    }
    invalid = [
        "2023",
        "NaT",
        "2023-02-30T10:00:00",
        "2023-366",
        "2023-W53-1",
        "2023-0312",
    ]
    invalid += [
        "2023-03-12T24:00:01",
        "2023-03-12T10:60",
        "2023-03-12T",
        "2023-13-01",
        "2023-000",
    ]
    assert_parses(spark, clock.parse_iso_time, cases | dict.fromkeys(invalid))


def test_number_parsers_reject_java_literals(spark):
    invalid = dict.fromkeys(["", "1f", "2d", "0x1p3", "$5", "1,5", "Infinity", "."])
    plain = {"12": 12.0, "-0.5": -0.5, "+.5": 0.5, "3.": 3.0}
    loose = {" 7.25\t": 7.25, "1e1": 10.0, "NaN": NAN, " nan ": NAN}
    assert_parses(
        spark, numbers.parse_plain_number, invalid | plain | dict.fromkeys(loose)
    )
    assert_parses(spark, numbers.parse_loose_number, invalid | plain | loose)


def test_plain_text_round_trips_without_scientific_notation(spark):
    cases = {
        10.5: "10.5",
        100.0: "100",
        12_345_678.9: "12345678.9",
        0.0: "0",
        1e-7: "0.0000001",
    }
    assert_parses(spark, numbers.plain_text, cases)
    round_trip = {value: value for value in cases}
    assert_parses(
        spark,
        lambda value: numbers.parse_plain_number(numbers.plain_text(value)),
        round_trip,
    )


def test_float_text_matches_python_repr(spark):
    values = [
        1.0,
        100.0,
        -1.5,
        1e7,
        12345678.25,
        1e-4,
        1.5e-5,
        1e16,
        -2.5e100,
        NAN,
        -float("inf"),
    ]
    assert_parses(spark, numbers.float_text, {value: repr(value) for value in values})
