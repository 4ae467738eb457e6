"""Per-trip feature expressions. Null inputs produce null, and invalid values never raise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.functions.numbers import nan_to_null
from farelake.functions.reuse import built_once
from farelake.schemas import (
    DROPOFF_AT,
    DROPOFF_ID,
    FARE,
    DISTANCE_MILES,
    PAYMENT,
    PICKUP_AT,
    PICKUP_ID,
    TIP,
)

# Maps meter payment codes to the labels used in reports.
PAYMENT_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1

# Pickup hour range for each day period. All other hours map to night.
DAY_PERIODS = {
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
}
NIGHT = "Night"


@built_once
def duration_micros() -> Column:
    """Return the signed duration from pickup to dropoff in microseconds."""
    return clock.micros_between(PICKUP_AT, DROPOFF_AT)


@built_once
def duration_minutes() -> Column:
    """Return the signed duration from pickup to dropoff in fractional minutes."""
    return clock.micros_to_minutes(duration_micros())


@built_once
def speed_mph() -> Column:
    """Return the average speed in miles per hour, or null for a zero-duration trip."""
    return nan_to_null(F.try_divide(DISTANCE_MILES, duration_minutes() / 60))


@built_once
def tip_percentage() -> Column:
    """Return the tip as an uncapped percentage of the fare, or null for a zero fare."""
    return nan_to_null(F.try_divide(TIP, FARE) * 100)


def rounded_tip_percentage() -> Column:
    """Round `tip_percentage` to six decimals so floating-point error cannot put 15% below 15."""
    return F.round(tip_percentage(), 6)


def hour_to_day_period(
    hour: Column, periods: Mapping[str, range] = DAY_PERIODS
) -> Column:
    """Map an hour to its day period. A null hour maps to night."""
    cases = [
        F.when(hour.between(hours[0], hours[-1]), name)
        for name, hours in periods.items()
    ]
    return F.coalesce(*cases, F.lit(NIGHT))


def time_of_day(periods: Mapping[str, range] = DAY_PERIODS) -> Column:
    """Return the day period of the pickup time."""
    return hour_to_day_period(F.hour(PICKUP_AT), periods)


def payment_name(labels: Mapping[int, str] = PAYMENT_NAMES) -> Column:
    """Look up the label for the payment code, returning null for unmapped codes."""
    codes = F.lit(list(labels)).cast("array<bigint>")
    return F.try_element_at(
        F.map_from_arrays(codes, F.lit(list(labels.values()))), F.col(PAYMENT)
    )


def has_route() -> Column:
    """Check that the pickup and dropoff location IDs are both non-null."""
    return F.col(PICKUP_ID).isNotNull() & F.col(DROPOFF_ID).isNotNull()
