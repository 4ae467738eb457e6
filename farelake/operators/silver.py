"""Transform raw trips into the silver layer. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import trips as trip
from farelake.functions.numbers import nan_to_null
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.text_times import coerce_text_times
from farelake.operators.zones import with_zones
from farelake.schemas import (
    DURATION_MINUTES,
    REQUIRED_TRIP_COLUMNS,
    SPEED,
    conform_to_schema,
)


def with_features(trips: DataFrame) -> DataFrame:
    """Add duration, speed, tip percentage and time of day."""
    return trips.withColumns(
        {
            DURATION_MINUTES: trip.duration_minutes(),
            SPEED: trip.speed_mph(),
            "tip_percentage": trip.tip_percentage(),
            "time_of_day": trip.time_of_day(),
        }
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: nan_to_null(F.col(f"`{name}`")) for name in float_cols}
    )


def to_silver(
    trips: DataFrame, lookup: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid trips with all input columns, enriched with zone names and features.

    String timestamps are parsed, and invalid ones fail the job. Cleaning does not depend on zones,
    so it runs first and is pushed down to the scan. With a small lookup, trips are never shuffled.
    """
    conformed = conform_to_schema(
        coerce_text_times(trips), REQUIRED_TRIP_COLUMNS, "the trip input"
    )
    return with_features(
        with_zones(replace_nan_with_null(conformed.filter(rules.passed())), lookup)
    )
