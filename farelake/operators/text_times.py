"""Parse pickup and dropoff timestamps from feeds that send them as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import clock
from farelake.schemas import DROPOFF_AT, PICKUP_AT

# Sentinel values that feeds use for a missing timestamp.
MISSING_TIME_TEXT = ("", "NaT")


def coerce_text_times(trips: DataFrame, strict: bool = True) -> DataFrame:
    """Convert string pickup and dropoff columns to wall-clock timestamps.

    Missing values become null. Invalid values fail the job if `strict`, and become null otherwise.
    """
    dtypes = dict(trips.dtypes)
    string_cols = [
        name for name in (PICKUP_AT, DROPOFF_AT) if dtypes.get(name) == "string"
    ]
    parse = _parse_or_raise if strict else _parsed
    return (
        trips.withColumns({name: parse(name) for name in string_cols})
        if string_cols
        else trips
    )


def text_time_status() -> Column:
    """Return `invalid` if either time is malformed, else `missing` if one is absent, else `ok`."""
    return (
        F.when(_is_invalid(PICKUP_AT) | _is_invalid(DROPOFF_AT), "invalid")
        .when(_is_missing(PICKUP_AT) | _is_missing(DROPOFF_AT), "missing")
        .otherwise("ok")
    )


def _parsed(name: str) -> Column:
    return clock.parse_meter_time(F.trim(name))


def _parse_or_raise(name: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"{name} is not a valid time: "), F.col(name)))
    return F.coalesce(_parsed(name), F.when(~_is_missing(name), error))


def _is_missing(name: str) -> Column:
    return F.col(name).isNull() | F.trim(name).isin(*MISSING_TIME_TEXT)


def _is_invalid(name: str) -> Column:
    return ~_is_missing(name) & _parsed(name).isNull()
