"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

Taxi meters record local time without a time zone. `date_trunc`, `date_format` and `timestamp_diff`
convert such values through the session time zone, which shifts timestamps that fall in a DST gap.
These expressions return the same result in every session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.reuse import bind_once

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_METER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4})(?<dash>-?)(?:(\d\d)\k<dash>(\d\d)|(\d{3})|W(\d\d)\k<dash>([1-7]))"
    r"(?:[ T](\d\d)(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d{1,12})\d*+)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)
_ISO_FIELDS_SCHEMA = """
    year int, month int, day int, ordinal int, week int, weekday int,
    hour long, minute long, second long, fraction decimal(13, 12)
"""
_WHOLE_SECONDS_LENGTH = len("2000-01-01T00:00:00")
_MICROSECONDS_LENGTH = len("2000-01-01T00:00:00.000000")


def timestamp_literal(value: dt.date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    # Given any format, `to_timestamp` reinterprets TIMESTAMP_NTZ as UTC instead of converting it.
    return F.unix_micros(F.to_timestamp(timestamp, "yyyy-MM-dd"))


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to TIMESTAMP_NTZ, the inverse of `to_micros`."""
    return F.timestamp_add(
        "MICROSECOND", micros, timestamp_literal(dt.date(1970, 1, 1))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return to_micros(end) - to_micros(start)


def micros_to_minutes(micros: Column) -> Column:
    """Convert a duration in microseconds to fractional minutes."""
    return micros / SECOND / 60


def floor_to_bucket(micros: Column, width: int) -> Column:
    """Round epoch microseconds down to the start of a bucket of `width` microseconds."""
    return micros - F.pmod(micros, F.lit(width))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_micros(floor_to_bucket(to_micros(timestamp), HOUR))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "month")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= calendar.SATURDAY


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DDTHH:MM:SS`, appending six fractional digits unless all are zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = F.length(text) > _WHOLE_SECONDS_LENGTH
    return F.when(has_fraction, F.rpad(text, _MICROSECONDS_LENGTH, "0")).otherwise(text)


def parse_meter_time(text: Column) -> Column:
    """Parse a full date and time with up to six fractional digits; return null for other input."""
    return F.when(text.rlike(_METER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 string as TIMESTAMP_NTZ, returning null for invalid input.

    Supports calendar, ordinal and week dates in basic and extended format. The time may end at
    any unit and have a fraction after a point or comma. A UTC offset is accepted but ignored.
    """
    fields_csv = F.regexp_replace(
        text, _ISO_TIME_PATTERN, "$1,$3,$4,$5,$6,$7,$8,$9,$10,0.$11"
    )
    iso_timestamp = bind_once(
        F.from_csv(fields_csv, _ISO_FIELDS_SCHEMA), _from_iso_fields
    )
    return F.coalesce(
        parse_meter_time(text), F.when(text.rlike(_ISO_TIME_PATTERN), iso_timestamp)
    )


def _from_iso_fields(iso: Column) -> Column:
    jan_4 = F.make_date(
        iso.year, F.lit(1), F.lit(4)
    )  # January 4 is always in ISO week 1
    ordinal_date = F.date_add(jan_4, iso.ordinal - 4)
    week_date = F.date_add(
        jan_4, 7 * (iso.week - 1) + iso.weekday - 1 - F.weekday(jan_4)
    )
    date = (
        F.when(iso.day.isNotNull(), _try_make_date(iso.year, iso.month, iso.day))
        .when(F.year(ordinal_date) == iso.year, ordinal_date)
        .when(F.weekofyear(week_date) == iso.week, week_date)
    )
    units = ((iso.second, SECOND), (iso.minute, MINUTE), (iso.hour, HOUR))
    smallest_unit = F.coalesce(
        *(F.when(count.isNotNull(), unit) for count, unit in units), F.lit(0)
    )
    base_micros = sum(F.coalesce(count, F.lit(0)) * unit for count, unit in units)
    micros_of_day = base_micros + F.floor(iso.fraction * smallest_unit).cast("long")
    return F.when(
        micros_of_day <= DAY, from_micros(F.unix_date(date) * DAY + micros_of_day)
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")
