"""Numeric expressions for NaN handling, rounding, parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept Java literals such as "1f" and "0x1p3". Possessive quantifiers
# avoid quadratic backtracking when rejecting a long run of digits.
_DECIMAL_PATTERN = r"(\d++\.?+\d*+|\.\d++)"
_STRICT_NUMBER_PATTERN = rf"\A[+-]?{_DECIMAL_PATTERN}\z"
_LENIENT_NUMBER_PATTERN = rf"(?i)\A\s*([+-]?{_DECIMAL_PATTERN}(e[+-]?\d+)?|nan)\s*\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_infinite(value: Column | str) -> Column:
    """Check whether a value is positive or negative infinity."""
    return F.abs(value) == float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to `[low, high]`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_step(value: Column, step: float) -> Column:
    """Round to the nearest multiple of `step`."""
    return F.rint(value / step) * step


def to_cents(dollars: Column) -> Column:
    """Convert a positive dollar amount to integer cents, rounding half up."""
    return F.floor(dollars * 100 + 0.5)


def plain_text(value: Column) -> Column:
    """Format in fixed-point notation for `parse_plain_number`; a cast could give `1.0E7`."""
    fixed_point = value.try_cast("decimal(38, 18)").cast("string")
    return F.coalesce(
        F.regexp_replace(fixed_point, r"\.?0+\z", ""), value.cast("string")
    )


def float_text(value: Column) -> Column:
    """Format a double as Python does: `1.0`, `10000000.0`, `1e+16`, `1.5e-05`, `nan` or `-inf`."""
    value_str = value.cast("string")
    fixed_point = F.regexp_replace(
        value_str.try_cast("decimal(38, 22)").cast("string"), r"(?<=\d)0+\z", ""
    )
    mantissa = F.regexp_replace(value_str, r"(\.0)?E.*", "")
    exponent = F.substring_index(value_str, "E", -1).try_cast("int")
    return (
        F.when(
            F.isnan(value) | is_infinite(value),
            F.lower(F.regexp_replace(value_str, "inity", "")),
        )
        .when(
            (value == 0) | ((F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)), fixed_point
        )
        .otherwise(F.format_string("%se%+03d", mantissa, exponent))
    )


def parse_plain_number(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; otherwise return null."""
    return F.when(text.rlike(_STRICT_NUMBER_PATTERN), text.try_cast("double"))


def parse_loose_number(text: Column) -> Column:
    """Parse like `parse_plain_number`, but allow surrounding whitespace, an exponent and NaN."""
    return F.when(text.rlike(_LENIENT_NUMBER_PATTERN), text.try_cast("double"))
