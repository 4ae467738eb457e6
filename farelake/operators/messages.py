"""Encode and decode trips as JSON messages. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import clock, json_values
from farelake.functions.numbers import (
    float_text,
    is_infinite,
    nan_to_null,
    parse_loose_number,
)
from farelake.functions.reuse import built_once, bind_once
from farelake.operators.silver import replace_nan_with_null
from farelake.schemas import FARE, VENDOR

# Key prefix for a vendor's running total in the serving store; the vendor id is appended.
COUNTER_PREFIX = "realtime_fare:vendor:"

ACCEPTED = "accepted"
DECODE_ERRORS = ("bad_encoding", "bad_json", "not_object", "bad_fare")


@dataclass(frozen=True)
class JsonDialect:
    """Extensions the decoder accepts in addition to standard JSON and a bare NaN.

    With `python_values`, bare infinities are allowed, and a vendor that is `true` or a number
    with a fraction or exponent is formatted as Python prints it. With `price_text`, a string fare
    may have a leading dollar sign, and a decimal comma before its last two digits.
    """

    python_values: bool = False
    price_text: bool = False


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row to a binary `payload`: a flat UTF-8 JSON object of all its columns.

    Missing values, including NaN, are written as `null`, and timestamps as ISO-8601 strings.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted = replace_nan_with_null(df).withColumns(
        {
            name: clock.format_iso_timestamp(F.col(f"`{name}`"))
            for name in timestamp_cols
        }
    )
    json_text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return formatted.select(json_text.cast("binary").alias("payload"))


def decode(
    messages: DataFrame,
    integers: Sequence[str] = (),
    times: Sequence[str] = (),
    dialect: JsonDialect = JsonDialect(),
) -> DataFrame:
    """Parse messages and add `status`, `vendor` and `fare`. Malformed payloads never raise.

    `status` is the first of these that applies:

    * `bad_encoding`: the payload is not UTF-8.
    * `bad_json`: it is null, or not exactly one JSON value. A bare NaN is tolerated.
    * `not_object`: it is valid JSON but not an object.
    * `bad_fare`: the fare is present, but null, infinite, or neither a number nor a numeric string.
    * `no_vendor`: the vendor is absent, null, false, the number zero or empty.
    * `no_fare`: the fare is absent (read as 0), NaN (read as null) or not positive.
    * `accepted`.

    `vendor` is the id as the producer wrote it, so `1` and `"1"` match but `1.0` differs. Fields
    named in `integers` and `times` become columns too, null unless they hold a JSON integer or
    an ISO-8601 string respectively.
    """
    decoded = messages
    for columns in _build_decoding_steps(tuple(integers), tuple(times), dialect):
        decoded = decoded.withColumns(columns)
    # The generator blocks predicate pushdown. With plain projections, every reference to a
    # decoded column in a downstream filter would parse the payload again.
    return decoded.select(*messages.columns, F.inline(F.array("_decoded")))


def accepted(
    messages: DataFrame, integers: Sequence[str] = (), times: Sequence[str] = ()
) -> DataFrame:
    """Decode messages and keep those with a vendor and a positive fare."""
    decoded = decode(messages, integers, times)
    return decoded.filter(F.col("status") == ACCEPTED).drop("status", "payload")


def broken(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed decoding, with a `reason` and the raw payload."""
    return decoded.filter(F.col("status").isin(*DECODE_ERRORS)).select(
        "msg_offset", "sent_at", F.col("status").alias("reason"), "payload"
    )


def repair_and_decode(messages: DataFrame) -> DataFrame:
    """Repair known producer errors, then `decode` the messages.

    Invalid UTF-8 is read as Latin-1, single quotes become double quotes if the payload has none,
    an enclosing array is unwrapped, and fares may be formatted as prices. `payload` keeps the
    original bytes.
    """
    text = F.coalesce(F.try_validate_utf8("payload"), F.decode("payload", "ISO-8859-1"))
    quoted = F.when(text.contains('"'), text).otherwise(F.translate(text, "'", '"'))
    unwrapped = F.regexp_replace(
        quoted, r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z", "$1"
    )
    repaired = messages.withColumns(
        {"_original": F.col("payload"), "payload": unwrapped}
    )
    decoded = decode(repaired, dialect=JsonDialect(price_text=True))
    return decoded.withColumn("payload", F.col("_original")).drop("_original")


def counter_key(vendor: Column | str = "vendor") -> Column:
    """Build the serving store key for a vendor's running total."""
    return F.concat(F.lit(COUNTER_PREFIX), vendor)


@built_once
def _build_decoding_steps(
    integers: tuple[str, ...], times: tuple[str, ...], dialect: JsonDialect
) -> list[dict[str, Column]]:
    """Build ordered projections, each depending on earlier ones and ending in the result struct."""
    raw = F.col("payload").cast("string")
    parsed = F.col("_parsed")
    status = F.col("_status")
    vendor = json_values.field(parsed, VENDOR)
    fare = json_values.field(parsed, FARE)
    field_names = (VENDOR, FARE, *integers, *times)
    result = F.struct(
        status.alias("status"),
        F.when(status.isin("no_fare", ACCEPTED), F.col("_vendor")).alias("vendor"),
        F.when(~status.isin(*DECODE_ERRORS), nan_to_null("_fare")).alias("fare"),
        *(
            json_values.as_integer(json_values.field(parsed, name)).alias(name)
            for name in integers
        ),
        *(clock.parse_iso_time(F.col(f"_{name}")).alias(name) for name in times),
    )
    return [
        {"_parsed": json_values.parse_object(F.try_validate_utf8(raw), field_names)},
        {
            "_vendor_kind": json_values.kind(vendor),
            "_fare_kind": json_values.kind(fare),
        },
        {
            "_vendor": _vendor_id_to_string(
                vendor, F.col("_vendor_kind"), raw, dialect
            ),
            "_fare": _parse_fare(fare, F.col("_fare_kind"), dialect),
            **{
                f"_{name}": json_values.as_string(json_values.field(parsed, name))
                for name in times
            },
        },
        {"_status": _status(raw, parsed, F.col("_vendor"), F.col("_fare"), dialect)},
        {"_decoded": result},
    ]


def _vendor_id_to_string(
    value: Column, json_type: Column, raw: Column, dialect: JsonDialect
) -> Column:
    """Return the vendor id as a string, or null if the value does not identify a vendor."""
    text = value.try_cast("string")
    number = value.try_cast("double")
    number_text = json_values.extract_raw_number(raw, VENDOR)
    if dialect.python_values:
        is_integer = number_text.rlike(r"\A-?\d+\z")
        number_text = F.when(is_integer, number_text).otherwise(
            bind_once(number, float_text)
        )
    return (
        F.when(
            json_type == "BIGINT",
            F.nullif(json_values.number_to_string(value), F.lit("0")),
        )
        .when(json_type.isin("DECIMAL", "DOUBLE"), F.when(number != 0, number_text))
        .when(json_type == "STRING", F.when(text != "", text))
        .when(text == "true", "True" if dialect.python_values else "true")
        .when(
            ~text.isin("false", "[]", "{}"),
            json_values.extract_raw_container(raw, VENDOR, value),
        )
    )


def _parse_fare(value: Column, json_type: Column, dialect: JsonDialect) -> Column:
    """Parse the fare as a double: 0 if absent, null if non-numeric. It may be NaN or infinite."""
    text = value.try_cast("string")
    if dialect.price_text:
        text = F.regexp_replace(
            F.regexp_replace(text, r"\A\s*\$", ""), r",(?=\d\d\s*\z)", "."
        )
    return (
        F.when(
            json_type.isin("DECIMAL", "BIGINT"),
            json_values.number_to_string(value).try_cast("double"),
        )
        .when(json_type == "DOUBLE", value.try_cast("double"))
        .when(json_type == "STRING", parse_loose_number(text))
        .when(value.isNull(), 0.0)
    )


def _status(
    raw: Column, parsed: Column, vendor: Column, fare: Column, dialect: JsonDialect
) -> Column:
    is_nonstandard = json_values.has_bare_infinity(
        raw, allow_usual=dialect.python_values
    )
    parse_error = (
        F.when(~F.is_valid_utf8(raw), "bad_encoding")
        .when(~json_values.is_valid_json(raw) | is_nonstandard, "bad_json")
        .otherwise("not_object")
    )
    return (
        F.when(~json_values.is_object(parsed) | is_nonstandard, parse_error)
        .when(fare.isNull() | is_infinite(fare), "bad_fare")
        .when(vendor.isNull(), "no_vendor")
        .when(F.isnan(fare) | (fare <= 0), "no_fare")
        .otherwise(ACCEPTED)
    )
