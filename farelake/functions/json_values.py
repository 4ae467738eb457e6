"""Strict parsing of loosely typed JSON.

By default, `from_json` accepts single quotes, ignores trailing content and coerces `1` and `"1"`
to the same type. This module wraps the input in an array whose second element is a sentinel, and
reads fields as VARIANT to preserve their types. Producers cannot know the sentinel, so it appears
at the expected index only after exactly one complete value, even if the input closes and reopens
the array.

Valid JSON is treated as malformed if it exceeds the parser's limits: 998 levels of nesting, 1,000
characters in a number, 50,000 in a field name or 20 million in a string value that is read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEAL, _CORRUPT = uuid.uuid4().hex, "corrupt"
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _CORRUPT}
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_RAW_NESTING_DEPTH = 4


def parse_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields as VARIANT. Read the result with `is_object` and `field`."""
    fields = [f"`{name}`: variant" for name in field_names]
    return _parse_with_envelope(
        text, f"struct<{', '.join(fields)}, `{_SEAL}`: boolean>"
    )


def is_object(parsed: Column) -> Column:
    """Check whether a `parse_object` result came from exactly one JSON object."""
    return _is_envelope_intact(
        parsed,
        _get_envelope_item(parsed, 1)[_SEAL]
        & _get_envelope_item(parsed, 0).isNotNull(),
    )


def field(parsed: Column, name: str) -> Column:
    """Get a field of a `parse_object` result, or SQL null if absent. JSON `null` is preserved."""
    return _get_envelope_item(parsed, 0)[name]


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type."""
    parsed = _parse_with_envelope(text, "string")
    return _is_envelope_intact(
        parsed, _get_envelope_item(parsed, 1) == f'{{"{_SEAL}":true}}'
    )


def has_bare_infinity(text: Column, allow_usual: bool = False) -> Column:
    """Check for an unquoted infinity literal, which the parser accepts along with NaN.

    With `allow_usual`, only spellings other than `Infinity` and `-Infinity` are flagged.
    """
    raw_bytes = text.cast("binary")
    contains_infinity = F.contains(raw_bytes, F.lit(b"Infinity")) | F.contains(
        raw_bytes, F.lit(b"INF")
    )
    unquoted = F.regexp_replace(text, _STRING_LITERAL_PATTERN, "")
    return contains_infinity & unquoted.rlike(r"INF|\+I" if allow_usual else "I")


def kind(value: Column) -> Column:
    """Return the base type: BIGINT, DECIMAL, DOUBLE, STRING, BOOLEAN, ARRAY, OBJECT or VOID."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def as_integer(value: Column) -> Column:
    """Cast a JSON integer to long. Return null for other types, including `1.0` and `"1"`."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", number_to_string(value).try_cast("long")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_to_string(value: Column) -> Column:
    """Convert a `BIGINT` or `DECIMAL` VARIANT to a string, several times faster than a cast."""
    return F.to_json(value)


def extract_raw_number(text: Column, name: str) -> Column:
    """Extract the raw text of a numeric top-level field; parsing would turn `1.50` into `1.5`."""
    number_pattern = rf'("{re.escape(name)}"\s*:\s*)(NaN|-?Infinity|-?\d[\d.eE+-]*)'
    return F.from_json(
        F.regexp_replace(text, number_pattern, '$1"$2"'), f"`{name}` string"
    )[name]


def extract_raw_container(text: Column, name: str, value: Column) -> Column:
    """Extract the raw text of an array or object field that was parsed as `value`.

    Values nested deeper than `_MAX_RAW_NESTING_DEPTH` are reserialized as compact JSON.
    """
    container_pattern = "(?!)"
    for _ in range(_MAX_RAW_NESTING_DEPTH):
        container_pattern = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING_LITERAL_PATTERN}|{container_pattern})*+[\]}}]'
    candidates = F.regexp_extract_all(
        text, F.lit(rf'"{re.escape(name)}"\s*:\s*({container_pattern})')
    )
    matches = F.filter(
        candidates, lambda x: F.to_json(F.try_parse_json(x)) == F.to_json(value)
    )
    return F.coalesce(F.try_element_at(matches, F.lit(-1)), F.to_json(value))


def _parse_with_envelope(text: Column, item_type: str) -> Column:
    envelope = F.concat(F.lit(f'{{"{_SEAL}":['), text, F.lit(f',{{"{_SEAL}":true}}]}}'))
    return F.from_json(
        envelope, f"`{_SEAL}` array<{item_type}>, `{_CORRUPT}` string", _PARSER_OPTIONS
    )


def _get_envelope_item(parsed: Column, index: int) -> Column:
    return F.get(parsed[_SEAL], index)


def _is_envelope_intact(parsed: Column, has_sentinel: Column) -> Column:
    return F.coalesce(parsed[_CORRUPT].isNull() & has_sentinel, F.lit(False))
