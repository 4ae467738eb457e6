"""Tests for trip message encoding and decoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json

from farelake.operators.messages import JsonDialect, accepted, decode, encode
from farelake.schemas import PICKUP_AT
from tests.comparison import assert_same_rows, collect_rows
from tests.records import NAN, at, make_df, message, raw_message, trip

# Suffixes that would close, and possibly reopen, a JSON array wrapping the payload.
JSON_INJECTION_FRAGMENTS = (
    '],"x":[',
    '],"x":[1',
    '],"closed":true} junk',
    ',{"seal":true}]}',
    '],"items":[{}',
)


def decoded(spark, payloads, dialect: JsonDialect = JsonDialect()) -> list[tuple]:
    encoded = [text.encode() if isinstance(text, str) else text for text in payloads]
    messages_df = make_df(
        spark, "trip_events", [raw_message(*pair) for pair in enumerate(encoded)]
    )
    return collect_rows(
        decode(messages_df, dialect=dialect).select("status", "vendor", "fare")
    )


def test_vendor_ids_are_preserved_verbatim(spark):
    vendors = {
        **{
            "1": "1",
            '"1"': "1",
            "1.0": "1.0",
            "1.50": "1.50",
            "1e2": "1e2",
            "-3": "-3",
        },
        **{
            '"0"': "0",
            '"false"': "false",
            '"[]"': "[]",
            '" 2"': " 2",
            '"\\u00f1"': "ñ",
        },
        **{"true": "true", "NaN": "NaN", "[1]": "[1]", "1" * 25: "1" * 25},
        **{"[1, 2]": "[1, 2]", '{"a": [ "]" ]}': '{"a": [ "]" ]}'},
        **dict.fromkeys(
            ["0", "-0", "0.0", "0e3", "null", "false", '""', "[]", "[ ]", "{}"]
        ),
    }
    template = '{"meter": {"VendorID": 8.5}, "VendorID" : %s, "fare_amount": 5}'
    payloads = [template % raw_vendor for raw_vendor in vendors]
    expected = [
        ("accepted" if vendor else "no_vendor", vendor, 5)
        for vendor in vendors.values()
    ]
    assert decoded(spark, payloads) == expected


def test_parses_fares_from_numbers_and_numeric_strings(spark):
    valid = {"10.5": 10.5, "2": 2, "1e1": 10, "0.1234567891": 0.1234567891}
    valid |= {'"7.25"': 7.25, '" 7 "': 7}
    skipped = {"0": 0, "-3": -3, '"-3"': -3, "NaN": None, '"NaN"': None, '"nan"': None}
    invalid = [
        "null",
        '""',
        '"abc"',
        '"1f"',
        '"1,5"',
        '"Infinity"',
        "1e999",
        "true",
        "[5]",
        "{}",
    ]
    payloads = [
        f'{{"VendorID": 1, "fare_amount": {fare}}}'
        for fare in (*valid, *skipped, *invalid)
    ]
    assert decoded(spark, payloads) == [
        *(("accepted", "1", fare) for fare in valid.values()),
        *(("no_fare", "1", fare) for fare in skipped.values()),
        *(("bad_fare", None, None) for _ in invalid),
    ]


def test_reads_only_exactly_matching_top_level_fields(spark):
    cases = {
        '{"VendorID": 1}': ("no_fare", "1", 0),
        "{}": ("no_vendor", None, 0),
        '{"vendorid": 1, "fare_amount": 5}': ("no_vendor", None, 5),
        '{"meter": {"VendorID": 1, "fare_amount": 5}}': ("no_vendor", None, 0),
        '{"VendorID": 1, "VendorID": 2, "fare_amount": 5}': ("accepted", "2", 5),
        '\n {"VendorID": 2,\n"fare_amount": 1, "tip_amount": NaN}\r\n': (
            "accepted",
            "2",
            1,
        ),
        '{"VendorID": "Infinity \\" INF", "fare_amount": 1}': (
            "accepted",
            'Infinity " INF',
            1,
        ),
        '{"fare_amount": null}': ("bad_fare", None, None),
    }
    assert decoded(spark, cases) == list(cases.values())


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    valid = '{"VendorID": 1, "fare_amount": 5}'
    payloads_by_status = {
        "bad_encoding": [
            b"\xff",
            valid.encode()[:-1] + b', "note": "caf\xe9"}',
            b"\xed\xa0\x80",
        ],
        "not_object": [
            "null",
            "7",
            '"ping"',
            '""',
            "[]",
            "[1, 2]",
            f"[{valid}]",
            "true",
            "NaN",
        ],
        "bad_json": [
            *(
                None,
                "",
                " ",
                "{oops",
                valid.replace('"', "'"),
                "\ufeff" + valid,
                "1 2",
                "Infinity",
            ),
            *(
                valid + suffix
                for suffix in (valid, "," + valid, " x", "]", "}", ",", "]}")
            ),
            *(
                prefix + suffix
                for prefix in (valid, "7")
                for suffix in JSON_INJECTION_FRAGMENTS
            ),
            valid[:-1] + ",}",
            *(f'{valid[:-1]}, "x": {value}}}' for value in ("01", "-Infinity", "INF")),
            *(valid[:length] for length in range(1, len(valid))),
        ],
    }
    for status, payloads in payloads_by_status.items():
        assert decoded(spark, payloads) == [(status, None, None)] * len(payloads)


def test_extra_fields_with_wrong_json_type_are_null(spark):
    values = [
        (7, at("10:00:00.25")),
        ("7", "NaT"),
        (7.0, 20230110),
        (None, None),
        (2**70, []),
    ]
    messages = [message(0, trip_id=trip_id, sent_for=time) for trip_id, time in values]
    accepted_df = accepted(
        make_df(spark, "trip_events", messages), ["trip_id"], ["sent_for"]
    )
    assert (
        collect_rows(accepted_df.select("trip_id", "sent_for"))
        == [values[0]] + [(None, None)] * 4
    )


def test_encoding_writes_every_column_as_standard_json(spark):
    records = [
        trip(1, pickup="2023-03-12 02:30:00", tip=NAN)
        | {"store_and_fwd_flag": 'é "港"\n'},
        trip(2, pickup="10:00:00.25", seconds=None, vendor=None),
    ]
    payloads = collect_rows(encode(make_df(spark, "trips", records)))
    records[0]["tip_amount"] = None
    expected = json.loads(json.dumps(records, default=lambda value: value.isoformat()))
    assert [json.loads(payload.decode()) for (payload,) in payloads] == expected


def test_encode_decode_round_trip(spark):
    records = [
        trip(n, vendor=n, fare=n / 7 * 10**n, pickup=f"10:00:00.{n}")
        for n in range(1, 10)
    ]
    round_trip_df = accepted(
        encode(make_df(spark, "trips", records)), ["trip_id"], [PICKUP_AT]
    )
    assert_same_rows(
        round_trip_df,
        [
            (str(r["VendorID"]), r["fare_amount"], r["trip_id"], r[PICKUP_AT])
            for r in records
        ],
    )


def test_huge_and_deeply_nested_payloads_do_not_stall_the_decoder(spark):
    cases = {
        "[" * 100_000: "bad_json",
        json.dumps({"VendorID": 1, "fare_amount": "9" * 500_000 + "x"}): "bad_fare",
        json.dumps(
            {"VendorID": 1.5, "fare_amount": 1, "note": 'INF "' * 200_000}
        ): "accepted",
    }
    assert [status for status, *_ in decoded(spark, cases)] == list(cases.values())


def test_python_values_dialect_matches_json_loads(spark):
    vendors = [
        "true",
        "NaN",
        "Infinity",
        "-Infinity",
        "1.50",
        "1e0",
        "1E22",
        '"1.50"',
        "9" * 45,
    ]
    payloads = [
        f'{{"VendorID": {v}, "fare_amount": 5, "x": -Infinity}}' for v in vendors
    ]
    expected = [("accepted", str(json.loads(vendor)), 5) for vendor in vendors]
    rejected = {"Infinity": "not_object", '{"fare_amount": Infinity}': "bad_fare"}
    rejected |= dict.fromkeys(['{"x": +Infinity}', '{"x": -INF}'], "bad_json")
    actual = decoded(spark, [*payloads, *rejected], JsonDialect(python_values=True))
    assert actual == [
        *expected,
        *((status, None, None) for status in rejected.values()),
    ]


def test_rejects_valid_json_exceeding_parser_limits(spark):
    def make_fields(excess: int) -> list[str]:
        nested = "[" * (997 + excess) + "]" * (997 + excess)
        return [
            f'"x": {nested}',
            f'"x": {"9" * (1000 + excess)}',
            f'"{"x" * (50_000 + excess)}": 1',
        ]

    payloads = [
        f'{{"VendorID": 1, "fare_amount": 5, {field}}}'
        for field in make_fields(0) + make_fields(1)
    ]
    assert [row[0] for row in decoded(spark, payloads)] == ["accepted"] * 3 + [
        "bad_json"
    ] * 3
