"""A generated test dataset with a high rate of edge cases. All data is synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

from tests.records import (
    NAN,
    ZONES,
    at,
    download,
    message,
    raw_message,
    revision,
    trip,
    write_tables,
    zone,
)

LOOKUP = (
    *ZONES,
    ZONES[1],
    zone(5, "alpha ", "Pré 港\nlevel 2"),
    zone(5, None, "back\\slash", ""),
    zone(None, "Unknown", " N/A"),
)

# Timestamps around midnight, month boundaries and daylight saving time transitions.
_BUSY_TIMES = tuple(
    map(
        at,
        (
            "2023-01-31 23:30",
            "2023-02-14 23:40",
            "2023-02-28 23:45",
            "2023-03-12 01:45",
        ),
    )
)
_OUTLIER_TIMES = tuple(
    map(at, ("1969-12-31 23:50", "2022-11-06 00:55", "2031-06-01 12:00"))
)
_SUNDAYS = tuple(
    at("2023-03-12 02:00") - dt.timedelta(weeks=weeks) for weeks in range(1, 5)
)
_BAD_PAYLOADS = (
    None,
    b"",
    b'{"VendorID": 1, "fare',
    b"{'VendorID': 1}",
    b"[1]",
    b"null",
    b"\xe9",
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write each table as three files of randomly ordered rows and return the directory path."""
    rng = random.Random(seed)
    trips = [_random_trip(rng, rng.randrange(700)) for _ in range(900)]
    trips += [
        _random_trip_variant(rng, original)
        for original in rng.choices(trips[:150], k=450)
    ]
    trips += [trips[0] | trip(3, pickup=_BUSY_TIMES[3])] * 200
    messages = [_random_message(rng, 7 * i, rng.choice(trips)) for i in range(900)]
    revisions = [_random_revision(rng, i) for i in range(250)]
    tables = {
        "trips": trips,
        "zones": list(LOOKUP),
        "trip_events": messages,
        "trip_revisions": revisions + revisions[:30],
        "text_trips": [_random_text_trip(rng) for _ in range(150)],
        "source_files": [_random_download(rng, i) for i in range(40)],
        "zone_editions": [
            _random_edition(rng, day)
            for day in ("2023-01-01", "2023-03-01", "2023-03-12")
        ],
        "fare_counters": [
            {"counter_key": f"realtime_fare:vendor:{vendor}", "counter_value": value}
            for vendor, value in {
                "1": "10.5",
                "2": "paused",
                "1.0": "-3",
                "9": "4",
            }.items()
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, files=3, **tables)


def _biased_choice(
    rng: random.Random, common_values: tuple, edge_cases: tuple
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.08 else common_values)


def _random_time(rng: random.Random) -> dt.datetime:
    offset = dt.timedelta(
        minutes=rng.randrange(40), microseconds=_biased_choice(rng, (0,), (1, 500_000))
    )
    return _biased_choice(
        rng, _BUSY_TIMES, _OUTLIER_TIMES + _SUNDAYS
    ) + offset * rng.choice((1, 1, 1, 15))


def _random_trip(rng: random.Random, trip_id: int) -> dict:
    pickup_at = _random_time(rng)
    delivered_at = max(pickup_at, _BUSY_TIMES[0]).replace(year=2023, day=28)
    return trip(
        trip_id,
        vendor=_biased_choice(rng, (1, 2, 2), (0, None)),
        pickup=_biased_choice(rng, (pickup_at,), (pickup_at, None)),
        seconds=_biased_choice(
            rng, (300, 600, 900.5, 1800), (0, -60, 86_399, 86_400, None)
        ),
        passengers=_biased_choice(
            rng, (1, 2, 3, 4, 4.5, 5, 5, 6, 6), (0, 1.5, 7, NAN, None)
        ),
        miles=_biased_choice(rng, (1, 2.5, 3, 7), (0, -1, 50, NAN, None)),
        route=(
            _biased_choice(rng, (1, 1, 2, 5), (3, 4, 99, None)),
            _biased_choice(rng, (1, 2, 3), (4, 8, None)),
        ),
        payment=_biased_choice(rng, (1, 1, 2), (0, 3, 4, 5, 6, None)),
        fare=_biased_choice(rng, (10, 10.2, 12, 14.75), (0, -10, 0.01, 400, NAN, None)),
        tip=_biased_choice(rng, (0, 1.5, 1.53, 2, 3), (-1, NAN, None)),
        delivered=delivered_at.date()
        + dt.timedelta(days=_biased_choice(rng, (0,), (5, 30))),
    )


def _random_trip_variant(rng: random.Random, original: dict) -> dict:
    """Return a duplicate, refund, passenger count change or time-shifted duplicate of a trip."""
    new_id = {"trip_id": rng.randrange(700)}
    delay = dt.timedelta(seconds=rng.choice((0, 59, 60, 61, 120)))
    shifted_times = {
        name: value + delay
        for name, value in original.items()
        if type(value) is dt.datetime
    }
    refund = {"fare_amount": -(original["fare_amount"] or 1)}
    passenger_update = {"passenger_count": 1}
    return original | rng.choice(
        ({}, passenger_update, new_id, new_id | refund, new_id | shifted_times)
    )


def _random_message(rng: random.Random, offset: int, record: dict) -> dict:
    delay = dt.timedelta(
        seconds=_biased_choice(rng, (0, 1.25, 600), (-5, 3600, 3601, 90_000))
    )
    sent_at = (record["tpep_dropoff_datetime"] or _BUSY_TIMES[0]) + delay
    if rng.random() < 0.05:
        return raw_message(offset, rng.choice(_BAD_PAYLOADS), sent_at)
    id_fields = ("trip_id", "PULocationID", "DOLocationID")
    time_fields = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return message(
        offset,
        sent_at,
        vendor=_biased_choice(
            rng, (1, 2, "1", 1.0), (0, "0", "", " 2", "ñ", False, [], {}, None)
        ),
        fare=_biased_choice(
            rng,
            (record["fare_amount"],),
            (" 7.5 ", "1e1", "NaN", "Infinity", "$5", [1]),
        ),
        **{
            name: _biased_choice(rng, (record[name],), (None, "1", 1.0))
            for name in id_fields
        },
        **{
            name: _biased_choice(rng, (record[name],), ("NaT", "2023-02-30T10:00:00"))
            for name in time_fields
        },
    )


def _random_revision(rng: random.Random, revision_id: int) -> dict:
    revised_at = rng.choice(_BUSY_TIMES) + dt.timedelta(
        days=rng.choice((0, 1, 7)), minutes=30
    )
    return revision(
        revision_id,
        revised_at,
        _random_trip(rng, rng.randrange(0, 800, 4)),
        rng.random() < 0.2,
    )


def _random_text_trip(rng: random.Random) -> dict:
    time_strings = (
        *(
            "2023-03-12 02:30:00",
            " 2023-03-12T03:10:00.5  ",
            "2024-02-29 23:59:59.999999",
        ),
        *(
            None,
            "",
            " NaT ",
            "2023-02-29 10:00:00",
            "2023-01-05",
            "2023-01-05 24:00:00",
            "noon",
        ),
    )
    timestamps = {
        name: rng.choice(time_strings)
        for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    }
    return _random_trip(rng, rng.randrange(100)) | timestamps


def _random_download(rng: random.Random, fetch_id: int) -> dict:
    stem = rng.choice(("a", "A", "a b", "a+b", "a%20b", "_a", "a[1]", "ü:1"))
    file_name = stem + rng.choice(("", ".gz"))
    body = rng.choice((None, b"", rng.randbytes(20)))
    return download(
        fetch_id, file_name, body, rng.choice((200, 200, 399, 400, 503, None))
    )


def _random_edition(rng: random.Random, edition_date: str) -> dict:
    buffer = io.StringIO()
    quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
    line_ending = rng.choice(("\n", "\r\n"))
    writer = csv.DictWriter(
        buffer, LOOKUP[0], quoting=quoting, lineterminator=line_ending
    )
    writer.writeheader()
    writer.writerows(
        [*rng.sample(LOOKUP, 6), zone(1, f"Since {edition_date}", "Moved")]
    )
    return {
        "edition_date": dt.date.fromisoformat(edition_date),
        "csv_text": buffer.getvalue(),
    }
