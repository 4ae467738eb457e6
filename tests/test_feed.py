"""Tests for archiving the trip feed and redriving quarantined events."""

from __future__ import annotations

import datetime as dt
import fnmatch
import json
import logging
import os
import threading
import time
import uuid

import pyarrow.parquet as pq
import pytest
from farelake.schemas import TRIPS_SCHEMA
from farelake.sources.versioned import Version, VersionedTable
from farelake.streaming.archive import (
    monthly_offsets,
    silver_feed_to_archive,
)
from farelake.streaming.counters import redrive_quarantined_events
from tests.comparison import assert_same_rows
from tests.records import (
    at,
    make_df,
    message,
    raw_message,
    trip,
    write_tables,
)


def test_duplicate_and_sparse_offsets_are_counted_exactly(spark):
    offsets_by_month = {
        1: [*range(130), 0, 63, 64, 2**48, 2**48 + 63],
        2: [129, 130, 130, None],
        3: [None],
    }
    messages = [
        message(offset, fare=2, delivery_date=f"2023-0{month}-09")
        for month, offsets in offsets_by_month.items()
        for offset in offsets
    ]
    assert_same_rows(
        monthly_offsets(make_df(spark, "trip_events", messages).repartition(3)),
        [
            (dt.date(2023, 1, 1), 135, 132, 0, 2**48 + 63, 270),
            (dt.date(2023, 2, 1), 4, 2, 129, 130, 8),
            (dt.date(2023, 3, 1), 1, 0, None, None, 2),
        ],
    )


def test_archive_partitions_by_month_with_concurrent_writers_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_commit = VersionedTable.commit
    writer_limits = []

    def commit_spy(*args: object, **kwargs: object) -> Version:
        writer_limits.append(int(spark.conf.get(conf_key)))
        return original_commit(*args, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", commit_spy)
    trips = [trip(n, fare=2, delivered=dt.date(2023, 2 - n % 2, 9)) for n in range(5)]
    assert_same_rows(
        silver_feed_to_archive(spark, write_tables(tmp_path, trips=trips)),
        [(dt.date(2023, 1, 1), 2, 2, 0, 1, 4), (dt.date(2023, 2, 1), 3, 3, 2, 4, 6)],
    )
    assert min(writer_limits) > 12 and spark.conf.get(conf_key) == "0"


# Synthetic malformed payloads mapped to their expected repair results.
REPAIR_CASES = {
    b'{"VendorID": "caf\xe9", "fare_amount": 1}': ("recovered", "café", 1),
    b"{'VendorID': 1, 'fare_amount': 2}": ("recovered", "1", 2),
    b' [ {"VendorID": 1.0, "fare_amount": 4} ]\n': ("recovered", "1.0", 4),
    b"[{'VendorID': 1, 'fare_amount': ' $8,50 ', 'x': '\xff'}]": (
        "recovered",
        "1",
        8.5,
    ),
    b'{"VendorID": 0, "fare_amount": "$3"}': ("skipped", None, None),
    b"[{'VendorID': 1, 'fare_amount': NaN}]": ("skipped", None, None),
    b'{"VendorID": 1, "fare_amount": "1,234.50"}': ("broken", None, None),
    b'{"VendorID": 1, "fare_amount": "1,5"}': ("broken", None, None),
    b"""{'VendorID': "1"}""": ("broken", None, None),
    b"[{}, {}]": ("broken", None, None),
    b"[[{'x': '\xe9'}]]": ("broken", None, None),
    None: ("broken", None, None),
}
BROKEN_FEED = [
    message(-1),
    *(
        raw_message(*offset_and_payload)
        for offset_and_payload in enumerate(REPAIR_CASES)
    ),
]


def test_quarantined_messages_are_repaired_where_possible(spark, tmp_path):
    outcomes_df = redrive_quarantined_events(
        spark, write_tables(tmp_path, trip_events=BROKEN_FEED)
    )
    assert_same_rows(
        outcomes_df,
        [(offset, *outcome) for offset, outcome in enumerate(REPAIR_CASES.values())],
    )
