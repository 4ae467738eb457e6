"""Tests for small-file compaction of daily silver loads."""

from __future__ import annotations

import datetime as dt
import math
from itertools import pairwise
from pathlib import Path

import pytest

from farelake.plans.compaction import DailySilver, compact_silver_files
from farelake.sources.storage import Storage
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import at, make_df, trip

MONTHLY_TOTALS_SQL = """
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE, count(*), sum(fare_amount),
        count(DISTINCT delivery_date), 1
    FROM silver GROUP BY 1
"""


def make_daily_trips(month: int, count: int) -> list[dict]:
    """Build one month's trips across four delivery dates; even trip IDs share a pickup time."""
    start = at(f"2023-{month:02d}-02 10:00")
    return [
        trip(
            n,
            pickup=start + dt.timedelta(minutes=n % 2 * n),
            delivered=f"2023-04-0{1 + n % 4}",
        )
        for n in range(count)
    ]


def test_compaction_replaces_small_files_with_one_file_per_month(
    spark, awkward_dir, lake
):
    monthly_stats = compact_silver_files(spark, awkward_dir, lake).collect()
    assert_same_rows(
        [row[:4] + row[5:] for row in monthly_stats],
        fetch_sql_rows(awkward_dir, MONTHLY_TOTALS_SQL),
    )
    assert all(row.files_before >= row.delivery_days for row in monthly_stats)
    assert len(list(Path(lake.silver).rglob("*.parquet"))) == len(monthly_stats)


def test_interrupted_compaction_resumes_without_data_loss(spark, tmp_path, monkeypatch):
    silver_df = make_df(
        spark,
        "trips",
        make_daily_trips(1, 2000) + make_daily_trips(2, 8) + make_daily_trips(3, 1),
    )
    table = DailySilver(spark, str(tmp_path))
    target_bytes = 16_000
    table.load(silver_df.coalesce(1))
    files_before = table.files().orderBy("first").collect()

    def commit_only_once(storage: Storage, path: str, text: str) -> None:
        monkeypatch.undo()
        storage.create_text(path, text)
        monkeypatch.setattr(Storage, "create_text", None)

    monkeypatch.setattr(Storage, "create_text", commit_only_once)
    with pytest.raises(TypeError):
        table.compact(target_bytes)
    monkeypatch.undo()
    table = DailySilver(spark, str(tmp_path))
    assert_same_rows(table.read(), collect_rows(silver_df))

    assert table.compact(target_bytes) >= 1
    assert_same_rows(table.read(), collect_rows(silver_df))
    files_after = table.files().orderBy("first", "last").collect()
    assert (
        files_after[-1] == files_before[-1]
        and max(file.bytes for file in files_after) <= 2 * target_bytes
    )
    assert all(
        previous["last"] <= current["first"]
        for previous, current in pairwise(files_after)
    )
    january_sizes = [
        [f.bytes for f in files if f.pickup_month.month == 1]
        for files in (files_before, files_after)
    ]
    assert 1 < len(january_sizes[1]) <= math.ceil(sum(january_sizes[0]) / target_bytes)
    assert table.compact() >= 1 and table.compact() == 0
